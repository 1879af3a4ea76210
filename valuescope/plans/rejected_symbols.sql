WITH d AS (
  SELECT *, CASE WHEN regexp_matches(file_name, '^.+\.[^.]*$') THEN regexp_extract(file_name, '^(.+)\.[^.]*$', 1)
                 ELSE file_name END AS symbol
  FROM fundamental_docs
), latest AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, download_id DESC) = 1
), parsed AS (
  SELECT *, regexp_matches(body, '^\s*$') AS blank,
         coalesce(json_valid(body) AND left(ltrim(body, E' \t\n\r'), 1) = '{', false) AS parsed
  FROM latest
),
cs AS (SELECT DISTINCT code AS symbol FROM listings WHERE type = 'Common Stock'),
priced AS (SELECT DISTINCT symbol FROM eod_prices WHERE CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END IS NOT NULL),
requested AS (SELECT symbol FROM cs UNION SELECT symbol FROM d),
checked AS (
  SELECT symbol,
         CASE WHEN blank THEN 'empty_document'
              WHEN NOT parsed THEN 'bad_json'
              WHEN NOT (coalesce(json_type(body, '$.Financials.Balance_Sheet.quarterly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Balance_Sheet.quarterly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Balance_Sheet.yearly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Balance_Sheet.yearly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Cash_Flow.quarterly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Cash_Flow.quarterly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Cash_Flow.yearly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Cash_Flow.yearly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Income_Statement.quarterly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Income_Statement.quarterly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Income_Statement.yearly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Income_Statement.yearly')) > 0, false) AND coalesce(json_type(body, '$.Earnings.History') = 'OBJECT' AND len(json_keys(body, '$.Earnings.History')) > 0, false) AND coalesce(json_type(body, '$.Earnings.Annual') = 'OBJECT' AND len(json_keys(body, '$.Earnings.Annual')) > 0, false)) THEN 'empty_section'
              WHEN coalesce(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'], json_extract_string(body, '$.General.FiscalYearEnd')), 0) = 0
                THEN 'bad_fiscal_month'
              WHEN symbol NOT IN (SELECT symbol FROM priced) THEN 'no_prices' END AS reason
  FROM parsed
)
SELECT r.symbol, CASE WHEN c.symbol IS NULL THEN 'no_document' ELSE c.reason END AS reason
FROM requested r LEFT JOIN checked c ON c.symbol = r.symbol
WHERE c.symbol IS NULL OR c.reason IS NOT NULL
