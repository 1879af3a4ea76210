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
)
SELECT symbol, download_id, timezone('UTC', fetched_at) AS fetched_at, parsed,
       CASE WHEN parsed THEN json_extract_string(body, '$.General.FiscalYearEnd') END AS fiscal_year_end,
       CASE WHEN parsed AND json_type(body, '$.Financials.Balance_Sheet.quarterly') = 'OBJECT'
            THEN len(json_keys(body, '$.Financials.Balance_Sheet.quarterly')) END::INTEGER AS n_quarterly,
       CASE WHEN parsed AND json_type(body, '$.Financials.Balance_Sheet.yearly') = 'OBJECT'
            THEN len(json_keys(body, '$.Financials.Balance_Sheet.yearly')) END::INTEGER AS n_yearly,
       CASE WHEN parsed AND json_type(body, '$.Earnings.History') = 'OBJECT'
            THEN len(json_keys(body, '$.Earnings.History')) END::INTEGER AS n_history
FROM parsed
