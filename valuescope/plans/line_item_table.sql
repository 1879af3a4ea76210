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
sections AS (
  SELECT p.symbol, s.statement, s.period_type,
         json_extract(p.body, '$.Financials.' || s.statement || '.' || s.period_type) AS sec
  FROM parsed p, (VALUES ('Balance_Sheet', 'quarterly'), ('Balance_Sheet', 'yearly'),
                         ('Cash_Flow', 'quarterly'), ('Cash_Flow', 'yearly'),
                         ('Income_Statement', 'quarterly'), ('Income_Statement', 'yearly')) s(statement, period_type)
  WHERE p.parsed AND coalesce(json_type(body, '$.Financials.Balance_Sheet.quarterly') = 'OBJECT', false) AND coalesce(json_type(body, '$.Financials.Balance_Sheet.yearly') = 'OBJECT', false) AND coalesce(json_type(body, '$.Financials.Cash_Flow.quarterly') = 'OBJECT', false) AND coalesce(json_type(body, '$.Financials.Cash_Flow.yearly') = 'OBJECT', false) AND coalesce(json_type(body, '$.Financials.Income_Statement.quarterly') = 'OBJECT', false) AND coalesce(json_type(body, '$.Financials.Income_Statement.yearly') = 'OBJECT', false) AND coalesce(len(json_keys(body, '$.Financials.Balance_Sheet.quarterly')) > 0, false) AND coalesce(len(json_keys(body, '$.Financials.Balance_Sheet.yearly')) > 0, false)
), records AS (
  SELECT symbol, statement, period_type, k AS period_key, json_extract(sec, '$."' || k || '"') AS rec
  FROM (SELECT *, unnest(json_keys(sec)) AS k FROM sections WHERE json_type(sec) = 'OBJECT')
),
fy AS (
  SELECT symbol, list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'], json_extract_string(body, '$.General.FiscalYearEnd')) AS f
  FROM parsed WHERE parsed
),
starts AS (
  SELECT r.symbol, year(min(CASE WHEN regexp_matches(r.period_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(r.period_key, '%Y-%m-%d')::DATE END)) AS first_year, any_value(fy.f) AS f
  FROM records r JOIN fy ON fy.symbol = r.symbol
  WHERE r.statement = 'Balance_Sheet' AND r.period_type = 'quarterly' AND CASE WHEN regexp_matches(r.period_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(r.period_key, '%Y-%m-%d')::DATE END IS NOT NULL AND fy.f > 0
  GROUP BY r.symbol
), calendar AS (
  SELECT s.symbol, y.Year::INTEGER AS Year, q.period,
         last_day(make_date(y.Year::BIGINT, s.f::BIGINT, 1) - to_months(q.back)) AS date
  FROM starts s, LATERAL (SELECT unnest(range(s.first_year, 2027)) AS Year) y,
       (VALUES ('Q1', 9), ('Q2', 6), ('Q3', 3), ('Q4', 0)) q(period, back)
),
yearly_slots AS (
  SELECT r.symbol, year(CASE WHEN regexp_matches(r.period_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(r.period_key, '%Y-%m-%d')::DATE END)::INTEGER AS Year, 'Yearly' AS period, min(CASE WHEN regexp_matches(r.period_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(r.period_key, '%Y-%m-%d')::DATE END) AS date
  FROM records r JOIN fy ON fy.symbol = r.symbol
  WHERE r.statement = 'Balance_Sheet' AND r.period_type = 'yearly' AND CASE WHEN regexp_matches(r.period_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(r.period_key, '%Y-%m-%d')::DATE END IS NOT NULL AND fy.f > 0
  GROUP BY r.symbol, year(CASE WHEN regexp_matches(r.period_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(r.period_key, '%Y-%m-%d')::DATE END)
), slots AS (
  SELECT symbol, Year, period, 'quarterly' AS period_type, date FROM calendar
  UNION ALL
  SELECT symbol, Year, period, 'yearly', date FROM yearly_slots
), filled AS (
  SELECT s.symbol, r.statement, s.Year, s.period, r.rec
  FROM slots s JOIN records r ON r.symbol = s.symbol AND r.period_type = s.period_type
                             AND r.period_key = strftime(s.date, '%Y-%m-%d')
), items AS (
  SELECT symbol, statement, Year, period, k AS item, json_extract_string(rec, '$."' || k || '"') AS value_text
  FROM (SELECT *, unnest(list_filter(json_keys(rec), lambda x: x NOT IN ('date', 'filing_date', 'currency_symbol'))) AS k
        FROM filled)
)
SELECT symbol AS Symbol, Year, item AS LineItem,
       max(CASE WHEN period = 'Q1' THEN CASE WHEN isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END END) AS Q1,
       max(CASE WHEN period = 'Q2' THEN CASE WHEN isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END END) AS Q2,
       max(CASE WHEN period = 'Q3' THEN CASE WHEN isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END END) AS Q3,
       max(CASE WHEN period = 'Q4' THEN CASE WHEN isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END END) AS Q4,
       max(CASE WHEN period = 'Yearly' THEN CASE WHEN isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END END) AS Yearly,
       statement AS StatementType
FROM items GROUP BY symbol, statement, Year, item
