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
  WHERE p.parsed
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
)
SELECT c.symbol, r.statement, c.Year, c.period, c.date
FROM calendar c JOIN records r ON r.symbol = c.symbol AND r.period_type = 'quarterly'
                              AND r.period_key = strftime(c.date, '%Y-%m-%d')
