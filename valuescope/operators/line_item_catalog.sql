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
items AS (
  SELECT symbol, statement, period_type, period_key, k AS item,
         json_extract_string(rec, '$."' || k || '"') AS value_text
  FROM (SELECT *, unnest(list_filter(json_keys(rec), lambda x: x NOT IN ('date', 'filing_date', 'currency_symbol'))) AS k
        FROM records)
),
per_item AS (
  SELECT statement, item, count(DISTINCT symbol) AS n_symbols,
         count(DISTINCT CASE WHEN CASE WHEN isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END IS NOT NULL THEN symbol END) AS n_non_null
  FROM items GROUP BY statement, item
)
SELECT statement, item, n_symbols, n_non_null,
       count(*) OVER (PARTITION BY item) > 1 AS in_other_statements
FROM per_item
