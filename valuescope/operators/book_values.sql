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
)
SELECT symbol, period_type, period_key, CASE WHEN regexp_matches(json_extract_string(rec, '$.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(json_extract_string(rec, '$.date'), '%Y-%m-%d')::DATE END AS date,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.totalAssets') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.totalAssets') AS DOUBLE) END - CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.totalLiab') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.totalLiab') AS DOUBLE) END AS book_value,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.totalAssets') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.totalAssets') AS DOUBLE) END - CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.intangibleAssets') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.intangibleAssets') AS DOUBLE) END
         - CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.totalLiab') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.totalLiab') AS DOUBLE) END AS tangible_book_value
FROM records WHERE statement = 'Balance_Sheet'
