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
esections AS (
  SELECT p.symbol, s.period_type, json_extract(p.body, '$.Earnings.' || s.sec) AS sec
  FROM parsed p, (VALUES ('History', 'quarterly'), ('Annual', 'yearly')) s(sec, period_type)
  WHERE p.parsed
), erecords AS (
  SELECT symbol, period_type, k AS period_key, json_extract(sec, '$."' || k || '"') AS rec
  FROM (SELECT *, unnest(json_keys(sec)) AS k FROM esections WHERE json_type(sec) = 'OBJECT')
)
SELECT symbol, period_type, period_key,
       CASE WHEN regexp_matches(json_extract_string(rec, '$.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(json_extract_string(rec, '$.date'), '%Y-%m-%d')::DATE END AS date,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.epsActual') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.epsActual') AS DOUBLE) END AS EPS,
       CASE WHEN period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.epsEstimate') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.epsEstimate') AS DOUBLE) END END AS epsEstimate,
       CASE WHEN period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.epsDifference') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.epsDifference') AS DOUBLE) END END AS epsDifference,
       CASE WHEN period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(rec, '$.surprisePercent') AS DOUBLE)) THEN TRY_CAST(json_extract_string(rec, '$.surprisePercent') AS DOUBLE) END END AS surprisePercent
FROM erecords
