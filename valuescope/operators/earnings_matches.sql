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
esections AS (
  SELECT p.symbol, s.period_type, json_extract(p.body, '$.Earnings.' || s.sec) AS sec
  FROM parsed p, (VALUES ('History', 'quarterly'), ('Annual', 'yearly')) s(sec, period_type)
  WHERE p.parsed
), erecords AS (
  SELECT symbol, period_type, k AS period_key, json_extract(sec, '$."' || k || '"') AS rec
  FROM (SELECT *, unnest(json_keys(sec)) AS k FROM esections WHERE json_type(sec) = 'OBJECT')
),
bs AS (SELECT symbol, period_type, json_extract_string(rec, '$.date') AS dt, json_extract_string(rec, '$.filing_date') AS ft,
              json_extract_string(rec, '$.currency_symbol') AS cur, rec FROM records WHERE statement = 'Balance_Sheet'),
cf AS (SELECT symbol, period_type, json_extract_string(rec, '$.date') AS dt, json_extract_string(rec, '$.filing_date') AS ft,
              json_extract_string(rec, '$.currency_symbol') AS cur, json_extract_string(rec, '$.netIncome') AS ni, rec
       FROM records WHERE statement = 'Cash_Flow'),
inc AS (SELECT symbol, period_type, json_extract_string(rec, '$.date') AS dt, json_extract_string(rec, '$.filing_date') AS ft,
               json_extract_string(rec, '$.currency_symbol') AS cur, json_extract_string(rec, '$.netIncome') AS ni
        FROM records WHERE statement = 'Income_Statement'),
m AS (
  SELECT bs.symbol, bs.period_type, bs.dt, bs.ft, bs.cur, bs.rec AS brec, cf.rec AS crec
  FROM bs JOIN cf ON bs.symbol = cf.symbol AND bs.period_type = cf.period_type AND bs.dt IS NOT DISTINCT FROM cf.dt
                 AND bs.ft IS NOT DISTINCT FROM cf.ft AND bs.cur IS NOT DISTINCT FROM cf.cur
          JOIN inc ON inc.symbol = bs.symbol AND inc.period_type = bs.period_type AND inc.dt IS NOT DISTINCT FROM bs.dt
                 AND inc.ft IS NOT DISTINCT FROM bs.ft AND inc.cur IS NOT DISTINCT FROM bs.cur
                 AND inc.ni IS NOT DISTINCT FROM cf.ni
),
em AS (
  SELECT m.*, e.rec AS erec FROM m JOIN erecords e
    ON e.symbol = m.symbol AND e.period_type = m.period_type AND json_extract_string(e.rec, '$.date') IS NOT DISTINCT FROM m.dt
)
SELECT symbol, period_type, CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS date,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.epsActual') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.epsActual') AS DOUBLE) END AS EPS,
       CASE WHEN period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.epsEstimate') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.epsEstimate') AS DOUBLE) END END AS epsEstimate,
       CASE WHEN period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.epsDifference') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.epsDifference') AS DOUBLE) END END AS epsDifference,
       CASE WHEN period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.surprisePercent') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.surprisePercent') AS DOUBLE) END END AS surprisePercent
FROM em
