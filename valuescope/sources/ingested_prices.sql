WITH ok AS (
  SELECT download_id, symbol, requested_at, body FROM price_payloads WHERE http_status = 200 AND body IS NOT NULL
), lines AS (
  SELECT download_id, symbol, requested_at,
         list_transform(string_split(body, E'\n'), lambda x: regexp_replace(x, E'\r$', '')) AS ls
  FROM ok
), data AS (
  SELECT download_id, symbol, requested_at, unnest(ls[2:len(ls) - 1]) AS line FROM lines WHERE len(ls) >= 3
), fields AS (
  SELECT download_id, symbol, requested_at, string_split(line, ',') AS f FROM data
), parsed AS (
  SELECT download_id, symbol, requested_at, CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(f[1], '%Y-%m-%d')::DATE END AS date,
         CASE WHEN isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS open, CASE WHEN isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS high, CASE WHEN isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS low,
         CASE WHEN isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN TRY_CAST(f[5] AS DOUBLE) END AS close, CASE WHEN isfinite(TRY_CAST(f[6] AS DOUBLE)) THEN TRY_CAST(f[6] AS DOUBLE) END AS adjusted_close, coalesce(TRY_CAST(f[7] AS BIGINT), CASE WHEN TRY_CAST(f[7] AS DOUBLE) = floor(TRY_CAST(f[7] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(f[7] AS DOUBLE) AS BIGINT) END) AS volume
  FROM fields
),
v AS (
  SELECT symbol, CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS date, adjusted_close, close, volume, timezone('UTC', fetched_at) AS fetched_at
  FROM eod_prices
  UNION ALL
  SELECT symbol, date, adjusted_close, close, volume, timezone('UTC', requested_at) FROM parsed WHERE date IS NOT NULL
), newest AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY symbol, date) AS newest_at FROM v WHERE date IS NOT NULL
)
SELECT symbol, date, max(adjusted_close) AS adjusted_close, max(close) AS close, max(volume) AS volume,
       max(fetched_at) AS fetched_at
FROM newest WHERE fetched_at = newest_at GROUP BY symbol, date
