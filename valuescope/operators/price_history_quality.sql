WITH v AS (
  SELECT *, CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS date
  FROM eod_prices
), totals AS (
  SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE date IS NULL) AS n_bad_dates,
         min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS n_days,
         count(DISTINCT download_id) AS n_downloads, count(*) FILTER (WHERE adjusted_close IS NULL) AS n_null_adjusted
  FROM v GROUP BY symbol
), groups AS (
  SELECT symbol, count(*) AS c FROM eod_prices
  GROUP BY symbol, trade_date, open, high, low, close, adjusted_close, volume, download_id, fetched_at
), repeats AS (SELECT symbol, sum(c - 1) AS n_repeated FROM groups GROUP BY symbol),
conflicts AS (
  SELECT symbol, count(DISTINCT date) AS n_conflict_days FROM (
    SELECT symbol, date, download_id FROM v WHERE date IS NOT NULL AND adjusted_close IS NOT NULL
    GROUP BY symbol, date, download_id HAVING count(DISTINCT adjusted_close) >= 2) GROUP BY symbol
)
SELECT t.symbol, t.n_rows, t.n_bad_dates, t.first_day, t.last_day, t.n_days, t.n_downloads,
       r.n_repeated, coalesce(c.n_conflict_days, 0) AS n_conflict_days, t.n_null_adjusted
FROM totals t JOIN repeats r USING (symbol) LEFT JOIN conflicts c USING (symbol)
