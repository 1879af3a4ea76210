WITH v AS (
  SELECT symbol, CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS date, adjusted_close, fetched_at
  FROM eod_prices
), newest AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY symbol, date) AS newest_at FROM v WHERE date IS NOT NULL
), daily AS (
  SELECT symbol, date, max(adjusted_close) AS price FROM newest WHERE fetched_at = newest_at
  GROUP BY symbol, date HAVING max(adjusted_close) > 0
), stocks AS (
  SELECT DISTINCT code AS symbol FROM listings WHERE type = 'Common Stock'
), moves AS (
  SELECT symbol, lag(date) OVER w AS s, date AS e, price / lag(price) OVER w - 1 AS r
  FROM daily WHERE symbol IN (SELECT symbol FROM stocks) WINDOW w AS (PARTITION BY symbol ORDER BY date)
), pairs AS (
  SELECT a.symbol, b.symbol AS peer, round(corr(a.r, b.r), 9) AS correlation, count(*) AS n_days
  FROM moves a JOIN moves b ON a.s = b.s AND a.e = b.e AND a.symbol <> b.symbol
  GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 120 AND stddev_pop(a.r) >= 1e-12 AND stddev_pop(b.r) >= 1e-12
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank, peer, correlation, n_days
FROM pairs QUALIFY rank <= 5
