WITH v AS (
  SELECT symbol, CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS date,
         adjusted_close, close, volume, timezone('UTC', fetched_at) AS fetched_at
  FROM eod_prices
), newest AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY symbol, date) AS newest_at FROM v WHERE date IS NOT NULL
)
SELECT symbol, date, max(adjusted_close) AS adjusted_close, max(close) AS close, max(volume) AS volume,
       max(fetched_at) AS fetched_at
FROM newest WHERE fetched_at = newest_at GROUP BY symbol, date
