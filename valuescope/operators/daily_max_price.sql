WITH v AS (
  SELECT symbol, CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS date, adjusted_close
  FROM eod_prices
)
SELECT symbol, date, max(adjusted_close) AS adjusted_close, count(*) AS n_rows
FROM v WHERE date IS NOT NULL GROUP BY symbol, date
