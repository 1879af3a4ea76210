WITH d AS (
  SELECT *, CASE WHEN regexp_matches(file_name, '^.+\.[^.]*$') THEN regexp_extract(file_name, '^(.+)\.[^.]*$', 1)
                 ELSE file_name END AS symbol
  FROM fundamental_docs WHERE regexp_matches(body, '^\s*\{')
)
SELECT symbol, download_id, body FROM d
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, download_id DESC) = 1
