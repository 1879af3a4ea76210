WITH f AS (
  SELECT split_part(path, '/', 1) AS folder,
         CASE WHEN strpos(path, '/') > 0 THEN substr(path, strpos(path, '/') + 1) END AS name
  FROM file_listing WHERE size_bytes > 0
), inv AS (
  SELECT DISTINCT folder,
         CASE WHEN regexp_matches(name, '^.+\.[^.]*$') THEN regexp_extract(name, '^(.+)\.[^.]*$', 1) ELSE name END AS stem
  FROM f WHERE name IS NOT NULL AND name <> ''
), cs AS (SELECT DISTINCT code AS symbol FROM listings WHERE type = 'Common Stock'),
needs AS (
  SELECT symbol, 'fundamentals' AS dataset FROM cs WHERE symbol NOT IN (SELECT stem FROM inv WHERE folder = 'data')
  UNION ALL
  SELECT symbol, 'prices' FROM cs WHERE symbol NOT IN (SELECT stem FROM inv WHERE folder = 'EOD')
), numbered AS (
  SELECT row_number() OVER (ORDER BY dataset COLLATE "C", symbol COLLATE "C") AS seq, dataset, symbol,
         CASE WHEN dataset = 'fundamentals' THEN 'https://data.example.invalid/api/fundamentals/' || symbol || '.US'
              ELSE 'https://data.example.invalid/api/eod/' || symbol || '.csv' END AS url,
         CASE WHEN dataset = 'fundamentals' THEN '' ELSE 'order=d&fmt=csv' END AS params
  FROM needs
)
SELECT seq, dataset, symbol, url, params FROM numbered WHERE seq <= 150000
