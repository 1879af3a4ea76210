WITH f AS (
  SELECT split_part(path, '/', 1) AS folder,
         CASE WHEN strpos(path, '/') > 0 THEN substr(path, strpos(path, '/') + 1) END AS name
  FROM file_listing WHERE size_bytes > 0
)
SELECT DISTINCT folder,
       CASE WHEN regexp_matches(name, '^.+\.[^.]*$') THEN regexp_extract(name, '^(.+)\.[^.]*$', 1) ELSE name END AS stem
FROM f WHERE name IS NOT NULL AND name <> ''
