SELECT DISTINCT code AS symbol FROM listings WHERE type = 'Common Stock'
