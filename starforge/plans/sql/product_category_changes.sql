-- Product numbers whose versions carry more than one category id, one row per (number, category).
WITH p AS ({{silver_products}}),
c AS (
  SELECT prd_key, cat_id, count(*) AS versions, min(prd_start_dt) AS first_start
  FROM p WHERE prd_key IS NOT NULL
  GROUP BY prd_key, cat_id
)
SELECT c.prd_key, c.cat_id, c.versions, c.first_start
FROM c
WHERE c.prd_key IN (SELECT prd_key FROM c GROUP BY prd_key HAVING count(*) > 1)
