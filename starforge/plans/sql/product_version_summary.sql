-- Versions, first start, open versions and current start per product number.
WITH p AS ({{silver_products}})
SELECT prd_key, count(*) AS version_count, min(prd_start_dt) AS first_start,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions,
       max(prd_start_dt) FILTER (WHERE prd_end_dt IS NULL) AS current_start
FROM p
GROUP BY prd_key
