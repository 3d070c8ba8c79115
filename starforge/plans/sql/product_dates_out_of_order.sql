-- Cleaned product versions that end before they start.
WITH p AS ({{silver_products}})
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM p WHERE prd_start_dt > prd_end_dt
