-- Cleaned product versions whose cost is still missing or negative.
WITH p AS ({{silver_products}})
SELECT prd_id, prd_key, prd_cost FROM p WHERE prd_cost IS NULL OR prd_cost < 0
