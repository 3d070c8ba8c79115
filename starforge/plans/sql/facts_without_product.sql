-- Fact lines whose product key reaches no product dimension row.
WITH f AS ({{fact_sales}}),
dp AS ({{dim_products}})
SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM dp WHERE dp.product_key = f.product_key)
