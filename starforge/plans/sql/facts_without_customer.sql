-- Fact lines whose customer key reaches no customer dimension row.
WITH f AS ({{fact_sales}}),
dc AS ({{dim_customers}})
SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM dc WHERE dc.customer_key = f.customer_key)
