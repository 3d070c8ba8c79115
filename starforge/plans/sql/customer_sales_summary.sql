-- Per-customer orders, lines, sales and first and last order dates.
WITH f AS ({{fact_sales}}),
dc AS ({{dim_customers}})
SELECT f.customer_key, any_value(dc.customer_number) AS customer_number, any_value(dc.country) AS country,
       count(DISTINCT f.order_number) AS order_count, count(*) AS line_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM f
JOIN dc ON dc.customer_key = f.customer_key
GROUP BY f.customer_key
