-- Sales, units, lines and distinct orders per order month and product line.
WITH f AS ({{fact_sales}}),
dp AS ({{dim_products}})
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, dp.product_line,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(*) AS line_count, count(DISTINCT f.order_number) AS order_count
FROM f
LEFT JOIN dp ON dp.product_key = f.product_key
GROUP BY 1, 2
