-- Products ranked by total sales (ties share a rank), ranks 1 to 10.
WITH f AS ({{fact_sales}}),
dp AS ({{dim_products}}),
t AS (
  SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM f WHERE product_key IS NOT NULL GROUP BY product_key HAVING sum(sales_amount) IS NOT NULL
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank FROM t)
SELECT r.product_key, dp.product_number, r.total_sales, r.sales_rank
FROM r JOIN dp ON dp.product_key = r.product_key
WHERE r.sales_rank <= 10
