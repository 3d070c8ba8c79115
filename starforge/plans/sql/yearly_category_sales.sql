-- Sales and lines per order year and category, beside the same category's previous calendar year.
WITH f AS ({{fact_sales}}),
dp AS ({{dim_products}}),
t AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, dp.category,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(*) AS line_count
  FROM f LEFT JOIN dp ON dp.product_key = f.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT t.order_year, t.category, t.total_sales, t.line_count, p.total_sales AS previous_year_sales
FROM t LEFT JOIN t p ON p.order_year = t.order_year - 1 AND p.category IS NOT DISTINCT FROM t.category
