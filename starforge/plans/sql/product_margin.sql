WITH lines AS (
  SELECT row_number() OVER () AS i, *, upper(rtrim(sls_prd_key, ' ')) AS product FROM ({{silver_sales}})
), versions AS (
  SELECT *, upper(rtrim(prd_key, ' ')) AS product FROM ({{silver_products}})
), picked AS (
  SELECT l.i, any_value(l.product) AS product, any_value(l.sls_sales) AS sales, any_value(l.sls_quantity) AS quantity, count(v.product) > 0 AS found,
         first(v.prd_cost ORDER BY v.prd_start_dt DESC, v.prd_id DESC NULLS LAST, v.prd_cost DESC NULLS LAST) AS cost
  FROM lines l LEFT JOIN versions v ON v.product = l.product AND v.prd_start_dt <= l.sls_order_dt AND (v.prd_end_dt IS NULL OR l.sls_order_dt <= v.prd_end_dt)
  GROUP BY l.i
), totals AS (
  SELECT product AS product_number, count(*) AS line_count, count(*) FILTER (found AND sales IS NOT NULL AND quantity IS NOT NULL) AS costed_lines,
         CAST(sum(sales) FILTER (found AND sales IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS total_sales,
         CAST(sum(CAST(quantity AS BIGINT) * cost) FILTER (found AND sales IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS total_cost
  FROM picked GROUP BY product
)
SELECT *, total_sales - total_cost AS margin, CASE WHEN total_sales <> 0 THEN (total_sales - total_cost) / total_sales END AS margin_share FROM totals
