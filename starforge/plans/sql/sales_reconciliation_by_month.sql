WITH numbered AS (SELECT row_number() OVER () AS i, sls_sales AS delivered FROM crm_sales_details),
cleaned AS (SELECT row_number() OVER () AS i, * FROM ({{silver_sales}})),
source AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS source_lines, CAST(sum(delivered) AS BIGINT) AS source_amount,
         CAST(sum(sls_sales) AS BIGINT) AS silver_amount, count(*) FILTER (delivered IS DISTINCT FROM sls_sales) AS repaired_lines
  FROM numbered JOIN cleaned USING (i) GROUP BY 1
), fact AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS fact_lines, CAST(sum(sales_amount) AS BIGINT) AS fact_amount,
         count(*) FILTER (product_key IS NULL) AS lines_without_product, count(*) FILTER (customer_key IS NULL) AS lines_without_customer
  FROM ({{fact_sales}}) GROUP BY 1
)
SELECT source.*, fact.* EXCLUDE (m) FROM source JOIN fact ON order_month IS NOT DISTINCT FROM m
