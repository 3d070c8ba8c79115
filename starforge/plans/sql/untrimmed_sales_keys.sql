-- Values of crm_sales_details with leading or trailing ASCII spaces, with the rows holding them.
WITH v AS (
  SELECT 'sls_ord_num' AS column_name, sls_ord_num AS value FROM crm_sales_details
  UNION ALL
  SELECT 'sls_prd_key' AS column_name, sls_prd_key AS value FROM crm_sales_details
)
SELECT column_name, value, count(*) AS row_count FROM v WHERE value <> trim(value, ' ') GROUP BY column_name, value
