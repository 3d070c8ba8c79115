-- Values of crm_cust_info with leading or trailing ASCII spaces, with the rows holding them.
WITH v AS (
  SELECT 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL
  SELECT 'cst_lastname' AS column_name, cst_lastname AS value FROM crm_cust_info
  UNION ALL
  SELECT 'cst_gndr' AS column_name, cst_gndr AS value FROM crm_cust_info
)
SELECT column_name, value, count(*) AS row_count FROM v WHERE value <> trim(value, ' ') GROUP BY column_name, value
