-- Values of crm_prd_info with leading or trailing ASCII spaces, with the rows holding them.
WITH v AS (
  SELECT 'prd_nm' AS column_name, prd_nm AS value FROM crm_prd_info
)
SELECT column_name, value, count(*) AS row_count FROM v WHERE value <> trim(value, ' ') GROUP BY column_name, value
