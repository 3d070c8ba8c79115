-- Raw order lines whose product number is NOT IN the raw product numbers (case and trailing spaces ignored).
SELECT * FROM crm_sales_details
WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT upper(rtrim(substr(prd_key, 7), ' ')) FROM crm_prd_info)
