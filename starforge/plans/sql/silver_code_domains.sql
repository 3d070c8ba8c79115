-- Distinct values of the standardised silver columns.
WITH c AS ({{silver_customers}}),
p AS ({{silver_products}}),
d AS ({{silver_demographics}}),
l AS ({{silver_locations}})
SELECT DISTINCT 'crm_cust_info.cst_marital_status' AS column_name, cst_marital_status AS value FROM c
UNION SELECT DISTINCT 'crm_cust_info.cst_gndr', cst_gndr FROM c
UNION SELECT DISTINCT 'crm_prd_info.prd_line', prd_line FROM p
UNION SELECT DISTINCT 'erp_cust_az12.gen', gen FROM d
UNION SELECT DISTINCT 'erp_loc_a101.cntry', cntry FROM l
