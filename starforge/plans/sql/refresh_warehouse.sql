-- Row counts of the warehouse after a full refresh from the extract lines: the parsed extracts
-- stand in for the bronze tables, and silver and gold are computed over them.
WITH crm_cust_info AS (SELECT * EXCLUDE (file_name, line_no) FROM ({{read_customer_extract}})),
crm_prd_info AS (SELECT * EXCLUDE (file_name, line_no) FROM ({{read_product_extract}})),
crm_sales_details AS (SELECT * EXCLUDE (file_name, line_no) FROM ({{read_sales_extract}})),
erp_cust_az12 AS (SELECT * EXCLUDE (file_name, line_no) FROM ({{read_demographics_extract}})),
erp_loc_a101 AS (SELECT * EXCLUDE (file_name, line_no) FROM ({{read_location_extract}})),
erp_px_cat_g1v2 AS (SELECT * EXCLUDE (file_name, line_no) FROM ({{read_category_extract}}))
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS row_count
UNION ALL
SELECT 'bronze', 'crm_prd_info', (SELECT count(*) FROM crm_prd_info)
UNION ALL
SELECT 'bronze', 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
UNION ALL
SELECT 'bronze', 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12)
UNION ALL
SELECT 'bronze', 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101)
UNION ALL
SELECT 'bronze', 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2)
UNION ALL
SELECT 'silver', 'crm_cust_info', (SELECT count(DISTINCT cst_idd) FROM crm_cust_info)
UNION ALL
SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM crm_prd_info)
UNION ALL
SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
UNION ALL
SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12)
UNION ALL
SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101)
UNION ALL
SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2)
UNION ALL
SELECT 'gold', 'dim_customers', (SELECT count(*) FROM ({{dim_customers}}))
UNION ALL
SELECT 'gold', 'dim_products', (SELECT count(*) FROM ({{dim_products}}))
UNION ALL
SELECT 'gold', 'fact_sales', (SELECT count(*) FROM ({{fact_sales}}))
