-- Failing-row counts of the main row-level checks on every raw table.
SELECT 'crm_cust_info' AS table_name, 'null_id' AS check_name, count(*) FILTER (WHERE cst_idd IS NULL) AS failing_rows, count(*) AS total_rows FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'untrimmed_firstname', count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname, ' ')), count(*) FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'untrimmed_lastname', count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')), count(*) FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'bad_cost', count(*) FILTER (WHERE prd_cost IS NULL OR prd_cost < 0), count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', 'bad_measures', count(*) FILTER (WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)), count(*) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'order_after_ship_or_due', count(*) FILTER (WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt), count(*) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'order_date_length', count(*) FILTER (WHERE length(CAST(sls_order_dt AS VARCHAR)) <> 8), count(*) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'negative_ship', count(*) FILTER (WHERE sls_ship_dt < 0), count(*) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'negative_due', count(*) FILTER (WHERE sls_due_dt < 0), count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', 'implausible_bdate', count(*) FILTER (WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-07-01'), count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_px_cat_g1v2', 'untrimmed_cat', count(*) FILTER (WHERE cat <> trim(cat, ' ')), count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2', 'untrimmed_subcat', count(*) FILTER (WHERE subcat <> trim(subcat, ' ')), count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2', 'untrimmed_maintenance', count(*) FILTER (WHERE maintenance <> trim(maintenance, ' ')), count(*) FROM erp_px_cat_g1v2
