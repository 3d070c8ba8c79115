-- Distinct raw values of the code columns of erp_cust_az12, NULL included.
SELECT DISTINCT 'gen' AS column_name, gen AS value FROM erp_cust_az12
