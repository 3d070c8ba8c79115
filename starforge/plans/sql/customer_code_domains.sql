-- Distinct raw values of the code columns of crm_cust_info, NULL included.
SELECT DISTINCT 'cst_gndr' AS column_name, cst_gndr AS value FROM crm_cust_info
UNION
SELECT DISTINCT 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
