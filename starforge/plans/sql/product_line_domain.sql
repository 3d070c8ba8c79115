-- Distinct raw values of the code columns of crm_prd_info, NULL included.
SELECT DISTINCT 'prd_line' AS column_name, prd_line AS value FROM crm_prd_info
