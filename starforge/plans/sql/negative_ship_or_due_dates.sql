-- Negative raw ship and due dates, one row per failed check.
SELECT 'sls_ship_dt' AS column_name, sls_ship_dt AS value FROM crm_sales_details WHERE sls_ship_dt < 0
UNION ALL
SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details WHERE sls_due_dt < 0
