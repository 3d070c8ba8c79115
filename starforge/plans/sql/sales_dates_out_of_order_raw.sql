-- Raw order lines whose order date integer exceeds the ship or due date integer.
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
