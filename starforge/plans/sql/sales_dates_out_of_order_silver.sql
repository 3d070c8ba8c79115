-- Cleaned order lines whose order date falls after the ship or due date.
WITH s AS ({{silver_sales}})
SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt FROM s
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
