-- Raw ship dates not positive, not 8 characters or outside 19000101..20260303; 0 shown as NULL.
SELECT nullif(sls_ship_dt, 0) AS sls_ship_dt FROM crm_sales_details
WHERE sls_ship_dt <= 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 OR sls_ship_dt > 20260303 OR sls_ship_dt < 19000101
