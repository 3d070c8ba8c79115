-- Raw order dates whose decimal text is not 8 characters long.
SELECT sls_order_dt FROM crm_sales_details WHERE length(CAST(sls_order_dt AS VARCHAR)) <> 8
