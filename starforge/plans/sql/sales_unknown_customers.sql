-- Raw order lines whose customer id is NOT IN the non-NULL raw customer ids.
SELECT * FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT cst_idd FROM crm_cust_info WHERE cst_idd IS NOT NULL)
