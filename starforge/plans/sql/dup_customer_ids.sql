-- Raw customer ids held by more than one row, plus the NULL-id group whatever its size.
SELECT cst_idd, count(*) AS row_count FROM crm_cust_info GROUP BY cst_idd HAVING count(*) > 1 OR cst_idd IS NULL
