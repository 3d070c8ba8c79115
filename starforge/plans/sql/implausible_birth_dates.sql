-- Raw birth dates before 1924-01-01 or after the run date.
SELECT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-07-01'
