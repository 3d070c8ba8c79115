-- Distinct raw values of the code columns of erp_px_cat_g1v2, NULL included.
SELECT DISTINCT 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
UNION
SELECT DISTINCT 'subcat' AS column_name, subcat AS value FROM erp_px_cat_g1v2
UNION
SELECT DISTINCT 'maintenance' AS column_name, maintenance AS value FROM erp_px_cat_g1v2
