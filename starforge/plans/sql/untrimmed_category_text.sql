-- Values of erp_px_cat_g1v2 with leading or trailing ASCII spaces, with the rows holding them.
WITH v AS (
  SELECT 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
  UNION ALL
  SELECT 'subcat' AS column_name, subcat AS value FROM erp_px_cat_g1v2
  UNION ALL
  SELECT 'maintenance' AS column_name, maintenance AS value FROM erp_px_cat_g1v2
)
SELECT column_name, value, count(*) AS row_count FROM v WHERE value <> trim(value, ' ') GROUP BY column_name, value
