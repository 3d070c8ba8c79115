-- Lookup keys, as the gold joins compare them, held by more than one row.
WITH d AS ({{silver_demographics}}),
l AS ({{silver_locations}}),
k AS (
  SELECT 'erp_cust_az12' AS table_name, upper(rtrim(cid, ' ')) AS key_value FROM d
  UNION ALL SELECT 'erp_loc_a101', upper(rtrim(cid, ' ')) FROM l
  UNION ALL SELECT 'erp_px_cat_g1v2', upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2
)
SELECT table_name, key_value, count(*) AS row_count
FROM k WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
