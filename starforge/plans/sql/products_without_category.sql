-- Current products whose category id matches no category row.
WITH dp AS ({{dim_products}})
SELECT product_key, product_number, category_id
FROM dp
WHERE NOT EXISTS (
  SELECT 1 FROM erp_px_cat_g1v2 g WHERE upper(rtrim(g.id, ' ')) = upper(rtrim(dp.category_id, ' '))
)
