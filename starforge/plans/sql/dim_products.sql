-- Product dimension: current silver product versions left-joined to categories, numbered 1..N.
WITH p AS ({{silver_products}}),
g AS ({{silver_categories}}),
j AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         g.cat AS category, g.subcat AS subcategory, g.maintenance AS maintenance_required, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM p
  LEFT JOIN g ON upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
  WHERE p.prd_end_dt IS NULL
)
SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
         product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
         maintenance_required NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, maintenance_required,
       cost, product_line, start_date
FROM j
