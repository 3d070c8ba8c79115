-- Each cleaned order line with every product version valid on its order date.
WITH s AS ({{silver_sales}}),
p AS ({{silver_products}})
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, p.prd_id, p.cat_id, p.prd_cost
FROM s
LEFT JOIN p ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
           AND p.prd_start_dt <= s.sls_order_dt
           AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
