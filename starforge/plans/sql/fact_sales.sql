-- Sales fact: silver order lines with surrogate keys of the current product and the customer.
WITH s AS ({{silver_sales}}),
dp AS ({{dim_products}}),
dc AS ({{dim_customers}})
SELECT s.sls_ord_num AS order_number, dp.product_key, dc.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM s
LEFT JOIN dp ON upper(rtrim(dp.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN dc ON dc.customer_id = s.sls_cust_id
