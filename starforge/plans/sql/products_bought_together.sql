WITH baskets AS (
  SELECT DISTINCT upper(rtrim(f.order_number, ' ')) AS o, upper(rtrim(p.product_number, ' ')) AS p
  FROM ({{fact_sales}}) f JOIN ({{dim_products}}) p USING (product_key) WHERE f.order_number IS NOT NULL
), single AS (SELECT p, count(*) AS n FROM baskets GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS order_count FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, order_count, a.n AS orders_a, b.n AS orders_b,
       CAST(order_count AS DOUBLE) * (SELECT count(DISTINCT o) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.p = product_a JOIN single b ON b.p = product_b
