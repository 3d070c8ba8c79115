-- Per order month: fact lines shipped, shipped after the due date, and the late share.
WITH f AS ({{fact_sales}})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) FILTER (WHERE shipping_date IS NOT NULL) AS shipped_lines,
       count(*) FILTER (WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL AND shipping_date > due_date) AS late_lines,
       CASE WHEN count(*) FILTER (WHERE shipping_date IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL AND shipping_date > due_date)
                 / count(*) FILTER (WHERE shipping_date IS NOT NULL) END AS late_share
FROM f
WHERE order_date IS NOT NULL
GROUP BY 1
