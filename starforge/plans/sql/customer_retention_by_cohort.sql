WITH bought AS (
  SELECT DISTINCT c.customer_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month
  FROM ({{fact_sales}}) f JOIN ({{dim_customers}}) c USING (customer_key) WHERE f.order_date IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INT) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY ALL
