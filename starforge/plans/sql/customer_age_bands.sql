-- Customers, fact lines and sales per age band at the run date (2026-07-01); unknown birth dates apart.
WITH dc AS ({{dim_customers}}),
f AS ({{fact_sales}}),
aged AS (
  SELECT customer_key, customer_id,
         CASE WHEN birthdate IS NULL THEN 'unknown'
              ELSE CASE
                WHEN a BETWEEN 0 AND 24 THEN 'under 25' WHEN a BETWEEN 25 AND 34 THEN '25-34'
                WHEN a BETWEEN 35 AND 44 THEN '35-44' WHEN a BETWEEN 45 AND 54 THEN '45-54'
                WHEN a BETWEEN 55 AND 64 THEN '55-64' WHEN a >= 65 THEN '65+' ELSE 'unknown' END
         END AS age_band
  FROM (
    SELECT *, 2026 - year(birthdate)
              - CASE WHEN 7 < month(birthdate) OR (7 = month(birthdate) AND 1 < day(birthdate)) THEN 1 ELSE 0 END AS a
    FROM dc
  )
),
people AS (SELECT age_band, count(DISTINCT customer_id) AS customers FROM aged GROUP BY age_band),
bought AS (
  SELECT aged.age_band, count(*) AS fact_lines, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM f JOIN aged ON aged.customer_key = f.customer_key
  GROUP BY aged.age_band
)
SELECT p.age_band, p.customers, CAST(coalesce(b.fact_lines, 0) AS BIGINT) AS fact_lines, b.total_sales
FROM people p LEFT JOIN bought b ON b.age_band = p.age_band
