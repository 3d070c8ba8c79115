-- Customer dimension rows and distinct customers per country and gender.
WITH dc AS ({{dim_customers}})
SELECT country, gender, count(*) AS customer_rows, count(DISTINCT customer_id) AS distinct_customers
FROM dc
GROUP BY country, gender
