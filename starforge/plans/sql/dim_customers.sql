-- Customer dimension: silver customers left-joined to demographics and locations, numbered 1..N.
WITH c AS ({{silver_customers}}),
d AS ({{silver_demographics}}),
l AS ({{silver_locations}}),
j AS (
  SELECT c.cst_idd AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
         c.cst_create_date AS create_date
  FROM c
  LEFT JOIN d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
  LEFT JOIN l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
)
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
         last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
         birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key,
       customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
FROM j
