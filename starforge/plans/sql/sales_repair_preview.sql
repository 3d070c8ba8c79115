-- Distinct before/after tuples of the amount and price repairs on inconsistent raw lines.
WITH r AS (
  SELECT sls_sales AS old_sls_sales,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         sls_price AS old_sls_price,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                   THEN CAST(trunc(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0)) AS BIGINT)
                   ELSE sls_price END AS INTEGER) AS sls_price
  FROM crm_sales_details
  WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
     OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
     OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
)
SELECT DISTINCT * FROM r ORDER BY sls_sales ASC NULLS FIRST, sls_price ASC NULLS FIRST
