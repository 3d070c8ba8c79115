-- Newest record per non-NULL customer id, names trimmed of spaces, codes decoded as the source rule is written.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY cst_idd
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info
  WHERE cst_idd IS NOT NULL
)
SELECT cst_idd, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE WHEN upper(trim(cst_marital_status, ' ')) = 'S' THEN 'Single'
            WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_marital_status,
       CASE WHEN upper(trim(cst_gndr, ' ')) = 'F' THEN 'Female'
            WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM ranked
WHERE rn = 1
