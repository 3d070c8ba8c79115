WITH daily AS (
  SELECT * FROM crm_cust_info WHERE cst_idd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cst_idd, cst_create_date
    ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) = 1
), counted AS (
  SELECT cst_idd, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE WHEN upper(trim(cst_marital_status, ' ')) = 'S' THEN 'Single' WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date AS valid_from
  FROM daily QUALIFY cst_create_date IS NOT NULL OR max(cst_create_date) OVER (PARTITION BY cst_idd) IS NULL
), changed AS (
  SELECT * FROM counted
  WINDOW w AS (PARTITION BY cst_idd ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) IS DISTINCT FROM
    (lag(cst_key) OVER w, lag(cst_firstname) OVER w, lag(cst_lastname) OVER w, lag(cst_marital_status) OVER w, lag(cst_gndr) OVER w)
)
SELECT *, CAST(lead(valid_from) OVER (PARTITION BY cst_idd ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to FROM changed
