-- Typed rows of the crm_sales_details extract files: data lines with 9 comma-separated
-- fields whose typed fields all parse; empty fields are NULL, other text is kept as is.
WITH lines AS (
  SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM extract_lines
  WHERE starts_with(file_name, 'source_crm/sales_details/')
), data AS (
  SELECT file_name, line_no, string_split(t, ',') AS f
  FROM lines
  WHERE line_no <> 1 AND trim(t, ' ') <> ''
)
SELECT file_name, line_no,
       nullif(f[1], '') AS sls_ord_num,
       nullif(f[2], '') AS sls_prd_key,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS sls_cust_id,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS sls_order_dt,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS sls_ship_dt,
       CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS sls_due_dt,
       CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS sls_sales,
       CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS sls_quantity,
       CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS sls_price
FROM data
WHERE len(f) = 9
  AND (f[3] = '' OR (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END) IS NOT NULL) AND (f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL) AND (f[5] = '' OR (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NOT NULL) AND (f[6] = '' OR (CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END) IS NOT NULL) AND (f[8] = '' OR (CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END) IS NOT NULL) AND (f[9] = '' OR (CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END) IS NOT NULL)
