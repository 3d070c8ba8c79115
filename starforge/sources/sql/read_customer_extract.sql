-- Typed rows of the crm_cust_info extract files: data lines with 7 comma-separated
-- fields whose typed fields all parse; empty fields are NULL, other text is kept as is.
WITH lines AS (
  SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM extract_lines
  WHERE starts_with(file_name, 'source_crm/cust_info/')
), data AS (
  SELECT file_name, line_no, string_split(t, ',') AS f
  FROM lines
  WHERE line_no <> 1 AND trim(t, ' ') <> ''
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cst_idd,
       nullif(f[2], '') AS cst_key,
       nullif(f[3], '') AS cst_firstname,
       nullif(f[4], '') AS cst_lastname,
       nullif(f[5], '') AS cst_marital_status,
       nullif(f[6], '') AS cst_gndr,
       CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) END AS cst_create_date
FROM data
WHERE len(f) = 7
  AND (f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) END) IS NOT NULL)
