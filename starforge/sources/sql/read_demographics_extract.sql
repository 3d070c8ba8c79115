-- Typed rows of the erp_cust_az12 extract files: data lines with 3 comma-separated
-- fields whose typed fields all parse; empty fields are NULL, other text is kept as is.
WITH lines AS (
  SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM extract_lines
  WHERE starts_with(file_name, 'source_erp/cust_az12/')
), data AS (
  SELECT file_name, line_no, string_split(t, ',') AS f
  FROM lines
  WHERE line_no <> 1 AND trim(t, ' ') <> ''
)
SELECT file_name, line_no,
       nullif(f[1], '') AS cid,
       CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS bdate,
       nullif(f[3], '') AS gen
FROM data
WHERE len(f) = 3
  AND (f[2] = '' OR (CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END) IS NOT NULL)
