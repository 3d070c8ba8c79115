-- Typed rows of the crm_prd_info extract files: data lines with 7 comma-separated
-- fields whose typed fields all parse; empty fields are NULL, other text is kept as is.
WITH lines AS (
  SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM extract_lines
  WHERE starts_with(file_name, 'source_crm/prd_info/')
), data AS (
  SELECT file_name, line_no, string_split(t, ',') AS f
  FROM lines
  WHERE line_no <> 1 AND trim(t, ' ') <> ''
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS prd_id,
       nullif(f[2], '') AS prd_key,
       nullif(f[3], '') AS prd_nm,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS prd_cost,
       nullif(f[5], '') AS prd_line,
       CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[6], '%Y-%m-%d') WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END AS prd_start_dt,
       CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[7], '%Y-%m-%d') WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[7], '%Y-%m-%d %H:%M:%S') END AS prd_end_dt
FROM data
WHERE len(f) = 7
  AND (f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL) AND (f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL) AND (f[6] = '' OR (CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[6], '%Y-%m-%d') WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[7], '%Y-%m-%d') WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[7], '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)
