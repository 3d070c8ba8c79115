-- Typed rows of the erp_px_cat_g1v2 extract files: data lines with 4 comma-separated
-- fields whose typed fields all parse; empty fields are NULL, other text is kept as is.
WITH lines AS (
  SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM extract_lines
  WHERE starts_with(file_name, 'source_erp/px_cat_g1v2/')
), data AS (
  SELECT file_name, line_no, string_split(t, ',') AS f
  FROM lines
  WHERE line_no <> 1 AND trim(t, ' ') <> ''
)
SELECT file_name, line_no,
       nullif(f[1], '') AS id,
       nullif(f[2], '') AS cat,
       nullif(f[3], '') AS subcat,
       nullif(f[4], '') AS maintenance
FROM data
WHERE len(f) = 4
  AND TRUE
