-- Files holding exactly the same (line_no, line) set as an earlier file of the same folder.
WITH files AS (
  SELECT file_name, min(received_at) AS received_at,
         regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
         list(struct_pack(n := line_no, l := line) ORDER BY line_no, line) AS content
  FROM extract_lines
  GROUP BY file_name
), grouped AS (
  SELECT *, first_value(file_name) OVER (
      PARTITION BY folder, content ORDER BY received_at, file_name) AS first_file
  FROM files
)
SELECT file_name, first_file, received_at FROM grouped WHERE file_name <> first_file
