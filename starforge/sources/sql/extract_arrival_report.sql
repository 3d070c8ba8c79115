-- One row per dropped file: table, arrival time, all lines, data lines and rejected lines.
WITH lines AS (
  SELECT file_name, received_at, line_no, line,
         CASE WHEN starts_with(file_name, 'source_crm/cust_info/') THEN 'crm_cust_info' WHEN starts_with(file_name, 'source_crm/prd_info/') THEN 'crm_prd_info' WHEN starts_with(file_name, 'source_crm/sales_details/') THEN 'crm_sales_details' WHEN starts_with(file_name, 'source_erp/cust_az12/') THEN 'erp_cust_az12' WHEN starts_with(file_name, 'source_erp/loc_a101/') THEN 'erp_loc_a101' WHEN starts_with(file_name, 'source_erp/px_cat_g1v2/') THEN 'erp_px_cat_g1v2' END AS table_name,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM extract_lines
), flagged AS (
  SELECT *, line_no <> 1 AND trim(t, ' ') <> '' AS is_data, string_split(t, ',') AS f
  FROM lines
), classified AS (
  SELECT file_name, received_at, line_no, line, table_name, is_data,
    CASE WHEN is_data THEN CASE table_name
      WHEN 'crm_cust_info' THEN CASE WHEN len(f) <> 7 THEN 'field_count' WHEN NOT ((f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) END) IS NOT NULL)) THEN 'bad_value' END
      WHEN 'crm_prd_info' THEN CASE WHEN len(f) <> 7 THEN 'field_count' WHEN NOT ((f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL) AND (f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL) AND (f[6] = '' OR (CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[6], '%Y-%m-%d') WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[7], '%Y-%m-%d') WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[7], '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) THEN 'bad_value' END
      WHEN 'crm_sales_details' THEN CASE WHEN len(f) <> 9 THEN 'field_count' WHEN NOT ((f[3] = '' OR (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END) IS NOT NULL) AND (f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL) AND (f[5] = '' OR (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NOT NULL) AND (f[6] = '' OR (CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END) IS NOT NULL) AND (f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END) IS NOT NULL) AND (f[8] = '' OR (CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END) IS NOT NULL) AND (f[9] = '' OR (CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END) IS NOT NULL)) THEN 'bad_value' END
      WHEN 'erp_cust_az12' THEN CASE WHEN len(f) <> 3 THEN 'field_count' WHEN NOT ((f[2] = '' OR (CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END) IS NOT NULL)) THEN 'bad_value' END
      WHEN 'erp_loc_a101' THEN CASE WHEN len(f) <> 2 THEN 'field_count' WHEN NOT (TRUE) THEN 'bad_value' END
      WHEN 'erp_px_cat_g1v2' THEN CASE WHEN len(f) <> 4 THEN 'field_count' WHEN NOT (TRUE) THEN 'bad_value' END
    END END AS reason
  FROM flagged
)
SELECT file_name, any_value(table_name) AS table_name, min(received_at) AS received_at,
       count(*) AS total_lines, count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
FROM classified
GROUP BY file_name
