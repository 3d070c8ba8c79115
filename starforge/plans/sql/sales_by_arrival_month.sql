WITH received AS (SELECT DISTINCT file_name, received_at FROM extract_lines),
crm_sales_details AS (
  SELECT s.* EXCLUDE (file_name, line_no), r.received_at FROM ({{read_sales_extract}}) s JOIN received r USING (file_name)
), monthly AS (
  SELECT sls_order_dt, received_month, sls_sales FROM (
    SELECT c.*, r.received_month FROM
      (SELECT row_number() OVER () AS i, * FROM ({{silver_sales}})) c
      JOIN (SELECT row_number() OVER () AS i, CAST(date_trunc('month', received_at) AS DATE) AS received_month FROM crm_sales_details) r USING (i))
), totals AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, received_month, count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales
  FROM monthly GROUP BY ALL
)
SELECT *, CAST(sum(line_count) OVER w AS BIGINT) AS known_lines, CAST(sum(total_sales) OVER w AS BIGINT) AS known_sales
FROM totals WINDOW w AS (PARTITION BY order_month ORDER BY received_month)
