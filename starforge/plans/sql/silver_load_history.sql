WITH counting AS (SELECT * FROM load_audit QUALIFY row_number() OVER (PARTITION BY table_name, run_id, layer ORDER BY started_at DESC) = 1),
runs AS (
  SELECT table_name, run_id, (SELECT min(a.started_at) FROM load_audit a WHERE a.table_name = c.table_name AND a.run_id = c.run_id) AS started_at,
    max(status) FILTER (layer = 'bronze') AS bronze_status, max(status) FILTER (layer = 'silver') AS silver_status,
    max(rows_written) FILTER (layer = 'silver') AS rows_written, max(rows_rejected) FILTER (layer = 'bronze') AS rows_rejected
  FROM counting c GROUP BY table_name, run_id
)
SELECT *, last_value(CASE WHEN silver_status = 'ok' THEN rows_written END IGNORE NULLS) OVER (
  PARTITION BY table_name ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_rows
FROM runs
