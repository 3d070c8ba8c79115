WITH begun AS (
  SELECT *, first_value(layer) OVER w = layer AND first_value(table_name) OVER w = table_name AS begins FROM load_audit
  WINDOW w AS (PARTITION BY run_id ORDER BY started_at, layer, table_name)
), numbered AS (
  SELECT *, CAST(sum(CAST(begins AS INT)) OVER (PARTITION BY run_id ORDER BY started_at, layer, table_name) AS INT) AS attempt FROM begun
)
SELECT run_id, attempt, min(started_at) AS started_at, count(*) FILTER (status = 'ok') AS tables_loaded,
  date_diff('microsecond', min(started_at), max(started_at)) / 1e6 + last(seconds ORDER BY started_at, layer, table_name) AS seconds,
  CASE WHEN bool_or(status = 'failed') THEN 'failed'
       WHEN last(table_name ORDER BY started_at, layer, table_name) = 'erp_px_cat_g1v2' THEN 'finished' ELSE 'stopped' END AS outcome,
  first(layer ORDER BY started_at, layer, table_name) FILTER (status = 'failed') AS failed_layer,
  first(table_name ORDER BY started_at, layer, table_name) FILTER (status = 'failed') AS failed_table,
  first(error ORDER BY started_at, layer, table_name) FILTER (status = 'failed') AS error
FROM numbered GROUP BY run_id, attempt
