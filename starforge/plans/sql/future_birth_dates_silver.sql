-- Cleaned birth dates still after the run date.
WITH d AS ({{silver_demographics}})
SELECT cid, bdate FROM d WHERE bdate > DATE '2026-07-01'
