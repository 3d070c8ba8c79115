-- Cleaned location ids still holding a dash.
WITH l AS ({{silver_locations}})
SELECT cid FROM l WHERE cid LIKE '%-%'
