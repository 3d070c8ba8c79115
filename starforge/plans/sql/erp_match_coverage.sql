-- Cleaned customers that find ERP demographics, locations and both under the gold join rule.
WITH c AS ({{silver_customers}}),
d AS ({{silver_demographics}}),
l AS ({{silver_locations}}),
m AS (
  SELECT EXISTS (SELECT 1 FROM d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_d,
         EXISTS (SELECT 1 FROM l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_l
  FROM c
)
SELECT count(*) AS customers, count(*) FILTER (WHERE has_d) AS with_demographics,
       count(*) FILTER (WHERE has_l) AS with_location, count(*) FILTER (WHERE has_d AND has_l) AS with_both
FROM m
