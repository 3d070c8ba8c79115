-- ERP demographics: one leading NAS removed, birth dates after the run date nulled, gender normalised.
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2026-07-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'n/a' END AS gen
FROM erp_cust_az12
