-- Each distinct raw country spelling beside its standardised label.
SELECT DISTINCT cntry AS raw,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS clean
FROM erp_loc_a101
