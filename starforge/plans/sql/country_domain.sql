-- Distinct raw country spellings, NULL included.
SELECT DISTINCT cntry FROM erp_loc_a101
