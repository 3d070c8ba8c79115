-- Raw product versions whose cost is missing or negative.
SELECT * FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
