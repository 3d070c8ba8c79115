-- Number of rows each warehouse check finds.
SELECT 'dup_customer_ids' AS check_name, (SELECT count(*) FROM ({{dup_customer_ids}})) AS finding_rows
UNION ALL
SELECT 'dup_product_ids' AS check_name, (SELECT count(*) FROM ({{dup_product_ids}})) AS finding_rows
UNION ALL
SELECT 'untrimmed_customer_text' AS check_name, (SELECT count(*) FROM ({{untrimmed_customer_text}})) AS finding_rows
UNION ALL
SELECT 'untrimmed_product_names' AS check_name, (SELECT count(*) FROM ({{untrimmed_product_names}})) AS finding_rows
UNION ALL
SELECT 'untrimmed_sales_keys' AS check_name, (SELECT count(*) FROM ({{untrimmed_sales_keys}})) AS finding_rows
UNION ALL
SELECT 'untrimmed_category_text' AS check_name, (SELECT count(*) FROM ({{untrimmed_category_text}})) AS finding_rows
UNION ALL
SELECT 'customer_code_domains' AS check_name, (SELECT count(*) FROM ({{customer_code_domains}})) AS finding_rows
UNION ALL
SELECT 'product_line_domain' AS check_name, (SELECT count(*) FROM ({{product_line_domain}})) AS finding_rows
UNION ALL
SELECT 'erp_gender_domain' AS check_name, (SELECT count(*) FROM ({{erp_gender_domain}})) AS finding_rows
UNION ALL
SELECT 'category_domains' AS check_name, (SELECT count(*) FROM ({{category_domains}})) AS finding_rows
UNION ALL
SELECT 'country_domain' AS check_name, (SELECT count(*) FROM ({{country_domain}})) AS finding_rows
UNION ALL
SELECT 'silver_code_domains' AS check_name, (SELECT count(*) FROM ({{silver_code_domains}})) AS finding_rows
UNION ALL
SELECT 'bad_product_costs' AS check_name, (SELECT count(*) FROM ({{bad_product_costs}})) AS finding_rows
UNION ALL
SELECT 'negative_costs_silver' AS check_name, (SELECT count(*) FROM ({{negative_costs_silver}})) AS finding_rows
UNION ALL
SELECT 'product_dates_out_of_order' AS check_name, (SELECT count(*) FROM ({{product_dates_out_of_order}})) AS finding_rows
UNION ALL
SELECT 'sales_dates_out_of_order_raw' AS check_name, (SELECT count(*) FROM ({{sales_dates_out_of_order_raw}})) AS finding_rows
UNION ALL
SELECT 'sales_dates_out_of_order_silver' AS check_name, (SELECT count(*) FROM ({{sales_dates_out_of_order_silver}})) AS finding_rows
UNION ALL
SELECT 'sales_unknown_products' AS check_name, (SELECT count(*) FROM ({{sales_unknown_products}})) AS finding_rows
UNION ALL
SELECT 'sales_unknown_customers' AS check_name, (SELECT count(*) FROM ({{sales_unknown_customers}})) AS finding_rows
UNION ALL
SELECT 'invalid_ship_dates' AS check_name, (SELECT count(*) FROM ({{invalid_ship_dates}})) AS finding_rows
UNION ALL
SELECT 'bad_order_date_length' AS check_name, (SELECT count(*) FROM ({{bad_order_date_length}})) AS finding_rows
UNION ALL
SELECT 'negative_ship_or_due_dates' AS check_name, (SELECT count(*) FROM ({{negative_ship_or_due_dates}})) AS finding_rows
UNION ALL
SELECT 'sales_repair_preview' AS check_name, (SELECT count(*) FROM ({{sales_repair_preview}})) AS finding_rows
UNION ALL
SELECT 'unrepaired_sales_measures' AS check_name, (SELECT count(*) FROM ({{unrepaired_sales_measures}})) AS finding_rows
UNION ALL
SELECT 'implausible_birth_dates' AS check_name, (SELECT count(*) FROM ({{implausible_birth_dates}})) AS finding_rows
UNION ALL
SELECT 'future_birth_dates_silver' AS check_name, (SELECT count(*) FROM ({{future_birth_dates_silver}})) AS finding_rows
UNION ALL
SELECT 'country_mapping_preview' AS check_name, (SELECT count(*) FROM ({{country_mapping_preview}})) AS finding_rows
UNION ALL
SELECT 'location_ids_with_dash' AS check_name, (SELECT count(*) FROM ({{location_ids_with_dash}})) AS finding_rows
UNION ALL
SELECT 'facts_without_product' AS check_name, (SELECT count(*) FROM ({{facts_without_product}})) AS finding_rows
UNION ALL
SELECT 'facts_without_customer' AS check_name, (SELECT count(*) FROM ({{facts_without_customer}})) AS finding_rows
