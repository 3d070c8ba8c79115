"""Named jobs of the sales warehouse.

Each job takes a Spark session and ``root``, the folder holding the input
tables as ``<root>/<table>.parquet``, and returns a lazy DataFrame.  Jobs that
build the gold dimensions materialise them (see :mod:`starforge.operators.keys`);
everything else stays lazy until the caller acts on the result.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleanse import match_key
from starforge.operators.history import versions_at
from starforge.plans import audits, gold, quality, reports, silver
from starforge.schemas import BRONZE_TABLES
from starforge.sources import extracts
from starforge.sources.tables import read_table
from starforge.sources.warehouse import Warehouse, default_root

AS_OF = silver.DEFAULT_AS_OF


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------------ extracts


def read_customer_extract(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the CRM customer extract files (lines that fail are left out)."""
    return extracts.parse_extract(_read(spark, root, "extract_lines"), "crm_cust_info")


def read_product_extract(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the CRM product extract files."""
    return extracts.parse_extract(_read(spark, root, "extract_lines"), "crm_prd_info")


def read_sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the CRM order line extract files."""
    return extracts.parse_extract(_read(spark, root, "extract_lines"), "crm_sales_details")


def read_demographics_extract(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the ERP demographics extract files."""
    return extracts.parse_extract(_read(spark, root, "extract_lines"), "erp_cust_az12")


def read_location_extract(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the ERP location extract files."""
    return extracts.parse_extract(_read(spark, root, "extract_lines"), "erp_loc_a101")


def read_category_extract(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the ERP category extract files."""
    return extracts.parse_extract(_read(spark, root, "extract_lines"), "erp_px_cat_g1v2")


def quarantine_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every extract data line that fails its declared schema, with the reason."""
    return extracts.quarantine_lines(_read(spark, root, "extract_lines"))


def extract_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dropped file: arrival time, line counts and rejected lines."""
    return extracts.arrival_report(_read(spark, root, "extract_lines"))


def duplicate_extract_files(spark: SparkSession, root: str) -> DataFrame:
    """Files resent with the same content as an earlier file of their folder."""
    return extracts.duplicate_files(_read(spark, root, "extract_lines"))


# ------------------------------------------------------------------ silver


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Newest cleaned record per customer id, status decoded as the source rule is written."""
    return silver.silver_customers(_read(spark, root, "crm_cust_info"), as_written=True)


def silver_customers_status_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Newest cleaned record per customer id, marital status decoded from its own code."""
    return silver.silver_customers(_read(spark, root, "crm_cust_info"), as_written=False)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned product versions with rebuilt validity periods."""
    return silver.silver_products(_read(spark, root, "crm_prd_info"))


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines with parsed dates and repaired measures."""
    return silver.silver_sales(_read(spark, root, "crm_sales_details"))


def silver_demographics(spark: SparkSession, root: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Cleaned ERP demographics."""
    return silver.silver_demographics(_read(spark, root, "erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP locations."""
    return silver.silver_locations(_read(spark, root, "erp_loc_a101"))


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    """ERP categories carried into silver unchanged."""
    return silver.silver_categories(_read(spark, root, "erp_px_cat_g1v2"))


# ------------------------------------------------------------------ gold


def build_dim_customers(spark: SparkSession, root: str, as_of=AS_OF) -> gold.Dimension:
    return gold.dim_customers(
        silver_customers(spark, root), silver_demographics(spark, root, as_of), silver_locations(spark, root)
    )


def build_dim_products(spark: SparkSession, root: str) -> gold.Dimension:
    return gold.dim_products(silver_products(spark, root), silver_categories(spark, root))


def _star(spark: SparkSession, root: str, as_of=AS_OF):
    return silver_sales(spark, root), build_dim_products(spark, root), build_dim_customers(spark, root, as_of)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Gold customer dimension with gapless surrogate keys."""
    return build_dim_customers(spark, root).df


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Gold product dimension (current versions) with gapless surrogate keys."""
    return build_dim_products(spark, root).df


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gold sales fact with product and customer surrogate keys."""
    return gold.fact_sales(*_star(spark, root))


def sales_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: total sales and line count per customer country and product category."""
    return reports.sales_by_country_category(*_star(spark, root))


def monthly_sales_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units, lines and orders per order month and product line."""
    return reports.monthly_sales_by_product_line(*_star(spark, root))


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer purchase summary."""
    return reports.customer_sales_summary(*_star(spark, root))


def top_products_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products by total sales, ties kept."""
    return reports.top_products_by_sales(*_star(spark, root))


def customers_by_country_gender(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension rows and distinct customers per country and gender."""
    return reports.customers_by_country_gender(build_dim_customers(spark, root))


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per order month."""
    return reports.approx_monthly_active_customers(*_star(spark, root))


def erp_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many cleaned customers find ERP demographics and locations."""
    return reports.erp_match_coverage(
        silver_customers(spark, root), silver_demographics(spark, root), silver_locations(spark, root)
    )


def product_version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt product histories summarised per product number."""
    return reports.product_version_summary(silver_products(spark, root))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, NULL and approximate distinct counts of every raw column."""
    return reports.approx_column_profile({t: _read(spark, root, t) for t in BRONZE_TABLES})


def _sales_with_versions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines with ``product`` (compared product number) and the array ``versions`` valid on the order date."""
    sales = silver_sales(spark, root).withColumn("product", match_key("sls_prd_key"))
    versions = silver_products(spark, root).select(
        match_key("prd_key").alias("product"), "prd_id", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    return versions_at(sales, versions, "product", "sls_order_dt", "prd_start_dt", "prd_end_dt")


def sales_with_product_version_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the product versions valid on their order date."""
    lines = _sales_with_versions(spark, root).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", F.explode_outer("versions").alias("v")
    )
    return lines.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "v.prd_id", "v.cat_id", "v.prd_cost")


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    """Sales, cost and margin per product, each line costed with the version valid on its order date."""
    return reports.product_margin(_sales_with_versions(spark, root))


def products_without_category(spark: SparkSession, root: str) -> DataFrame:
    """Current products whose category id has no category row."""
    return quality.products_without_category(dim_products(spark, root), _read(spark, root, "erp_px_cat_g1v2"))


def facts_without_product(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines that do not reach the product dimension."""
    return gold.facts_without_product(*_star(spark, root))


def facts_without_customer(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines that do not reach the customer dimension."""
    return gold.facts_without_customer(*_star(spark, root))


def lookup_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys held by more than one row, which multiply gold rows."""
    return quality.lookup_key_repeats(
        silver_demographics(spark, root), silver_locations(spark, root), _read(spark, root, "erp_px_cat_g1v2")
    )


# ------------------------------------------------------------------ checks


def dup_customer_ids(spark, root):
    """Repeated and missing raw customer ids."""
    return quality.dup_customer_ids(_read(spark, root, "crm_cust_info"))


def dup_product_ids(spark, root):
    """Repeated raw product version ids."""
    return quality.dup_product_ids(_read(spark, root, "crm_prd_info"))


def untrimmed_customer_text(spark, root):
    """Raw customer names and gender codes with stray spaces."""
    return quality.untrimmed_customer_text(_read(spark, root, "crm_cust_info"))


def untrimmed_product_names(spark, root):
    """Raw product names with stray spaces."""
    return quality.untrimmed_product_names(_read(spark, root, "crm_prd_info"))


def untrimmed_sales_keys(spark, root):
    """Raw order and product numbers with stray spaces."""
    return quality.untrimmed_sales_keys(_read(spark, root, "crm_sales_details"))


def untrimmed_category_text(spark, root):
    """Raw category texts with stray spaces."""
    return quality.untrimmed_category_text(_read(spark, root, "erp_px_cat_g1v2"))


def customer_code_domains(spark, root):
    """Distinct raw gender and marital status codes."""
    return quality.customer_code_domains(_read(spark, root, "crm_cust_info"))


def product_line_domain(spark, root):
    """Distinct raw product line codes."""
    return quality.product_line_domain(_read(spark, root, "crm_prd_info"))


def erp_gender_domain(spark, root):
    """Distinct raw ERP gender spellings."""
    return quality.erp_gender_domain(_read(spark, root, "erp_cust_az12"))


def category_domains(spark, root):
    """Distinct raw category, subcategory and maintenance values."""
    return quality.category_domains(_read(spark, root, "erp_px_cat_g1v2"))


def country_domain(spark, root):
    """Distinct raw country spellings."""
    return quality.country_domain(_read(spark, root, "erp_loc_a101"))


def silver_code_domains(spark, root):
    """Distinct values of the standardised silver columns."""
    return quality.silver_code_domains(
        silver_customers(spark, root), silver_products(spark, root),
        silver_demographics(spark, root), silver_locations(spark, root),
    )


def bad_product_costs(spark, root):
    """Raw product versions with missing or negative cost."""
    return quality.bad_product_costs(_read(spark, root, "crm_prd_info"))


def negative_costs_silver(spark, root):
    """Cleaned product versions whose cost is still negative."""
    return quality.negative_costs_silver(silver_products(spark, root))


def product_dates_out_of_order(spark, root):
    """Cleaned product versions ending before they start."""
    return quality.product_dates_out_of_order(silver_products(spark, root))


def sales_dates_out_of_order_raw(spark, root):
    """Raw order lines ordered after shipping or due (integer compare)."""
    return quality.sales_dates_out_of_order_raw(_read(spark, root, "crm_sales_details"))


def sales_dates_out_of_order_silver(spark, root):
    """Cleaned order lines ordered after shipping or due."""
    return quality.sales_dates_out_of_order_silver(silver_sales(spark, root))


def sales_unknown_products(spark, root):
    """Raw order lines whose product number is unknown (SQL NOT IN)."""
    return quality.sales_unknown_products(_read(spark, root, "crm_sales_details"), _read(spark, root, "crm_prd_info"))


def sales_unknown_customers(spark, root):
    """Raw order lines whose customer id is unknown (SQL NOT IN)."""
    return quality.sales_unknown_customers(_read(spark, root, "crm_sales_details"), _read(spark, root, "crm_cust_info"))


def invalid_ship_dates(spark, root):
    """Raw ship dates that cannot be plausible yyyyMMdd values."""
    return quality.invalid_ship_dates(_read(spark, root, "crm_sales_details"))


def bad_order_date_length(spark, root):
    """Raw order dates whose text is not eight characters."""
    return quality.bad_order_date_length(_read(spark, root, "crm_sales_details"))


def negative_ship_or_due_dates(spark, root):
    """Negative raw ship and due dates."""
    return quality.negative_ship_or_due_dates(_read(spark, root, "crm_sales_details"))


def sales_repair_preview(spark, root):
    """Distinct before/after tuples of the sales repairs, in order."""
    return quality.sales_repair_preview(_read(spark, root, "crm_sales_details"))


def unrepaired_sales_measures(spark, root):
    """Cleaned order lines whose measures still disagree, in order."""
    return quality.unrepaired_sales_measures(silver_sales(spark, root))


def implausible_birth_dates(spark, root):
    """Raw birth dates before 1924 or after the run date."""
    return quality.implausible_birth_dates(_read(spark, root, "erp_cust_az12"), AS_OF)


def future_birth_dates_silver(spark, root):
    """Cleaned birth dates still after the run date (should be none)."""
    return quality.future_birth_dates_silver(silver_demographics(spark, root), AS_OF)


def country_mapping_preview(spark, root):
    """Each raw country spelling beside its standardised label."""
    return quality.country_mapping_preview(_read(spark, root, "erp_loc_a101"))


def location_ids_with_dash(spark, root):
    """Cleaned location ids still holding a dash (should be none)."""
    return quality.location_ids_with_dash(silver_locations(spark, root))


def repeated_sales_lines(spark, root):
    """Raw order lines delivered more than once."""
    return quality.repeated_sales_lines(_read(spark, root, "crm_sales_details"))


def quality_scorecard(spark, root):
    """Failing-row counts of the main row-level checks on every raw table."""
    return quality.quality_scorecard(
        _read(spark, root, "crm_cust_info"), _read(spark, root, "crm_prd_info"),
        _read(spark, root, "crm_sales_details"), _read(spark, root, "erp_cust_az12"),
        _read(spark, root, "erp_px_cat_g1v2"), AS_OF,
    )


# ------------------------------------------------------------------ suite

SUITE_CHECKS = [
    "dup_customer_ids", "dup_product_ids", "untrimmed_customer_text", "untrimmed_product_names",
    "untrimmed_sales_keys", "untrimmed_category_text", "customer_code_domains", "product_line_domain",
    "erp_gender_domain", "category_domains", "country_domain", "silver_code_domains", "bad_product_costs",
    "negative_costs_silver", "product_dates_out_of_order", "sales_dates_out_of_order_raw",
    "sales_dates_out_of_order_silver", "sales_unknown_products", "sales_unknown_customers",
    "invalid_ship_dates", "bad_order_date_length", "negative_ship_or_due_dates", "sales_repair_preview",
    "unrepaired_sales_measures", "implausible_birth_dates", "future_birth_dates_silver",
    "country_mapping_preview", "location_ids_with_dash", "facts_without_product", "facts_without_customer",
]


def check_findings(spark: SparkSession, root: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """Findings of every warehouse check, keyed by check name.

    The gold dimensions are built once and shared by the two referential
    checks.
    """
    raw = {t: _read(spark, root, t) for t in BRONZE_TABLES}
    customers = silver.silver_customers(raw["crm_cust_info"])
    products = silver.silver_products(raw["crm_prd_info"])
    sales = silver.silver_sales(raw["crm_sales_details"])
    demographics = silver.silver_demographics(raw["erp_cust_az12"], as_of)
    locations = silver.silver_locations(raw["erp_loc_a101"])
    dim_p = gold.dim_products(products, silver.silver_categories(raw["erp_px_cat_g1v2"]))
    dim_c = gold.dim_customers(customers, demographics, locations)
    q = quality
    return {
        "dup_customer_ids": q.dup_customer_ids(raw["crm_cust_info"]),
        "dup_product_ids": q.dup_product_ids(raw["crm_prd_info"]),
        "untrimmed_customer_text": q.untrimmed_customer_text(raw["crm_cust_info"]),
        "untrimmed_product_names": q.untrimmed_product_names(raw["crm_prd_info"]),
        "untrimmed_sales_keys": q.untrimmed_sales_keys(raw["crm_sales_details"]),
        "untrimmed_category_text": q.untrimmed_category_text(raw["erp_px_cat_g1v2"]),
        "customer_code_domains": q.customer_code_domains(raw["crm_cust_info"]),
        "product_line_domain": q.product_line_domain(raw["crm_prd_info"]),
        "erp_gender_domain": q.erp_gender_domain(raw["erp_cust_az12"]),
        "category_domains": q.category_domains(raw["erp_px_cat_g1v2"]),
        "country_domain": q.country_domain(raw["erp_loc_a101"]),
        "silver_code_domains": q.silver_code_domains(customers, products, demographics, locations),
        "bad_product_costs": q.bad_product_costs(raw["crm_prd_info"]),
        "negative_costs_silver": q.negative_costs_silver(products),
        "product_dates_out_of_order": q.product_dates_out_of_order(products),
        "sales_dates_out_of_order_raw": q.sales_dates_out_of_order_raw(raw["crm_sales_details"]),
        "sales_dates_out_of_order_silver": q.sales_dates_out_of_order_silver(sales),
        "sales_unknown_products": q.sales_unknown_products(raw["crm_sales_details"], raw["crm_prd_info"]),
        "sales_unknown_customers": q.sales_unknown_customers(raw["crm_sales_details"], raw["crm_cust_info"]),
        "invalid_ship_dates": q.invalid_ship_dates(raw["crm_sales_details"]),
        "bad_order_date_length": q.bad_order_date_length(raw["crm_sales_details"]),
        "negative_ship_or_due_dates": q.negative_ship_or_due_dates(raw["crm_sales_details"]),
        "sales_repair_preview": q.sales_repair_preview(raw["crm_sales_details"]),
        "unrepaired_sales_measures": q.unrepaired_sales_measures(sales),
        "implausible_birth_dates": q.implausible_birth_dates(raw["erp_cust_az12"], as_of),
        "future_birth_dates_silver": q.future_birth_dates_silver(demographics, as_of),
        "country_mapping_preview": q.country_mapping_preview(raw["erp_loc_a101"]),
        "location_ids_with_dash": q.location_ids_with_dash(locations),
        "facts_without_product": gold.facts_without_product(sales, dim_p, dim_c),
        "facts_without_customer": gold.facts_without_customer(sales, dim_p, dim_c),
    }


FINDINGS_TABLE = "check_findings"


def quality_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run every warehouse check, keep its findings for review, and report how many rows each found.

    All findings go to one table of the session's warehouse (``checks``
    area, ``check_findings``: the check name and each finding row as JSON),
    written by a single job; the rows of every check are counted by one
    observation during that write, so each check runs once.  Review one
    check with ``where(check_name = ...)``.
    """
    warehouse = Warehouse(spark, default_root(spark))
    findings = check_findings(spark, root)
    long_form = None
    for name in SUITE_CHECKS:
        df = findings[name]
        part = df.select(F.lit(name).alias("check_name"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("finding"))
        long_form = part if long_form is None else long_form.unionByName(part)
    obs = Observation(f"check_suite_{uuid.uuid4().hex}")
    counted = long_form.observe(obs, *[F.count_if(F.col("check_name") == F.lit(n)).alias(n) for n in SUITE_CHECKS])
    warehouse.full_refresh(counted, "checks", FINDINGS_TABLE)
    counts = obs.get
    return spark.createDataFrame([(n, int(counts[n])) for n in SUITE_CHECKS], "check_name string, finding_rows bigint")


def yearly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per order year and category with the previous year's sales."""
    return reports.yearly_category_sales(*_star(spark, root))


def late_shipments_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Shipped and late fact lines per order month."""
    return reports.late_shipments_by_month(*_star(spark, root))


def product_category_changes(spark: SparkSession, root: str) -> DataFrame:
    """Product numbers whose versions carry more than one category id."""
    return reports.product_category_changes(silver_products(spark, root))


def customer_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Customers, fact lines and sales per age band at the run date."""
    return reports.customer_age_bands(*_star(spark, root), AS_OF)


def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a customer as a version with its validity period."""
    return silver.customer_versions(_read(spark, root, "crm_cust_info"))


def sales_by_arrival_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each order month by the month in which their files arrived, with running totals."""
    parsed = extracts.parse_extract(_read(spark, root, "extract_lines"), "crm_sales_details", keep_source=True, keep_received=True)
    return reports.sales_by_arrival_month(silver.silver_sales(parsed, keep=["received_at"]))


def customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month still buy in later months."""
    return reports.customer_retention_by_cohort(silver_sales(spark, root), build_dim_customers(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than chance."""
    return reports.products_bought_together(silver_sales(spark, root), build_dim_products(spark, root))


def sales_reconciliation_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Delivered, cleaned and reported sales of each order month side by side."""
    _, products, customers = _star(spark, root)
    return reports.sales_reconciliation_by_month(_read(spark, root, "crm_sales_details"), products, customers)


def silver_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows written and rejected by each run and table, beside those of the last successful run."""
    return audits.load_history(_read(spark, root, "load_audit"))


def load_attempt_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each attempt of a run finished, how long it took and where it failed."""
    return audits.load_attempts(_read(spark, root, "load_audit"))
