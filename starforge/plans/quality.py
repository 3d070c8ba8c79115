"""The warehouse's data-quality checks, each aimed at one layer.

Every check returns the offending rows (or observed values) as a DataFrame
so it can be reviewed; :func:`quality_scorecard` counts the main row-level
checks of each raw table in one scan per table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.cleanse import derived_price, match_key, product_number_of, repaired_amount, untrimmed
from starforge.operators import checks as C
from starforge.operators.joins import keys_not_in
from starforge.plans.silver import DEFAULT_AS_OF, clean_country
from starforge.session import materialize

# Oldest plausible birth date.
OLDEST_BIRTH_DATE = _dt.date(1924, 1, 1)
# Plausible range of raw yyyyMMdd ship dates.
SHIP_DATE_LOW, SHIP_DATE_HIGH = 19000101, 20260303


def dup_customer_ids(crm_cust_info: DataFrame) -> DataFrame:
    """Customer ids that repeat, plus the NULL-id group whatever its size."""
    return C.check_primary_key(crm_cust_info, ["cst_idd"], flag_null=True)


def dup_product_ids(crm_prd_info: DataFrame) -> DataFrame:
    """Product version ids that occur more than once (NULL ids form one group)."""
    return C.check_primary_key(crm_prd_info, ["prd_id"], flag_null=False)


def untrimmed_customer_text(crm_cust_info: DataFrame) -> DataFrame:
    return C.check_whitespace(crm_cust_info, ["cst_firstname", "cst_lastname", "cst_gndr"])


def untrimmed_product_names(crm_prd_info: DataFrame) -> DataFrame:
    return C.check_whitespace(crm_prd_info, ["prd_nm"])


def untrimmed_sales_keys(crm_sales_details: DataFrame) -> DataFrame:
    return C.check_whitespace(crm_sales_details, ["sls_ord_num", "sls_prd_key"])


def untrimmed_category_text(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    return C.check_whitespace(erp_px_cat_g1v2, ["cat", "subcat", "maintenance"])


def customer_code_domains(crm_cust_info: DataFrame) -> DataFrame:
    return C.profile_domain(crm_cust_info, ["cst_gndr", "cst_marital_status"])


def product_line_domain(crm_prd_info: DataFrame) -> DataFrame:
    return C.profile_domain(crm_prd_info, ["prd_line"])


def erp_gender_domain(erp_cust_az12: DataFrame) -> DataFrame:
    return C.profile_domain(erp_cust_az12, ["gen"])


def category_domains(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    return C.profile_domain(erp_px_cat_g1v2, ["cat", "subcat", "maintenance"])


def country_domain(erp_loc_a101: DataFrame) -> DataFrame:
    return erp_loc_a101.select("cntry").distinct()


def silver_code_domains(
    customers: DataFrame, products: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Distinct values of every standardised silver column, to confirm closed label sets."""
    return (
        C.profile_domain(customers, ["cst_marital_status", "cst_gndr"], "crm_cust_info.")
        .unionByName(C.profile_domain(products, ["prd_line"], "crm_prd_info."))
        .unionByName(C.profile_domain(demographics, ["gen"], "erp_cust_az12."))
        .unionByName(C.profile_domain(locations, ["cntry"], "erp_loc_a101."))
    )


def bad_product_costs(crm_prd_info: DataFrame) -> DataFrame:
    return C.check_non_negative(crm_prd_info, "prd_cost")


def negative_costs_silver(products: DataFrame) -> DataFrame:
    return C.check_non_negative(products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def product_dates_out_of_order(products: DataFrame) -> DataFrame:
    return C.check_date_order(products, "prd_start_dt", ["prd_end_dt"]).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def sales_dates_out_of_order_raw(crm_sales_details: DataFrame) -> DataFrame:
    return C.check_date_order(crm_sales_details, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def sales_dates_out_of_order_silver(sales: DataFrame) -> DataFrame:
    return C.check_date_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]).select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def sales_unknown_products(crm_sales_details: DataFrame, crm_prd_info: DataFrame) -> DataFrame:
    """Order lines whose product number is NOT IN the product numbers of the raw versions."""
    return keys_not_in(
        crm_sales_details,
        match_key("sls_prd_key"),
        crm_prd_info,
        match_key(product_number_of("prd_key")),
    )


def sales_unknown_customers(crm_sales_details: DataFrame, crm_cust_info: DataFrame) -> DataFrame:
    """Order lines whose customer id is NOT IN the non-NULL raw customer ids."""
    known = crm_cust_info.where(F.col("cst_idd").isNotNull())
    return keys_not_in(crm_sales_details, F.col("sls_cust_id"), known, F.col("cst_idd"))


def invalid_ship_dates(crm_sales_details: DataFrame) -> DataFrame:
    return C.check_int_dates(crm_sales_details, "sls_ship_dt", SHIP_DATE_LOW, SHIP_DATE_HIGH)


def bad_order_date_length(crm_sales_details: DataFrame) -> DataFrame:
    return crm_sales_details.where(C.has_bad_length("sls_order_dt")).select("sls_order_dt")


def negative_ship_or_due_dates(crm_sales_details: DataFrame) -> DataFrame:
    """One row per (line, failed check) of ship date < 0 and due date < 0."""
    pairs = F.array(
        F.struct(F.lit("sls_ship_dt").alias("column_name"), F.col("sls_ship_dt").alias("value")),
        F.struct(F.lit("sls_due_dt").alias("column_name"), F.col("sls_due_dt").alias("value")),
    )
    return (
        crm_sales_details.where(C.is_negative("sls_ship_dt") | C.is_negative("sls_due_dt"))
        .select(F.inline(pairs))
        .where(C.is_negative("value"))
    )


def sales_repair_preview(crm_sales_details: DataFrame) -> DataFrame:
    """Distinct before/after tuples of the amount and price repairs, sorted by new amount then price."""
    flagged = C.check_measures(crm_sales_details, "sls_sales", "sls_quantity", "sls_price")
    tuples = flagged.select(
        F.col("sls_sales").alias("old_sls_sales"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        F.col("sls_price").alias("old_sls_price"),
        derived_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ).distinct()
    return C.order_findings(tuples, ["sls_sales", "sls_price"])


def unrepaired_sales_measures(sales: DataFrame) -> DataFrame:
    """Cleaned lines whose measures still disagree, sorted by amount then price."""
    flagged = C.check_measures(sales, "sls_sales", "sls_quantity", "sls_price")
    return C.order_findings(flagged, ["sls_sales", "sls_price"], ["sls_ord_num", "sls_sales", "sls_quantity", "sls_price"])


def implausible_birth_dates(erp_cust_az12: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.check_date_range(erp_cust_az12, "bdate", OLDEST_BIRTH_DATE, as_of).select("bdate")


def future_birth_dates_silver(demographics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.check_date_range(demographics, "bdate", None, as_of).select("cid", "bdate")


def country_mapping_preview(erp_loc_a101: DataFrame) -> DataFrame:
    return C.preview_mapping(erp_loc_a101, "cntry", clean_country)


def location_ids_with_dash(locations: DataFrame) -> DataFrame:
    return C.check_pattern(locations, "cid", "%-%").select("cid")


def products_without_category(dim_products: DataFrame, erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """Current products whose category id matches no category row (NULL ids never match)."""
    ids = erp_px_cat_g1v2.select(match_key("id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    dims = dim_products.select("product_key", "product_number", "category_id").withColumn(
        "_k", match_key("category_id")
    )
    return dims.join(ids, dims["_k"] == ids["_id"], "left_anti").drop("_k")


def lookup_key_repeats(demographics: DataFrame, locations: DataFrame, erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """Lookup keys (as the gold joins compare them) held by more than one row."""
    out = None
    for name, df, col in (
        ("erp_cust_az12", demographics, "cid"),
        ("erp_loc_a101", locations, "cid"),
        ("erp_px_cat_g1v2", erp_px_cat_g1v2, "id"),
    ):
        keyed = df.select(match_key(col).alias("key_value")).where(F.col("key_value").isNotNull())
        rep = C.check_primary_key(keyed, ["key_value"], flag_null=False).select(
            F.lit(name).alias("table_name"), "key_value", "row_count"
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def repeated_sales_lines(crm_sales_details: DataFrame) -> DataFrame:
    """Raw order lines occurring more than once, identical in every column, with their copy count.

    Lines are first counted by a hash, so no task holds whole lines that occur once; lines that share
    a hash are then compared in every column.
    """
    cols = crm_sales_details.columns
    hashed = crm_sales_details.withColumn("_hash", F.xxhash64(*cols))
    n = int(crm_sales_details.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = hashed.select("_hash").repartition(n, "_hash").groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    shared = materialize(counted.where("n > 1").select("_hash"), "shared_hashes")
    return (
        hashed.join(shared, "_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def quality_scorecard(
    crm_cust_info: DataFrame,
    crm_prd_info: DataFrame,
    crm_sales_details: DataFrame,
    erp_cust_az12: DataFrame,
    erp_px_cat_g1v2: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Failing-row counts of the main row-level checks of every raw table, zero counts included.

    Each table is scanned once; all its checks are counted in one aggregate.
    """
    plan = [
        ("crm_cust_info", crm_cust_info, {
            "null_id": F.col("cst_idd").isNull(),
            "untrimmed_firstname": untrimmed("cst_firstname"),
            "untrimmed_lastname": untrimmed("cst_lastname"),
        }),
        ("crm_prd_info", crm_prd_info, {"bad_cost": C.is_missing_or_negative("prd_cost")}),
        ("crm_sales_details", crm_sales_details, {
            "bad_measures": C.measures_inconsistent("sls_sales", "sls_quantity", "sls_price"),
            "order_after_ship_or_due": C.is_after_any("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
            "order_date_length": C.has_bad_length("sls_order_dt"),
            "negative_ship": C.is_negative("sls_ship_dt"),
            "negative_due": C.is_negative("sls_due_dt"),
        }),
        ("erp_cust_az12", erp_cust_az12, {"implausible_bdate": C.is_outside("bdate", OLDEST_BIRTH_DATE, as_of)}),
        ("erp_px_cat_g1v2", erp_px_cat_g1v2, {
            "untrimmed_cat": untrimmed("cat"),
            "untrimmed_subcat": untrimmed("subcat"),
            "untrimmed_maintenance": untrimmed("maintenance"),
        }),
    ]
    out = None
    for table, df, checks in plan:
        counts = C.count_failures(df, checks)
        rows = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(name).alias("check_name"),
                            F.col(name).alias("failing_rows"),
                            F.col("total_rows").alias("total_rows"),
                        )
                        for name in checks
                    ]
                )
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out
