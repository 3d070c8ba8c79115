"""Silver layer: each bronze table cleaned by the warehouse's rules.

Pure functions from a bronze DataFrame to its silver DataFrame.  Writing and
the load stamp belong to the load jobs.  Customers shuffle once (newest
record per id) and products once (validity rebuilt per product key); the
other four are single-stage projections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.cleanse import (
    COUNTRY_SYNONYMS,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    decode_rules,
    derived_price,
    drop_null_keys,
    fill_missing,
    int_to_date,
    match_key,
    normalize_open_domain,
    normalize_synonyms,
    null_future_dates,
    repaired_amount,
    split_composite_key,
    strip_prefix,
    strip_separator,
    timestamp_to_date,
    trim_text,
)
from starforge.operators.dedup import latest_per_key
from starforge.operators.history import close_validity

# Run date used when none is given, so repeated runs give the same result.
DEFAULT_AS_OF = _dt.date(2026, 7, 1)

CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def latest_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Newest raw record per non-NULL customer id (NULL date loses; ties to the smallest record)."""
    df = drop_null_keys(crm_cust_info, ["cst_idd"])
    return latest_per_key(df, ["cst_idd"], "cst_create_date", CUSTOMER_TIEBREAK)


def marital_status_as_written():
    """Marital status rule of the source system: 'S' -> Single, else gender 'M' -> Married."""
    return decode_rules([("cst_marital_status", "S", "Single"), ("cst_gndr", "M", "Married")])


def marital_status_from_status():
    """Marital status decoded from the status code itself: 'S' Single, 'M' Married."""
    return decode_codes("cst_marital_status", MARITAL_STATUS_CODES)


def clean_customer_columns(df: DataFrame, as_written: bool = True) -> DataFrame:
    """Trim names and decode status and gender of customer records (no dedup)."""
    status = marital_status_as_written() if as_written else marital_status_from_status()
    return df.select(
        "cst_idd",
        "cst_key",
        trim_text("cst_firstname").alias("cst_firstname"),
        trim_text("cst_lastname").alias("cst_lastname"),
        status.alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def silver_customers(crm_cust_info: DataFrame, as_written: bool = True) -> DataFrame:
    """One cleaned row per customer id.

    ``as_written`` reproduces the source rule, which decodes 'Married' from
    the gender column; ``False`` decodes marital status from its own code.
    """
    return clean_customer_columns(latest_customers(crm_cust_info), as_written)


def customer_versions(crm_cust_info: DataFrame) -> DataFrame:
    """Every change of a customer as a version with ``valid_from`` and ``valid_to``.

    Of several records of one customer and day, the one counts that :func:`silver_customers` would
    take; records without a date count only for customers who have no others.  Neighbouring records
    that are equal once cleaned make one version, which lasts until the day before the next one;
    the last version stays open.  Repeated rows change nothing.
    """
    dated = drop_null_keys(crm_cust_info, ["cst_idd"]).withColumn("_day", F.col("cst_create_date"))
    daily = latest_per_key(dated, ["cst_idd", "_day"], "cst_create_date", CUSTOMER_TIEBREAK)
    cleaned = clean_customer_columns(daily).withColumnRenamed("cst_create_date", "valid_from")
    # a customer now has a row a day at most, however many records were delivered
    customer = Window.partitionBy("cst_idd")
    counted = cleaned.withColumn("_last", F.max("valid_from").over(customer)).where("valid_from IS NOT NULL OR _last IS NULL")
    by_day = customer.orderBy("valid_from")
    record = F.struct(*CUSTOMER_TIEBREAK)
    changed = counted.withColumn("_before", F.lag(record).over(by_day)).where(~F.col("_before").eqNullSafe(record))
    return changed.select("cst_idd", *CUSTOMER_TIEBREAK, "valid_from", F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"))


def silver_products(crm_prd_info: DataFrame) -> DataFrame:
    """Product versions with split key, default cost, decoded line and rebuilt validity.

    Versions of one product share the raw key compared ignoring case and
    trailing spaces.  The source end date is discarded; each version ends
    the day before the next one starts.  Every row is kept.
    """
    versions = close_validity(
        crm_prd_info,
        keys=[match_key("prd_key")],
        start="prd_start_dt",
        order=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"],
        end="_end",
    )
    return split_composite_key(versions, "prd_key").select(
        "prd_id",
        "cat_id",
        "prd_key",
        "prd_nm",
        fill_missing("prd_cost", 0).cast("int").alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )


def silver_sales(crm_sales_details: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order lines with parsed dates and repaired amount and price; every line kept.

    Both repairs read the source row, so they are computed in one projection.
    ``keep`` names extra leading columns to carry through (e.g. the source
    file and line).
    """
    return crm_sales_details.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derived_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_demographics(erp_cust_az12: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics: 'NAS' prefix removed, future birth dates nulled, gender normalised."""
    return erp_cust_az12.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        normalize_synonyms("gen", GENDER_SYNONYMS).alias("gen"),
    )


def silver_locations(erp_loc_a101: DataFrame) -> DataFrame:
    """ERP locations: dashes removed from ids, country spellings standardised."""
    return erp_loc_a101.select(
        strip_separator("cid", "-").alias("cid"),
        normalize_open_domain("cntry", COUNTRY_SYNONYMS).alias("cntry"),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """ERP categories carried over unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance")


def clean_country(c):
    """The country rule of :func:`silver_locations` as a column expression."""
    return normalize_open_domain(c, COUNTRY_SYNONYMS)
