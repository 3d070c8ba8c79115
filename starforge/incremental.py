"""Keeping silver and gold up to date as new extract files arrive, without loading the old ones again.

A run takes the files that the bronze layer has not seen and

1. adds their lines to the bronze tables,
2. cleans new order lines and adds them to silver; the other silver tables, small beside them, are
   cleaned anew if they got new rows,
3. gives new customers and products numbers.  Numbers once given stay: they are kept by business key
   and only added to, so fact lines never have to be keyed again,
4. makes all of this count in one step.

A run that stops before the last step leaves the warehouse as it was, and the next run does its work.
The gold fact is a view of the silver lines and the numbered dimensions; a customer who arrives after
their order lines therefore completes just those lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge import loads
from starforge.functions.cleanse import match_key
from starforge.operators.keys import assign_surrogate_key
from starforge.plans import gold, silver
from starforge.schemas import BRONZE_TABLES, GOLD_COLUMNS
from starforge.session import materialize
from starforge.sources import bronze, extracts
from starforge.sources.warehouse import Version, Warehouse, utc_now

SALES = "crm_sales_details"
REPORT_SCHEMA = "table_name string, new_files bigint, new_rows bigint, action string"
#: Stored numbers: the ``place``-th dimension row of a business key has ``number``.
NUMBER_COLUMNS = [("business_key", "string"), ("place", "bigint"), ("number", "bigint")]


def _placed(rows: DataFrame, key: Column, others: list[str]) -> DataFrame:
    """``rows`` with ``business_key`` and their ``place`` among the rows of the same key."""
    ordered = assign_surrogate_key(rows.withColumn("business_key", key.cast("string")), ["business_key", *others], "_n")
    firsts = ordered.groupBy(F.col("business_key").alias("_key")).agg(F.min("_n").alias("_first"))
    joined = ordered.join(firsts, F.col("business_key").eqNullSafe(F.col("_key")))
    return joined.withColumn("place", F.col("_n") - F.col("_first") + 1).drop("_key", "_first", "_n")


def keep_numbers(rows: DataFrame, number: str, key: Column, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dimension ``rows`` with the numbers that their business keys have, and the numbers added to ``known``.

    ``rows`` come with provisional numbers in the column ``number``.  Rows new to ``known`` get the
    next free numbers in the order of their provisional ones.
    """
    others = [c for c in rows.columns if c != number]
    placed = _placed(rows, key, others)
    old = known.select(F.col("business_key").alias("_key"), F.col("place").alias("_place"), F.col("number").alias("_known"))
    found = placed.join(old, F.col("business_key").eqNullSafe(F.col("_key")) & (F.col("place") == F.col("_place")), "left")
    top = known.agg(F.coalesce(F.max("number"), F.lit(0)).alias("top")).first()["top"]
    fresh = assign_surrogate_key(found.where("_known IS NULL").select("business_key", "place", number), [number], "_n")
    added = fresh.select("business_key", "place", (F.col("_n") + top).alias("number"))
    new = added.select(F.col("business_key").alias("_new_key"), F.col("place").alias("_new_place"), F.col("number").alias("_new"))
    numbered = found.join(new, F.col("business_key").eqNullSafe(F.col("_new_key")) & (F.col("place") == F.col("_new_place")), "left")
    return numbered.select(F.coalesce("_known", "_new").alias(number), *others), added


def _stage_dimension(warehouse: Warehouse, view: str, rows: DataFrame, number: str, key: Column) -> list[Version]:
    """Write a dimension that keeps its numbers, and the numbers that are new."""
    stored, numbers = loads.NUMBERED[view], f"{view}_numbers"
    known, versions = warehouse.spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in NUMBER_COLUMNS)), []
    if warehouse.versions("gold", numbers):
        known = warehouse.read("gold", numbers)
    elif warehouse.versions("gold", stored):  # numbered by a full load; its numbers stay
        given = _placed(warehouse.read("gold", stored), key, [c for c, _ in GOLD_COLUMNS[view] if c != number])
        versions.append(warehouse.stage(given.withColumnRenamed(number, "number"), "gold", numbers, NUMBER_COLUMNS))
        known = warehouse.read("gold", numbers, versions)
    kept, added = keep_numbers(rows, number, key, known)
    versions.append(warehouse.stage(added, "gold", numbers, NUMBER_COLUMNS, adds=True))
    return [*versions, warehouse.stage(kept, "gold", stored, GOLD_COLUMNS[view])]


def _stage_dimensions(warehouse: Warehouse, pending: list[Version]) -> list[Version]:
    """Both dimensions over the silver tables as they will be."""
    s = {t: warehouse.read("silver", t, pending) for t in BRONZE_TABLES}
    customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return [
        *_stage_dimension(warehouse, "dim_customers", customers.df, "customer_key", F.col("customer_id")),
        *_stage_dimension(warehouse, "dim_products", products.df, "product_key", match_key("product_number")),
    ]


def _commit(warehouse: Warehouse, pending: list[Version]) -> None:
    """Make everything count in one step, dimensions included if their silver tables changed."""
    if any(v.layer == "silver" and v.table != SALES for v in pending):
        pending = pending + _stage_dimensions(warehouse, pending)
    if pending:
        warehouse.commit(pending, loads.new_run_id())
    bronze.publish_views(warehouse)
    loads.publish_gold_views(warehouse)


def refresh_from_new_files(warehouse: Warehouse, lines: DataFrame, as_of=silver.DEFAULT_AS_OF) -> DataFrame:
    """Process the extract files that are not loaded yet; returns ``table_name, new_files, new_rows, action``.

    ``action`` says whether the new rows were ``added`` to the silver table or it was ``cleaned`` anew.
    Without new files there are no rows and nothing changes.
    """
    if not warehouse.layers_exist():
        warehouse.create_layers()
    new = loads.stage_new_files(warehouse, lines)
    pending, stamp, report = list(new.values()), utc_now().replace(microsecond=0), []
    plans = loads.silver_plans(as_of)
    for table in BRONZE_TABLES:
        known = bool(warehouse.versions("silver", table))
        if table not in new and known:
            continue
        adds = table == SALES and known
        source = {table: bronze.rows_of(warehouse, new[table]) if adds else bronze.read_rows(warehouse, table, pending)}
        pending.append(loads.stage_silver(warehouse, table, plans[table](source), stamp, adds))
        if table in new:
            report.append((table, new[table].counts["files"], new[table].counts["rows"], "added" if adds else "cleaned"))
    _commit(warehouse, pending)
    return warehouse.spark.createDataFrame(report, REPORT_SCHEMA)


WITHDRAWN_SCHEMA = (
    "table_name string, files_withdrawn bigint, rows_before bigint, rows_removed bigint, rows_after bigint, rejects_removed bigint, silver_rows bigint"
)


def withdraw_files(warehouse: Warehouse, files: DataFrame, as_of=silver.DEFAULT_AS_OF) -> DataFrame:
    """Take files back out of a loaded warehouse, such as those that were delivered twice.

    Every bronze row and rejected line that came from them goes, equal rows of other files stay, and
    the silver tables are cleaned anew from what is left.  All of it counts in one step.  The files are
    listed in the bronze table ``withdrawn_files`` and later loads of new files pass them over.
    Files that are not loaded change nothing.  Returns one row for each bronze table.
    """
    files = materialize(files.select("file_name").distinct(), "withdrawn")
    plans, stamp = loads.silver_plans(as_of), utc_now().replace(microsecond=0)
    pending, report = [], []
    for table in BRONZE_TABLES:
        before = sum(v.counts["rows"] for v in warehouse.versions("bronze", bronze.stored_table(table)))
        version, gone = bronze.stage_without(warehouse, table, files)
        silver_rows = sum(v.counts["rows"] for v in warehouse.versions("silver", table))
        if version:
            cleaned = loads.stage_silver(warehouse, table, plans[table]({table: bronze.read_rows(warehouse, table, [version])}), stamp)
            listed = files.where(extracts.of_table(table)).withColumn("table_name", F.lit(table))
            listed = listed.join(bronze.read_lines(warehouse, table, bronze.HEADER), "file_name", "left_semi")
            pending += [version, cleaned, warehouse.stage(listed, "bronze", bronze.WITHDRAWN_FILES, adds=True)]
            silver_rows = cleaned.counts["rows"]
        removed = gone.get(bronze.ROW, 0)
        report.append((table, gone.get(bronze.HEADER, 0), before, removed, before - removed, gone.get(bronze.REJECTED, 0), silver_rows))
    _commit(warehouse, pending)
    return warehouse.spark.createDataFrame(report, WITHDRAWN_SCHEMA)
