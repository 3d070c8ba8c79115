"""Load jobs: extract files to bronze, bronze to silver, and the whole warehouse refresh.

Every table is fully refreshed (see :class:`starforge.sources.warehouse.Warehouse`), so a rerun
replaces rows instead of appending them; :func:`add_new_files` adds only files that are not loaded
yet.  Tables load in a fixed order; at the first failure the warehouse's log keeps the error, later
tables keep their previous rows, and the job raises.  Each finished table is committed on its own, so
after a stop a rerun completes the warehouse exactly as one uninterrupted run would.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleanse import stamp_load_time
from starforge.plans import gold, silver
from starforge.schemas import BRONZE_TABLES, GOLD_COLUMNS, GOLD_DESCRIPTIONS, LOAD_STAMP_COLUMN, SILVER_COLUMNS
from starforge.sources import bronze, extracts
from starforge.sources.csv_files import read_file_lines
from starforge.sources.tables import read_table
from starforge.sources.warehouse import Version, Warehouse, default_root, utc_now

BRONZE_REPORT_SCHEMA = "table_name string, status string, rows_loaded bigint, rows_rejected bigint, seconds double"
FILES_REPORT_SCHEMA = "table_name string, status string, file_count bigint, rows_loaded bigint, rows_rejected bigint"
ADDED_REPORT_SCHEMA = (
    "table_name string, files_before bigint, files_added bigint, rows_before bigint, rows_added bigint, rows_after bigint, rejects_added bigint"
)
SILVER_REPORT_SCHEMA = "table_name string, status string, rows_written bigint, seconds double"
REFRESH_SCHEMA = "layer string, table_name string, row_count bigint"
#: Files that lie in no extract folder, found by the last load from files.
OTHER_FILES = "other_files"


class LoadError(RuntimeError):
    """A table failed to load; the warehouse's log says which, when and why."""


def new_run_id() -> int:
    """A number for a run that grows with time."""
    return time.time_ns() // 1_000


def load_tables(warehouse: Warehouse, layer: str, stages: Mapping[str, Callable[[], Version]], run_id: int) -> dict[str, Version]:
    """Write and commit tables one after the other; the first failure is logged and ends the run."""
    done = {}
    for table, stage in stages.items():
        started = utc_now()
        try:
            done[table] = stage()
            warehouse.commit([done[table]], run_id)
        except Exception as error:
            warehouse.log_failure(layer, table, run_id, started, error)
            raise LoadError(f"{layer} load of {table} failed: {error}") from error
    return done


def _load_bronze(warehouse: Warehouse, lines: DataFrame, run_id: int | None) -> dict[str, Version]:
    stages = {t: lambda t=t: bronze.stage_table(warehouse, lines, t) for t in BRONZE_TABLES}
    try:
        return load_tables(warehouse, "bronze", stages, run_id or new_run_id())
    finally:
        if warehouse.layers_exist():
            bronze.publish_views(warehouse)


def load_bronze(warehouse: Warehouse, lines: DataFrame, run_id: int | None = None) -> DataFrame:
    """Refresh the six bronze tables, and with them the quarantine, from all extract lines.

    Returns the load report ``table_name, status, rows_loaded, rows_rejected, seconds``.
    """
    done = _load_bronze(warehouse, lines, run_id)
    rows = [(t, "ok", v.counts["rows"], v.counts["rejected"], v.seconds) for t, v in done.items()]
    return warehouse.spark.createDataFrame(rows, BRONZE_REPORT_SCHEMA)


def load_bronze_from_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Refresh the six bronze tables from the CSV files below ``folder``.

    Files are told apart by their place below ``folder``, such as ``source_crm/cust_info/a.csv``.
    Those in no extract folder are not loaded but listed in the table ``other_files`` of the bronze
    layer.  Returns ``table_name, status, file_count, rows_loaded, rows_rejected``; empty files do
    not count.
    """
    lines = read_file_lines(warehouse.spark, folder)
    done = _load_bronze(warehouse, lines, None)
    other = lines.where((F.col("line_no") == 1) & extracts.table_of("file_name").isNull())
    warehouse.full_refresh(other.select("file_name", "received_at"), "bronze", OTHER_FILES)
    rows = [(t, "ok", v.counts["files"], v.counts["rows"], v.counts["rejected"]) for t, v in done.items()]
    return warehouse.spark.createDataFrame(rows, FILES_REPORT_SCHEMA)


def stage_new_files(warehouse: Warehouse, lines: DataFrame) -> dict[str, Version]:
    """Write the lines of files that are not loaded yet, for each bronze table that has any; nothing counts yet."""
    found = {}
    delivered = {r[0] for r in lines.where("line_no = 1").select(extracts.table_of("file_name")).distinct().collect()}
    for table in BRONZE_TABLES:
        if not warehouse.versions("bronze", bronze.stored_table(table)):
            warehouse.declare_table("bronze", bronze.stored_table(table), bronze.stored_columns(table))
        if table not in delivered:
            continue
        new = lines.join(bronze.seen_files(warehouse, table), "file_name", "left_anti")
        version = bronze.stage_table(warehouse, new, table, adds=True)
        if version.counts["files"]:
            found[table] = version
    return found


def load_new_files(warehouse: Warehouse, lines: DataFrame) -> dict[str, Version]:
    """Add the files that are not loaded yet to all bronze tables in one step; returns what each table got."""
    added = stage_new_files(warehouse, lines)
    if added:
        warehouse.commit(list(added.values()), new_run_id())
    if warehouse.layers_exist():
        bronze.publish_views(warehouse)
    return added


def add_new_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the extract files that are not loaded yet to the bronze tables and the quarantine.

    A file counts as loaded by its name.  All tables change in one step, so a run that stops partway
    leaves no file lost or counted twice.  Returns the files, rows and rejects of each table before
    and after.
    """
    versions = {t: warehouse.versions("bronze", bronze.stored_table(t)) for t in BRONZE_TABLES}
    rows_before = {t: sum(v.counts["rows"] for v in found) for t, found in versions.items()}
    files_before = {t: bronze.read_lines(warehouse, t, bronze.HEADER).count() if found else 0 for t, found in versions.items()}
    added = load_new_files(warehouse, lines)
    rows = []
    for table in BRONZE_TABLES:
        new = added[table].counts if table in added else {"files": 0, "rows": 0, "rejected": 0}
        rows.append((table, files_before[table], new["files"], rows_before[table], new["rows"], rows_before[table] + new["rows"], new["rejected"]))
    return warehouse.spark.createDataFrame(rows, ADDED_REPORT_SCHEMA)


def load_history(warehouse: Warehouse) -> DataFrame:
    """The warehouse's own log of loads, with the columns of :mod:`starforge.plans.audits`."""
    names = {bronze.stored_table(t): t for t in BRONZE_TABLES}
    logged = warehouse.load_history().where(F.col("layer").isin("bronze", "silver"))
    return logged.replace(names, subset="table_name")


SilverPlan = Callable[[Mapping[str, DataFrame]], DataFrame]


def silver_plans(as_of) -> dict[str, SilverPlan]:
    """How each silver table is computed from the bronze tables, in load order."""
    return {
        "crm_cust_info": lambda b: silver.silver_customers(b["crm_cust_info"]),
        "crm_prd_info": lambda b: silver.silver_products(b["crm_prd_info"]),
        "crm_sales_details": lambda b: silver.silver_sales(b["crm_sales_details"]),
        "erp_cust_az12": lambda b: silver.silver_demographics(b["erp_cust_az12"], as_of),
        "erp_loc_a101": lambda b: silver.silver_locations(b["erp_loc_a101"]),
        "erp_px_cat_g1v2": lambda b: silver.silver_categories(b["erp_px_cat_g1v2"]),
    }


def stage_silver(warehouse: Warehouse, table: str, rows: DataFrame, stamp, adds: bool = False) -> Version:
    """Write cleaned rows of a silver table with their load time."""
    columns = SILVER_COLUMNS[table] + [(LOAD_STAMP_COLUMN, "timestamp_ntz")]
    return warehouse.stage(stamp_load_time(rows, stamp, LOAD_STAMP_COLUMN), "silver", table, columns, adds)


def load_silver(warehouse: Warehouse, bronze_rows: Mapping[str, DataFrame], as_of=silver.DEFAULT_AS_OF, run_id: int | None = None) -> DataFrame:
    """Refresh the six silver tables from bronze, each row stamped with one load time per run.

    Then the gold views are published anew, so they show the loaded rows.  Returns the report
    ``table_name, status, rows_written, seconds``.
    """
    stamp = utc_now().replace(microsecond=0)
    stages = {t: lambda t=t, plan=plan: stage_silver(warehouse, t, plan(bronze_rows), stamp) for t, plan in silver_plans(as_of).items()}
    done = load_tables(warehouse, "silver", stages, run_id or new_run_id())
    publish_gold(warehouse)
    return warehouse.spark.createDataFrame([(t, "ok", v.counts["rows"], v.seconds) for t, v in done.items()], SILVER_REPORT_SCHEMA)


#: Stored dimensions, numbered at each silver load, and the gold views over them.
NUMBERED = {"dim_customers": "numbered_customers", "dim_products": "numbered_products"}
GOLD_VIEWS = (*NUMBERED, "fact_sales")
FLAGSHIP_VIEW = "sales_by_country_category"


def gold_view_sql(warehouse: Warehouse) -> dict[str, str]:
    """SQL of each gold view, in the order in which they are published.

    The fact reads the silver order lines themselves; only the numbering of the dimensions is stored.
    """
    g, sales = warehouse.namespace("gold"), warehouse.qualified("silver", "crm_sales_details")
    views = {
        view: f"SELECT {', '.join(name for name, _ in GOLD_COLUMNS[view])} FROM {g}.{table}"
        for view, table in NUMBERED.items()
    }
    views["fact_sales"] = (
        "SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date, "
        "s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, "
        f"s.sls_quantity AS quantity, s.sls_price AS price FROM {sales} s "
        f"LEFT JOIN {g}.{NUMBERED['dim_products']} p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key)) "
        f"LEFT JOIN {g}.{NUMBERED['dim_customers']} c ON c.customer_id = s.sls_cust_id"
    )
    views[FLAGSHIP_VIEW] = (
        "SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(1) AS line_count "
        f"FROM {g}.fact_sales f "
        f"LEFT JOIN {g}.dim_customers c ON c.customer_key = f.customer_key "
        f"LEFT JOIN {g}.dim_products p ON p.product_key = f.product_key "
        "GROUP BY c.country, p.category"
    )
    return views


def publish_gold(warehouse: Warehouse) -> None:
    """Number the dimensions of the current silver tables anew and publish the gold views."""
    s = {t: warehouse.read("silver", t) for t in BRONZE_TABLES}
    customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    for view, dimension in (("dim_customers", customers), ("dim_products", products)):
        warehouse.full_refresh(dimension.df, "gold", NUMBERED[view], GOLD_COLUMNS[view])
    publish_gold_views(warehouse)


def publish_gold_views(warehouse: Warehouse) -> None:
    """Create or replace the gold views over the stored tables."""
    for name, query in gold_view_sql(warehouse).items():
        warehouse.publish_view("gold", name, query, GOLD_DESCRIPTIONS.get(name))


CATALOG_SCHEMA = (
    "view_name string, column_name string, position int, data_type string, description string, row_count bigint, null_count bigint"
)


def gold_data_catalog(warehouse: Warehouse) -> DataFrame:
    """Type, meaning and fill of each column of the published gold views, as the catalog describes them."""
    rows = [row for view in GOLD_VIEWS for row in warehouse.describe_view("gold", view)]
    return warehouse.spark.createDataFrame(rows, CATALOG_SCHEMA)


def refresh_warehouse(warehouse: Warehouse, lines: DataFrame, as_of=silver.DEFAULT_AS_OF) -> DataFrame:
    """Extract lines to bronze, silver and gold; returns ``layer, table_name, row_count`` (15 rows).

    The silver load publishes the gold views, the flagship report among them.
    """
    if not warehouse.layers_exist():
        warehouse.create_layers()
    run_id = new_run_id()
    bronze_report = load_bronze(warehouse, lines, run_id).collect()
    bronze_rows = {t: bronze.read_rows(warehouse, t) for t in BRONZE_TABLES}
    silver_report = load_silver(warehouse, bronze_rows, as_of, run_id).collect()
    rows = [("bronze", r["table_name"], r["rows_loaded"]) for r in bronze_report]
    rows += [("silver", r["table_name"], r["rows_written"]) for r in silver_report]
    rows += [("gold", v, warehouse.spark.table(warehouse.qualified("gold", v)).count()) for v in GOLD_VIEWS]
    return warehouse.spark.createDataFrame(rows, REFRESH_SCHEMA)


# ------------------------------------------------------------------ jobs


def attach_warehouse(warehouse: Warehouse) -> Warehouse:
    """Rebuild the catalog of a stored warehouse in this session, bronze and gold views included."""
    warehouse.attach()
    bronze.publish_views(warehouse)
    if all(warehouse.spark.catalog.tableExists(warehouse.qualified("gold", t)) for t in NUMBERED.values()):
        publish_gold_views(warehouse)
    return warehouse


def session_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse in the session's warehouse folder."""
    return attach_warehouse(Warehouse(spark, default_root(spark)))


def load_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the bronze layer of the session's warehouse from ``<root>/extract_lines``."""
    return load_bronze(session_warehouse(spark), read_table(spark, root, "extract_lines"))


def load_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the silver layer of the session's warehouse from the bronze tables under ``root``."""
    return load_silver(session_warehouse(spark), {t: read_table(spark, root, t) for t in BRONZE_TABLES})


def refresh_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the session's whole warehouse from ``<root>/extract_lines``."""
    return refresh_warehouse(session_warehouse(spark), read_table(spark, root, "extract_lines"))


def gold_data_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the session's warehouse from the bronze tables under ``root`` and describe its gold views."""
    warehouse = session_warehouse(spark)
    load_silver(warehouse, {t: read_table(spark, root, t) for t in BRONZE_TABLES})
    return gold_data_catalog(warehouse)
