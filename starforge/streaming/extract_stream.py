"""Structured Streaming loads fed by arriving extract files.

Extract files are delivered into a landing folder as Parquet files of raw
lines (``file_name, received_at, line_no, line``), one landing file per
extract file, so every micro-batch holds whole files.  Each stream keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` in an
idempotent way, so a restart after a stop replays the last unfinished batch
without losing or duplicating rows:

* new files go to the warehouse's bronze layer, the one that full loads write;
  a batch counts for all tables in one step, and a replay passes over files
  that are already there;
* totals and newest records are merged into a warehouse table by their key
  (:mod:`starforge.sources.upserts`);
* cleaned sales lines go to a ``batch_id=<n>`` partition that is overwritten as
  a whole (dynamic partition overwrite), so a replayed batch replaces its own
  output.

Tables that have grown by many small batches are rewritten as one version.
Parsing, quarantine and cleaning reuse the batch rules of
:mod:`starforge.sources.extracts` and :mod:`starforge.plans.silver`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge import loads
from starforge.plans import silver
from starforge.sources import bronze, extracts
from starforge.sources.tables import read_or_empty
from starforge.sources.upserts import UpsertTable
from starforge.sources.warehouse import Warehouse

EXTRACT_LINE_SCHEMA = "file_name string, received_at timestamp_ntz, line_no bigint, line string"
BATCH_COLUMN = "batch_id"
SALES = "crm_sales_details"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def read_extract_files(
    spark: SparkSession,
    landing_dir: str,
    files_per_trigger: int | None = None,
    extra_columns: str = "",
) -> DataFrame:
    """Streaming DataFrame of the raw lines of files arriving in ``landing_dir``.

    ``extra_columns`` declares partition columns of the landing layout, if any.
    """
    schema = EXTRACT_LINE_SCHEMA + (f", {extra_columns}" if extra_columns else "")
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir).select("file_name", "received_at", "line_no", "line")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path``; a replay of the batch replaces them."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` to ``path`` (without the batch column)."""
    return read_or_empty(spark, path, f"{schema}, {BATCH_COLUMN} bigint").drop(BATCH_COLUMN)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _start_upserts(
    changes: DataFrame, table: UpsertTable, warehouse: Warehouse, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    """Merge the rows that each batch of a streaming aggregation changed into ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(warehouse, batch, batch_id)

    warehouse.attach()
    table.create(warehouse, changes.schema)
    return _start(changes, handle, checkpoint, trigger, mode="update")


# ------------------------------------------------------------------ bronze


def start_bronze_append(lines: DataFrame, warehouse: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each arriving extract file to its bronze table in ``warehouse``, and its bad lines to the quarantine.

    The tables are those of :func:`starforge.loads.load_bronze`, so a warehouse can be loaded in
    full first and then fed by the stream.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table in loads.load_new_files(warehouse, batch):
                bronze.merge_versions(warehouse, table)
        finally:
            batch.unpersist()

    warehouse.attach()
    return _start(lines, handle, checkpoint, trigger)


QUARANTINE_SCHEMA = "file_name string, line_no bigint, table_name string, line string, reason string"


# ------------------------------------------------------------------ sales


def lines_of(lines: DataFrame, table: str) -> DataFrame:
    """The lines of the extract files of ``table``, spread over all cores.

    A batch holds few files, and a file is read by one task; without this the lines of one large
    file would also be parsed by one task.  Blocks of neighbouring lines stay together, as they compress well.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.where(extracts.of_table(table)).repartition(cores, "file_name", F.expr("line_no div 1000"))


SILVER_SALES_LINE_SCHEMA = (
    "file_name string, line_no bigint, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
    "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
)


def start_sales_to_silver(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean arriving sales lines into ``<out_dir>/silver_sales``; bad lines go to ``<out_dir>/quarantine``.

    Nothing is dropped for lateness: late files and old order dates are
    processed like any other line.  Each line is parsed once for both outputs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = F.when(F.col("reason").isNotNull(), F.col("line"))
        read = extracts.classified_fields(lines_of(batch, SALES), SALES).withColumn("line", kept).persist()
        try:
            rejected = read.where("reason IS NOT NULL").withColumn("table_name", F.lit(SALES))
            write_batch(rejected.select("file_name", "line_no", "table_name", "line", "reason"), _join(out_dir, "quarantine"), batch_id)
            accepted = read.where("reason IS NULL AND line_no != 1")
            write_batch(silver.silver_sales(accepted, keep=["file_name", "line_no"]), _join(out_dir, "silver_sales"), batch_id)
        finally:
            read.unpersist()

    return _start(lines, handle, checkpoint, trigger)


DAILY_TOTALS = UpsertTable("silver", "daily_sales_totals", "order_date")


def start_daily_sales_totals(lines: DataFrame, warehouse: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-day line counts and sales totals in the silver table ``daily_sales_totals``.

    A streaming aggregation keeps one state row per order date (no
    watermark, so a line however late still updates its own day).  Each
    batch replaces only the days it changed.
    """
    cleaned = silver.silver_sales(extracts.parse_extract(lines_of(lines, SALES), SALES))
    totals = cleaned.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sls_sales").cast("long").alias("total_sales")
    )
    return _start_upserts(totals, DAILY_TOTALS, warehouse, checkpoint, trigger)


# ------------------------------------------------------------------ customers

CUSTOMER_LATEST = UpsertTable("silver", "customer_latest", "cst_idd")


def start_customer_latest(lines: DataFrame, warehouse: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge the newest cleaned record per customer id into the silver table ``customer_latest``.

    The newest record wins by create date (NULL loses), then the later file
    (arrival time, then name), then the larger line number.  A streaming
    aggregation keeps the current winner per id as a ``max`` over a struct;
    each batch replaces only the ids whose winner changed.
    """
    with_arrival = extracts.parse_extract(lines_of(lines, "crm_cust_info"), "crm_cust_info", keep_received=True)
    record_cols = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]
    winners = (
        with_arrival.where(F.col("cst_idd").isNotNull())
        .groupBy("cst_idd")
        .agg(
            F.max(
                F.struct(
                    F.col("cst_create_date").alias("_d"),
                    F.col("received_at").alias("_r"),
                    F.col("file_name").alias("_f"),
                    F.col("line_no").alias("_n"),
                    F.struct(*record_cols).alias("_rec"),
                )
            ).alias("_w")
        )
        .select("cst_idd", *[F.col("_w._rec").getField(c).alias(c) for c in record_cols])
    )
    return _start_upserts(silver.clean_customer_columns(winners, as_written=True), CUSTOMER_LATEST, warehouse, checkpoint, trigger)
