"""Reports over the log of past loads.

They take an audit table with one row for each load of a table by a run: ``run_id, layer, table_name,
started_at, status, rows_written, rows_rejected, seconds, error``.  Both an archived log and the one
that a warehouse keeps itself (:func:`starforge.loads.load_history`) have these columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.history import carry_forward
from starforge.schemas import BRONZE_TABLES


def load_history(audit: DataFrame) -> DataFrame:
    """One row for each table and run: outcome of both layers, rows written and rejected, and ``previous_rows``.

    A run that was started again loads its tables anew; of each layer its last load counts.
    ``previous_rows`` is what the nearest earlier run wrote whose silver load ended well.
    """
    last = lambda layer: F.max(F.when(F.col("layer") == layer, F.struct("started_at", "status", "rows_written", "rows_rejected")))
    runs = audit.groupBy("table_name", "run_id").agg(F.min("started_at").alias("started_at"), last("bronze").alias("b"), last("silver").alias("s"))
    runs = runs.select(
        "table_name", "run_id", "started_at", F.col("b.status").alias("bronze_status"), F.col("s.status").alias("silver_status"),
        "s.rows_written", "b.rows_rejected",
    )
    good = F.when(F.col("silver_status") == "ok", F.col("rows_written"))
    return carry_forward(runs, ["table_name"], ["started_at", "run_id"], good, "previous_rows")


def _second_of_day(c: str) -> Column:
    return F.hour(c) * 3_600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), F.col(c)).cast("double")


def load_attempts(audit: DataFrame) -> DataFrame:
    """One row for each attempt of a run: when, how many tables it loaded, how long it took and how it ended.

    A run that ended early is started again from its first table on, so each load of that table
    begins an attempt.  An attempt is ``failed`` if a table failed, ``finished`` if it came to the last
    table of a layer, else ``stopped``.
    """
    order = [F.col("started_at"), F.col("layer"), F.col("table_name")]
    # a run has a few rows for each attempt, so it fits a task
    by_time = Window.partitionBy("run_id").orderBy(*order)
    first = F.first(F.struct("layer", "table_name")).over(by_time)
    begun = audit.withColumn("_begins", (first == F.struct("layer", "table_name")).cast("int"))
    numbered = begun.withColumn("attempt", F.sum("_begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    at = F.struct("started_at", "layer", "table_name")
    failed = F.when(F.col("status") == "failed", F.struct("started_at", "layer", "table_name", "error"))
    attempts = numbered.groupBy("run_id", "attempt").agg(
        F.min("started_at").alias("started_at"),
        F.count_if(F.col("status") == "ok").alias("tables_loaded"),
        F.max_by(F.struct("started_at", "seconds", "table_name"), at).alias("last"),
        F.min(failed).alias("failure"),
    )
    elapsed = F.datediff("last.started_at", "started_at") * 86_400 + _second_of_day("last.started_at") - _second_of_day("started_at")
    outcome = F.when(F.col("failure").isNotNull(), "failed").when(F.col("last.table_name") == BRONZE_TABLES[-1], "finished").otherwise("stopped")
    return attempts.select(
        "run_id", "attempt", "started_at", "tables_loaded", (elapsed + F.col("last.seconds")).alias("seconds"), outcome.alias("outcome"),
        F.col("failure.layer").alias("failed_layer"), F.col("failure.table_name").alias("failed_table"), F.col("failure.error").alias("error"),
    )
