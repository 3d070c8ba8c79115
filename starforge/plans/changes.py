"""What changed between two loads of fully refreshed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.schemas import LOAD_STAMP_COLUMN
from starforge.sources.warehouse import Warehouse

CHANGES_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows by how often they came or went: the columns, ``rows_before``, ``rows_after`` and ``change``.

    Repeated rows compare by their number, so ``change`` is positive where ``after`` has more copies.
    All columns but the load time count, text exactly, and NULL equals NULL.
    """
    columns = [c for c in after.columns if c != LOAD_STAMP_COLUMN]
    both = before.select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionAll(after.select(*columns, F.lit(0), F.lit(1)))
    counted = both.groupBy(*columns).agg(F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after"))
    return counted.withColumn("change", F.col("rows_after") - F.col("rows_before"))


def compare_tables(warehouse: Warehouse, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that came and went in each table, and keep them in the warehouse.

    Tables read before a load keep showing the old rows (``warehouse.read``, also with a time), so
    both states can be at hand.  The changed rows of table ``t`` go to ``changes.t`` with ``change``
    ``added`` or ``removed`` and their number of ``copies``.  Returns one row a table.
    """
    report = []
    for table, newer in after.items():
        counted = changed_rows(before[table], newer)
        marked = counted.where("change <> 0").select(
            F.when(F.col("change") > 0, "added").otherwise("removed").alias("change"), F.abs("change").alias("copies"),
            *[c for c in newer.columns if c != LOAD_STAMP_COLUMN],
        )
        copies = lambda kind: F.coalesce(F.sum(F.when(F.col("change") == kind, F.col("copies"))), F.lit(0))
        written = warehouse.stage(marked, "changes", table, counts={"added": copies("added"), "removed": copies("removed")})
        warehouse.commit([written])
        report.append((table, before[table].count(), newer.count(), written.counts["added"], written.counts["removed"]))
    return warehouse.spark.createDataFrame(report, CHANGES_SCHEMA)
