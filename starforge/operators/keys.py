"""Distributed gapless surrogate keys.

A global ``row_number() OVER (ORDER BY ...)`` moves every row into one
partition.  Instead the rows are range-partitioned on the order columns,
sorted within each partition, tagged with their partition and position, and
staged as a Parquet table in the shared checkpoint folder so both passes
below see the same split.  Only the per-partition row counts
(one small number per partition) reach the driver; their prefix sums become
the offset added to each row's position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with a surrogate key column, and its exact row count."""

    df: DataFrame
    rows: int


def _ordering(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    num_partitions: int | None = None,
) -> NumberedRows:
    """Add ``name`` numbering the rows 1..N without gaps in ``order``.

    String columns in ``order`` sort ascending, NULLs first, text in binary
    order; pass Columns for other orderings.  Rows equal in every order
    column get consecutive numbers in an unspecified order, so ``order``
    should cover every column when the numbering must be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A unique row id as the last range key spreads rows that tie on every
    # order column (such as many exact copies) over several partitions; tied
    # rows stay contiguous, so they still get consecutive numbers.
    ordering = _ordering(order) + [F.col("_tb")]
    staged = (
        df.withColumn("_tb", F.monotonically_increasing_id())
        .repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    staged = materialize(staged, name)
    counts = {r["_pid"]: r["n"] for r in staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), F.col("_pid") + 1)
    numbered = staged.select((offset + local + F.lit(1)).cast("long").alias(name), *df.columns)
    return NumberedRows(numbered, running)


def assign_surrogate_key(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1..N in ``order`` (see :func:`number_rows`)."""
    return number_rows(df, order, name, num_partitions).df
