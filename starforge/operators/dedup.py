"""Latest-record deduplication (one row per business key)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _newest_first(c: Column) -> Column:
    """Rank value that sorts a date newest-first with NULL last, usable inside ``min``."""
    return F.coalesce(-F.unix_date(c.cast("date")), F.lit(2**31))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the newest record per key.

    ``order`` is a date column: the latest date wins and a NULL date loses to
    any date.  Remaining ties go to the record smallest in ``tiebreak``
    (default: every other column in order), ascending, NULLs first, text in
    binary order, so the result never depends on partitioning.

    Built as one grouped ``min`` over a struct of the ranking columns and the
    record, so Spark combines each key's candidates map-side before the
    shuffle: a key holding a large share of the rows sends one partial
    winner per map task, not all its rows to one reducer.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if tiebreak is None:
        tiebreak = [c for c in others if c != order]
    rank_fields = [_newest_first(F.col(order)).alias("_r0")] + [
        F.col(c).alias(f"_r{i + 1}") for i, c in enumerate(tiebreak)
    ]
    record = F.struct(*[F.col(c) for c in others]).alias("_rec")
    winner = df.groupBy(*keys).agg(F.min(F.struct(*rank_fields, record)).alias("_w"))
    return winner.select(*keys, *[F.col("_w._rec").getField(c).alias(c) for c in others]).select(*df.columns)
