"""Type-2 validity history: rebuilding periods, carrying values forward and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize


def close_validity(
    df: DataFrame,
    keys: Sequence[Column | str],
    start: str,
    order: Sequence[str],
    end: str = "valid_to",
    num_partitions: int | None = None,
) -> DataFrame:
    """Rebuild validity periods from start times alone.

    Versions of one entity share ``keys``; they are ordered by ``start`` and
    then ``order`` (ascending, NULLs first).  Each version ends the day
    before the date of the next version's start and the last version stays
    open (NULL end).  Equal starts therefore give an end one day before the
    start, which the date-order check reports.

    An entity with a very large share of the versions must not land in one
    task, so the rows are range-partitioned on (key, start, order) and
    staged with their partition and position.  The next version is then
    found within each partition (balanced by the range split); only the last
    row of a partition can have its successor in another partition, and that
    successor is the first row of the next non-empty partition, taken from a
    one-row-per-partition table that is broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key = key_cols[0] if len(key_cols) == 1 else F.struct(*key_cols)
    # The unique row id last in the range key also splits runs of identical
    # versions over partitions; the boundary repair below stitches them.
    ordering = [F.col("_k").asc_nulls_first(), F.col(start).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in order
    ] + [F.col("_tb")]
    staged = materialize(
        df.withColumn("_k", key)
        .withColumn("_tb", F.monotonically_increasing_id())
        .repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "validity",
    )
    # One row per non-empty partition: its first (key, start).  The count is
    # bounded by the number of partitions, so it is collected and each
    # partition is paired with the first row of the next non-empty one.
    firsts = sorted(
        (r["_pid"], r["_f"]["_k"], r["_f"][start])
        for r in staged.groupBy("_pid").agg(F.min(F.struct("_pos", "_k", start)).alias("_f")).collect()
    )
    pairs = [(p, nk, ns) for (p, _, _), (_, nk, ns) in zip(firsts, firsts[1:])]
    types = {f.name: f.dataType.simpleString() for f in staged.schema.fields}
    boundary = spark.createDataFrame(pairs, f"_pid int, _bk {types['_k']}, _bs {types[start]}")
    within = Window.partitionBy("_pid").orderBy("_pos")
    nxt = staged.select(
        *df.columns,
        "_k",
        "_pid",
        F.lead("_pos").over(within).alias("_np"),
        F.lead("_k").over(within).alias("_nk"),
        F.lead(start).over(within).alias("_ns"),
    )
    joined = nxt.join(F.broadcast(boundary), "_pid", "left")
    next_start = F.when(
        F.col("_np").isNull(), F.when(F.col("_k").eqNullSafe(F.col("_bk")), F.col("_bs"))
    ).when(F.col("_nk").eqNullSafe(F.col("_k")), F.col("_ns"))
    return joined.select(*df.columns, F.date_sub(F.to_date(next_start), 1).alias(end))


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name``: the last ``value`` that is not NULL among earlier rows of the same keys.

    Rows of one key are ordered by ``order`` (ascending, NULLs first; NULL is a key like any other).
    A key may hold any share of the rows: they are range-partitioned on keys and order and staged,
    each partition looks back over its own rows, and what the earlier partitions carry on is taken
    from a table of one row a partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_first() for c in (*keys, *order)] + [F.col("_tb")]
    held = F.when(value.isNotNull(), F.struct(F.struct(*keys).alias("key"), value.alias("value")))
    staged = materialize(
        df.withColumn("_held", held)
        .withColumn("_tb", F.monotonically_increasing_id())
        .repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "carried",
    )
    lasts = staged.where("_held IS NOT NULL").groupBy("_pid").agg(F.max_by("_held", "_pos").alias("_last"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row a partition, whatever the number of rows
    partitions = spark.range(n).select(F.col("id").cast("int").alias("_pid")).join(lasts, "_pid", "left")
    carried = materialize(partitions.select("_pid", F.last("_last", ignorenulls=True).over(before).alias("_carried")), "carried_on")
    within = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    found = staged.withColumn("_seen", F.last("_held", ignorenulls=True).over(within)).join(F.broadcast(carried), "_pid", "left")
    latest = F.coalesce("_seen", "_carried")
    return found.select(*df.columns, F.when(latest["key"] == F.struct(*keys), latest["value"]).alias(name))


def states_over_time(versions: DataFrame, key: str, valid_from: str, valid_to: str) -> DataFrame:
    """``key``, ``since`` and ``versions``: which versions hold from ``since`` until the key's next row.

    A version holds from ``valid_from`` to ``valid_to``, both included; NULL as end means open, and
    without a start it never holds.  Repeated versions are listed each time.
    """
    bounds = F.array(F.col(valid_from), F.date_add(valid_to, 1))
    changes = versions.where(F.col(valid_from).isNotNull()).select(F.col(key).alias("_k"), F.explode(bounds).alias("_since"))
    changes = changes.where("_since IS NOT NULL AND _k IS NOT NULL").distinct()
    holds = (F.col("_k") == F.col(key)) & (F.col(valid_from) <= F.col("_since")) & (F.col(valid_to).isNull() | (F.col("_since") <= F.col(valid_to)))
    active = F.collect_list(F.when(F.col(key).isNotNull(), F.struct(*versions.columns)))
    return changes.join(versions, holds, "left").groupBy(F.col("_k").alias(key), F.col("_since").alias("since")).agg(active.alias("versions"))


def versions_at(facts: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, valid_to: str, few: int = 64) -> DataFrame:
    """``facts`` with ``versions``: an array of all versions of their ``key`` that hold on the date ``at``.

    The array is NULL if none does.  Facts and versions share the column ``key``.  While no key has
    more than ``few`` changes, each fact is compared with the changes of its key, which needs no
    shuffle of the facts if the versions are few in all.  Beyond that, each date of a key is looked
    up once, in one ordered pass over dates and changes, so the work stays in proportion to both.
    """
    states = materialize(states_over_time(versions, key, valid_from, valid_to), "states")
    changes = states.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if (changes or 0) <= few:
        until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
        spans = states.select(F.col(key).alias("_k"), F.col("since").alias("_since"), until.alias("_until"), "versions").where(F.size("versions") > 0)
        holds = (facts[key] == F.col("_k")) & (facts[at] >= F.col("_since")) & (F.col("_until").isNull() | (facts[at] < F.col("_until")))
        return facts.join(spans, holds, "left").drop("_k", "_since", "_until")
    dates = facts.select(key, F.col(at).alias("since")).where(F.col(key).isNotNull() & F.col("since").isNotNull()).distinct()
    # on the same day the versions come first
    events = states.select(key, "since", F.lit(0).alias("_event"), "versions").unionByName(
        dates.withColumn("_event", F.lit(1)), allowMissingColumns=True)
    looked_up = carry_forward(events, [key], ["since", "_event"], F.col("versions"), "_found").where("_event = 1")
    found = looked_up.where(F.size("_found") > 0).select(F.col(key).alias("_k"), F.col("since").alias("_at"), F.col("_found").alias("versions"))
    return facts.join(found, (facts[key] == found["_k"]) & (facts[at] == found["_at"]), "left").drop("_k", "_at")
