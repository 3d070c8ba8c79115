"""Shards by a weighted hash tree of regions, racks and shards.

At each level every child of the chosen node draws an exponential number from the row's key and
its own name, divided by its weight; the least draw wins.  A child's draw depends on nothing but
its own weight, so a changed weight moves rows only into or out of that child's subtree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hash buckets for numbering a shard's rows; with 16 shards that makes 65,536 separate groups.
SLOT_BUCKETS = 4096

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def uniform_tree(regions: int, racks: int, shards: int) -> dict[str, dict[str, dict[int, float]]]:
    """A tree of equal weights: ``{region: {rack: {shard: weight}}}`` with shards numbered from 0."""
    return {
        f"region{r}": {
            f"rack{r}.{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> dict[str, Mapping[str, Mapping[int, float]]]:
    """``tree`` with one more shard in a new region of its own, so rows move only into that shard."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: Column, child: Column, weight: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, child), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / weight


def choose_shard(key: Column, tree: Tree) -> Column:
    """The shard of ``key``: descend from the root by the least weighted draw.

    Children of weight 0 take no rows.  A null key is a key like any other.
    """

    def total(node: object) -> float:
        return sum(map(total, node.values())) if isinstance(node, Mapping) else float(node)

    def children(node: Mapping) -> Column:
        return F.array(*(
            F.struct(F.lit(str(name)).alias("name"), F.lit(total(below)).alias("weight"))
            for name, below in node.items() if total(below) > 0
        ))

    below = {"": tree, **tree, **{rack: shards for racks in tree.values() for rack, shards in racks.items()}}
    table = F.create_map(*(x for name, node in below.items() if total(node) > 0 for x in (F.lit(name), children(node))))
    chosen = F.lit("")
    for _ in ("region", "rack", "shard"):
        draws = F.transform(F.element_at(table, chosen), lambda c: F.struct(_draw(key, c["name"], c["weight"]), c["name"].alias("name")))
        chosen = F.array_min(draws)["name"]
    return chosen.cast("int")


def assign_shards(rows: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's gapless number within its shard.

    Rows are numbered within hash buckets of a shard and shifted by the count of the buckets
    before, so no shard is ever sorted in one task.  ``key`` must tell rows apart; rows that share
    one get different slots in no set order.  An empty table gives an empty table.  Columns named
    ``shard`` or ``slot`` are replaced; all others stay, whatever their names.
    """
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_BUCKETS)).cast("int")
    placed = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot"))).alias("row"),
        F.col(key).alias("key"), choose_shard(F.col(key), tree).alias("shard"), bucket.alias("bucket"),
    )
    counts = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("key"))
    # at most SLOT_BUCKETS rows for each shard of the tree
    joined = placed.withColumn("number", within).join(F.broadcast(offsets), ["shard", "bucket"])
    return joined.select("row.*", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
