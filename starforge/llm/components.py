"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def _state(links: DataFrame) -> tuple:
    """A digest of distinct links that does not depend on how they are dealt over partitions."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has two long columns ``a`` and ``b``.  Each pass hangs every node's larger
    neighbours, then its smaller ones, on the smallest node that it knows; paths shorten by half,
    so the number of passes grows with the logarithm of the longest path.  Links of a node with
    itself and repeated links are ignored.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a")
        small = hung.select("a", F.col("m").alias("b")).unionAll(hung.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialize(small.where("a <> b").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
