"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

A vector is turned by a random rotation and only the signs are kept: one bit for each dimension,
with the vector's length and its inner product with its own code as correction scalars.  From
these follow an estimate of its inner product with a query and a bound on the error.  Only vectors
whose upper bound reaches the query's best lower bounds are scored on their original components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.texts import ship_package

BLOCK = 8_192
QUERY_BLOCK = 1_024
#: Width of the error bound in standard deviations of the estimate.
WIDTH = 3.5


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation: the orthogonal part of a matrix of normal draws."""
    made, upper = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return made * np.sign(np.diag(upper))


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(size: int, dims: int, coded: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows packed into blocks: ids, vectors and, if ``coded``, sign bits and correction scalars."""
    turn = rotation(dims)

    def pack(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        bits, scalars = b"", b""
        if coded:
            turned = vectors @ turn
            lengths = np.linalg.norm(vectors, axis=1)
            own = np.abs(turned).sum(axis=1) / np.sqrt(dims) / lengths
            bits, scalars = np.packbits(turned > 0, axis=1).tobytes(), np.stack([lengths, own]).tobytes()
        parts = [ids.tobytes(), vectors.tobytes(), bits, scalars]
        return pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], ["ids", "vectors", "bits", "scalars"])

    ids, vectors = np.empty(0, np.int64), np.empty((0, dims))
    for batch in batches:
        ids = np.concatenate([ids, batch.column(0).to_numpy()])
        vectors = np.concatenate([vectors, batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)])
        while len(ids) >= size:
            yield pack(ids[:size], vectors[:size])
            ids, vectors = ids[size:], vectors[size:]
    if len(ids):
        yield pack(ids, vectors)


def best_of_block(queries: tuple, block: tuple, k: int, turn: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each query its up to ``k`` nearest vectors of one block: query ids, vector ids, scores."""
    query_ids, wanted = queries
    ids, vectors, bits, (lengths, own) = block
    dims = vectors.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dims).astype(np.float32) * 2 - 1
    estimates = (wanted @ turn).astype(np.float32) @ signs.T / np.sqrt(dims) * (lengths / own).astype(np.float32)
    spread = WIDTH * lengths * np.sqrt(np.maximum(0, 1 / own**2 - 1) / max(1, dims - 1))
    for query, vector, estimate in zip(query_ids, wanted, estimates, strict=True):
        slack = np.linalg.norm(vector) * spread
        other = ids != query
        least = np.where(other, estimate - slack, -np.inf)
        enough = np.partition(least, -k)[-k] if len(ids) > k else -np.inf
        picked = np.flatnonzero(other & (estimate + slack >= enough))
        scores = np.einsum("ij,j->i", vectors[picked], vector)
        order = np.lexsort((ids[picked], -scores))[:k]
        yield np.full(len(order), query), ids[picked][order], scores[order]


def _search(k: int, dims: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = rotation(dims)
    for batch in batches:
        for row in batch.to_pylist():
            read = lambda name, kind, *shape: np.frombuffer(row[name], kind).reshape(*shape)
            queries = read("query_ids", np.int64, -1), read("query_vectors", float, -1, dims)
            count = len(row["ids"]) // 8
            block = (
                read("ids", np.int64, -1), read("vectors", float, -1, dims),
                read("bits", np.uint8, count, -1), read("scalars", float, 2, -1),
            )
            found = [np.concatenate(x) for x in zip(*best_of_block(queries, block, k, turn), strict=True)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query.

    Both tables have an id and an array column; a vector is not its own neighbour.  Ties go to the
    smaller id.  Vectors that are null or zero, or that hold a null or non-finite component, take
    no part, nor do those whose length is not the most frequent one.  Queries meet vectors in
    blocks, so no block grows with the data.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(_usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    common = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 1
    asked = queries.where(_usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    schema = "ids binary, vectors binary, bits binary, scalars binary"
    blocks = rows.where(F.size("v") == dims).mapInArrow(partial(_blocks, BLOCK, dims, True), schema)
    query_blocks = asked.where(F.size("v") == dims).repartition("id").mapInArrow(partial(_blocks, QUERY_BLOCK, dims, False), schema)
    query_blocks = query_blocks.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    found = blocks.crossJoin(query_blocks).repartition(F.xxhash64("ids", "query_ids")).mapInArrow(
        partial(_search, k, dims), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
