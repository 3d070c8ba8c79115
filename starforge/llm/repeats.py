"""Compacted paths of windows: finding where long strings repeat without comparing every position.

A document is a sequence of units (bytes or words) and every window of ``length`` units matters.
Each window is named by the least hash among its short grams, so equal windows have equal names.
Neighbouring windows with one name form a path.  Where a path's whole text is the same wherever
its name occurs, nothing branches and the path counts as one; only where texts part ways do
single windows have to be compared.  A name that occurs once cannot repeat and is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import ship_package

#: Units of a text that are looked at together; longer texts are taken in overlapping parts.
PART = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
PATHS = "name long, path long, doc long, start int, count int, own boolean"
#: What has to happen with a path: all of it is repeated, or its windows are compared one by one.
REPEATED, COMPARE = 0, 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, FACTOR, np.uint64)
    down = np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def gram_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` hashed units, from one running sum."""
    up, down = _powers(1 << int(len(units)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units * up[: len(units)], dtype=np.uint64)])
    made = (sums[size:] - sums[:-size]) * down[: len(units) - size + 1]
    made ^= made >> np.uint64(32)
    made *= np.uint64(0xD6E8FEB86659FD93)
    return made ^ (made >> np.uint64(32))


def sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``size`` neighbours, by doubling."""
    width = 1
    while 2 * width <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return choose(values[:-rest], values[rest:]) if rest else values


def window_paths(units: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Names, starts, window counts of the paths of one text, and whether a path may repeat within itself."""
    span = length - gram + 1
    grams = gram_hashes(units, gram)
    names = sliding(grams, span, np.minimum)
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    counts = np.diff(np.concatenate([starts, [len(names)]]))
    # grams that name some window; two equal ones close together mean that windows can recur in a path
    edge = np.zeros(span - 1, np.uint64)
    naming = np.flatnonzero(grams == sliding(np.concatenate([edge, names, edge]), span, np.maximum))
    again = np.flatnonzero((np.diff(naming) <= span) & (grams[naming[1:]] == grams[naming[:-1]]))
    own = np.searchsorted(naming[again], starts + counts + span - 1) > np.searchsorted(naming[again], starts)
    return names[starts], starts, counts, own


def _paths(
    read: Callable[[str], np.ndarray], hashed: Callable[[np.ndarray], np.ndarray], length: int, gram: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh64_intdigest
    names = ["name", "path", "doc", "start", "count", "own"]

    def record(made: list[tuple]) -> pa.RecordBatch:
        name, path, doc, start, count, own = (np.concatenate(x) for x in zip(*made, strict=True))
        columns = [name.view(np.int64), path.view(np.int64), doc, start.astype(np.int32), count.astype(np.int32), own]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    made, rows = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            content = read(text.as_py())
            for at in range(0, max(0, len(content) - length + 1), PART):
                units = content[at : at + PART + length - 1]
                name, start, count, own = window_paths(hashed(units), length, gram)
                raw, width = memoryview(units.tobytes()), units.itemsize
                ends = (start + count + length - 1) * width
                path = np.array([digest(raw[a:b]) for a, b in zip((start * width).tolist(), ends.tolist(), strict=True)], np.uint64)
                made.append((name, path, np.full(len(name), doc), start + at, count, own))
                rows += len(name)
                if rows > 50_000:
                    yield record(made)
                    made, rows = [], 0
    if made:
        yield record(made)


def _resolve(within_document: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by name, path, document and start -> what to do with each path that matters.

    Only first occurrences are kept between batches; all others are settled at once.
    """

    def settle(rows: list[np.ndarray], ended: bool) -> tuple[pa.RecordBatch, list[np.ndarray]]:
        name, path, doc, start, count, own = rows
        new_name = np.concatenate([[True], name[1:] != name[:-1]])
        new_path = new_name | np.concatenate([[True], path[1:] != path[:-1]])
        first_at = np.flatnonzero(new_path)[np.cumsum(new_path) - 1]
        first = doc == doc[first_at]
        if within_document:  # a row given twice has its first occurrence in both
            first &= start == start[first_at]
        group = np.cumsum(new_name) - 1
        branches = np.bincount(group, weights=new_path)[group] > 1
        wait = np.zeros(len(name), bool) if ended else first & (group == group[-1])
        compare = (new_path if within_document else first) & (branches | (own & within_document)) & ~wait
        told = compare | ~first
        columns = [doc[told], start[told], count[told], np.where(compare, COMPARE, REPEATED)[told].astype(np.int32), name[told]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc", "start", "count", "todo", "name"]), [r[wait] for r in rows]

    kept = None
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if len(rows[0]):
            rows = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows, strict=True)]
            made, kept = settle(rows, False)
            yield made
    if kept is not None and len(kept[0]):
        yield settle(kept, True)[0]


def repeated_paths(
    docs: DataFrame, read: Callable[[str], np.ndarray], hashed: Callable[[np.ndarray], np.ndarray],
    length: int, gram: int, within_document: bool,
) -> DataFrame:
    """``doc``, ``start``, ``count`` (windows), ``todo`` and ``name`` of each path that may repeat.

    ``read`` turns a text into its units, ``hashed`` gives units as 64-bit hashes.
    ``todo`` is ``REPEATED`` if the whole path also occurs earlier: in a smaller document or, with
    ``within_document``, further left in the same one.  It is ``COMPARE`` for the first occurrence
    of a path that shares its name with other paths.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    paths = texts.mapInArrow(partial(_paths, read, hashed, length, gram), PATHS)
    by_name = paths.repartition(F.col("name")).sortWithinPartitions("name", "path", "doc", "start")
    return by_name.mapInArrow(partial(_resolve, within_document), "doc long, start int, count int, todo int, name long")


def with_paths(docs: DataFrame, paths: DataFrame, how: str) -> DataFrame:
    """``doc``, ``text`` and ``spans`` (start, count, name) of each document, joined by its id."""
    spans = paths.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "name")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(spans, "doc", how).select("doc", "text", "spans")


def covered(size: int, length: int, spans: pa.StructArray | None) -> np.ndarray:
    """Which of ``size`` units lie in a window of ``spans``."""
    change = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        start = np.minimum(spans.field("start").to_numpy(), size)
        end = np.minimum(start + spans.field("count").to_numpy() + length - 1, size)
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change[:size]) > 0
