"""Repeated byte strings, through a distributed merge sort of suffixes that knows common prefixes.

Suffixes that can share 100 bytes with an earlier place are sorted where their documents are, in
runs.  A run is front-coded: of each suffix it holds the length shared with the one before, and where
the rest stands in the run's text, which overlapping suffixes have in common.  Runs travel to the task that merges them with a loser tree.  The tree keeps, for
each run, how much its next suffix shares with the last one put out, and compares only beyond that.
Neighbours in the merged order that share the whole length are repeats; the earliest place stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.repeats import COMPARE, REPEATED, covered, repeated_paths, with_paths
from starforge.session import materialize

LENGTH = 100
GRAM = 40
#: Suffixes that a task sorts into one set of runs, and that one merge takes in, about.
RUN = 200_000
MERGE = 100_000
#: Suffixes drawn for each range of a name that is too large for one merge.
DRAWN = 20
BYTE_HASHES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
RUNS = "merge int, text binary, spots binary, shared binary, spans binary"
#: Name -> its first merge, and the suffixes at which the next ones begin.
Ranges = dict[int, tuple[int, np.ndarray]]


def text_bytes(text: str) -> np.ndarray:
    """The UTF-8 bytes of ``text``."""
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def _hashed(units: np.ndarray) -> np.ndarray:
    return BYTE_HASHES[units]


def shared_lengths(suffixes: np.ndarray) -> np.ndarray:
    """How many bytes each of the sorted suffixes (rows of bytes) shares with the one before."""
    same = suffixes[1:] == suffixes[:-1]
    shared = np.where(same.all(axis=1), suffixes.shape[1], same.argmin(axis=1))
    return np.concatenate([[0], shared]).astype(np.uint16)


def stretches(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Document, start and count of places in a row, each place counted once."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (np.diff(start) > 1)])[: len(doc)])
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return np.stack([doc[new], start[new], start[last] - start[new] + 1])


def _sorted_runs(length: int, merges: int, ranges: Ranges, spans: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
    """The different suffixes of ``spans`` (doc, start, count, name, text) as a sorted run for each merge.

    Of equal suffixes only the first place is merged.  The others are repeats already; they are a
    row of their own, whose ``merge`` is negative.
    """
    spans.sort(key=lambda s: s[:2])
    doc, start, count, name = (np.array(x, np.int64) for x in list(zip(*spans, strict=True))[:4])
    text = np.frombuffer(b"".join([s[4] for s in spans]), np.uint8)
    offset, begin = np.cumsum(count + length - 1) - (count + length - 1), np.cumsum(count) - count
    span = np.repeat(np.arange(len(spans)), count)
    at = offset[span] + np.arange(len(span)) - begin[span]
    suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[at]
    keys, merge = suffixes.reshape(-1).view(f"S{length}"), (name % merges)[span]
    for first, size, of in zip(begin.tolist(), count.tolist(), name.tolist(), strict=True):
        if of in ranges:
            merge[first : first + size] = ranges[of][0] + np.searchsorted(ranges[of][1], keys[first : first + size], "right")
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(merge[order], kind="stable")]
    shared = shared_lengths(suffixes[order])
    docs, starts = doc[span[order]], start[span[order]] + at[order] - offset[span[order]]
    first = np.maximum.accumulate(np.where(shared < length, np.arange(len(order)), 0))
    again = (docs != docs[first]) | (starts != starts[first])  # a row given twice has the same places
    repeats = stretches(docs[again], starts[again])
    order, shared = order[shared < length], shared[shared < length]
    into, at, span = merge[order], at[order], span[order]
    heads = np.flatnonzero(np.diff(into, prepend=-1))
    shared[heads] = 0
    # the pieces of text that each merge needs, one after the other
    place = np.lexsort((at, into))
    spot, of, piece_of = at[place], into[place], span[place]
    new = np.concatenate([[True], (np.diff(of) != 0) | (np.diff(piece_of) != 0) | (np.diff(spot) > length)])
    left, right = spot[new], spot[np.append(new[1:], True)] + length
    ends = np.cumsum(right - left)
    moved = ends - right
    needed = text[np.arange(ends[-1]) - np.repeat(moved, right - left)]
    spots = np.empty(len(order), np.int64)
    spots[place] = spot + moved[np.cumsum(new) - 1]
    pieces = np.stack([left + moved, doc[piece_of[new]], start[piece_of[new]] + left - offset[piece_of[new]]])
    bounds = np.append(heads, len(order)).tolist()
    parts = np.append(np.searchsorted(of[new], into[heads]), len(left)).tolist()
    rows = [(-1 - int(doc[0]) % merges, b"", b"", b"", repeats.tobytes())] if repeats.size else []
    for a, b, c, d in zip(bounds, bounds[1:], parts, parts[1:], strict=False):
        base = pieces[0, c]
        own = pieces[:, c:d] - np.array([[base], [0], [0]])
        rows.append((
            int(into[a]), needed[base : ends[d - 1]].tobytes(), (spots[a:b] - base).astype(np.int32).tobytes(),
            shared[a:b].tobytes(), own.tobytes(),
        ))
    types = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), types)), RUNS.replace(",", "").split()[::2])


def _runs(length: int, merges: int, ranges: Ranges, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the suffixes that start in the documents' spans."""
    found, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            content = row["text"].encode("utf-8", "replace")
            for span in row["spans"]:
                start, count = span["start"], min(span["count"], len(content) - length + 1 - span["start"])
                if count > 0:
                    found.append((row["doc"], start, count, span["name"], content[start : start + count + length - 1]))
                    size += count
                if size >= RUN:
                    yield _sorted_runs(length, merges, ranges, found)
                    found, size = [], 0
    if found:
        yield _sorted_runs(length, merges, ranges, found)


def _ranges(docs: DataFrame, paths: DataFrame, length: int, merges: int, most: int) -> Ranges:
    """How to cut each name with more than ``most`` suffixes into ranges of about that many.

    The cuts are suffixes drawn evenly from all places of the name, so the driver gets a fixed
    number of suffixes for each merge.
    """
    sizes = paths.groupBy("name").agg(F.sum("count").alias("size")).where(F.col("size") > most)
    large = [r["name"] for r in sizes.select("name").collect()]
    if not large:
        return {}
    step = max(1, most // DRAWN)
    first = F.pmod(F.xxhash64("doc", "start"), F.lit(step)).cast("int")
    drawn = paths.where(F.col("name").isin(large) & (first < F.col("count"))).select(
        "doc", "name", F.explode(F.sequence(F.col("start") + first, F.col("start") + F.col("count") - 1, F.lit(step))).alias("at")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    suffix = F.substring("text", F.col("at") + 1, F.lit(length)).alias("suffix")
    found: dict[int, list[bytes]] = {}
    for row in texts.join(F.broadcast(drawn), "doc").select("name", suffix).collect():
        found.setdefault(row["name"], []).append(bytes(row["suffix"]))
    ranges = {}
    for name, suffixes in sorted(found.items()):
        cuts = sorted(set(sorted(suffixes)[DRAWN::DRAWN]))
        ranges[name] = merges, np.array(cuts, f"S{length}")
        merges += len(cuts) + 1
    return ranges


class Run:
    """The different suffixes of one run, in order; ``shared`` is relative to the last one put out."""

    def __init__(self, text: bytes, spots: bytes, shared: bytes, spans: bytes, length: int) -> None:
        where = np.frombuffer(spots, np.int32)
        offsets, docs, starts = np.frombuffer(spans, np.int64).reshape(3, -1)
        span = np.searchsorted(offsets, where, "right") - 1
        #: Document and start of each suffix.
        self.places = list(zip(docs[span].tolist(), (starts[span] + where - offsets[span]).tolist(), strict=True))
        self.lengths, self.spots = np.frombuffer(shared, np.uint16).tolist(), where.tolist()
        self.text, self.width, self.at = text, length, -1
        self.next()

    def next(self) -> None:
        """Go to the next suffix; after the last, ``shared`` is -1, which loses to every other run."""
        self.at += 1
        if self.at == len(self.lengths):
            self.shared = -1
        else:
            self.shared, spot = self.lengths[self.at], self.spots[self.at]
            self.suffix = self.text[spot : spot + self.width]


def _play(losers: list[Run | None], node: int, run: Run) -> Run | None:
    """Let ``run`` play from a node up to the root; the winner, or None if a place was still free.

    Of two runs, the one that shares more with the last suffix put out comes first.  Only if both
    share the same length are bytes compared, from there on.  What the loser shares becomes relative
    to the winner.
    """
    while node:
        other = losers[node]
        if other is None:
            losers[node] = run
            return None
        known = run.shared
        if known < other.shared:
            run, losers[node] = other, run
        elif known == other.shared >= 0:
            a, b = run.suffix[known:], other.suffix[known:]
            shared = run.width - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8
            if a <= b:
                other.shared = shared
            else:
                run.shared = shared
                run, losers[node] = other, run
        node //= 2
    return run


def merge_runs(runs: list[Run]) -> Iterator[tuple[bool, tuple[int, int]]]:
    """All suffixes in sorted order: whether each equals the one before, and its place."""
    count = len(runs)
    losers: list[Run | None] = [None] * count
    best = None
    for leaf, run in enumerate(runs):
        run.node = (leaf + count) // 2
        best = _play(losers, run.node, run) or best
    while best.shared >= 0:
        yield best.shared == best.width, best.places[best.at]
        best.next()
        best = _play(losers, best.node, best)


def _merge(length: int, frame: pd.DataFrame) -> pd.DataFrame:
    """Every place of a merge whose suffix also starts at an earlier place."""
    if frame["merge"].iloc[0] < 0:
        found = np.concatenate([np.frombuffer(s, np.int64).reshape(3, -1) for s in frame["spans"]], axis=1)
    else:
        runs = [Run(*row, length) for row in frame.drop(columns="merge").itertuples(index=False)]
        repeats, first = [], None
        for same, place in merge_runs(runs):
            if same:
                if place != first:
                    repeats.append(max(first, place))
                first = min(first, place)
            else:
                first = place
        found = stretches(*np.array(repeats, np.int64).reshape(-1, 2).T)
    return pd.DataFrame(dict(zip(["doc", "start", "count"], found, strict=True)))


def _kept(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*batch.columns, strict=True):
            content = text_bytes(text.as_py())
            gone = covered(len(content), length, spans.values)
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc.as_py(), len(content), int(gone.sum()), runs, content[~gone].tobytes() if runs else content.tobytes()))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def suffix_runs(docs: DataFrame, paths: DataFrame, length: int, most: int) -> DataFrame:
    """Sorted runs of the suffixes that start in ``paths``, with about ``most`` suffixes for each ``merge``."""
    merges = 1 + (paths.agg(F.sum("count")).first()[0] or 0) // most
    ranges = _ranges(docs, paths, length, merges, most)
    return with_paths(docs, paths, "inner").mapInArrow(partial(_runs, length, merges, ranges), RUNS)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, most: int = MERGE) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` bytes of every row.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a smaller
    ``doc_id``, or further left in the same document.  Strings are judged on the input.  ``kept``
    may cut through a character, so it is binary.  A null or short text keeps all it has.  Rows that
    share a ``doc_id`` count as one document.  One merge takes in about ``most`` suffixes.
    """
    paths = materialize(repeated_paths(docs, text_bytes, _hashed, length, gram, True), "paths")
    runs = suffix_runs(docs, paths.where(F.col("todo") == COMPARE), length, most)
    equal = runs.groupBy("merge").applyInPandas(partial(_merge, length), "doc long, start int, count int")
    equal = equal.withColumn("name", F.lit(0).cast("long"))
    repeated = paths.where(F.col("todo") == REPEATED).select("doc", "start", "count", "name")
    spans = with_paths(docs, repeated.unionAll(equal), "left")
    return spans.mapInArrow(partial(_kept, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
