"""Long word sequences that documents repeat, through a compacted de Bruijn graph.

The edges of the graph are token k-mers: windows of 50 words.  Documents that share a passage walk
the same edges.  A run of edges on which no document turns off is compacted to one path, found by
a Spark grouping on the paths' names; around each branching, edges are joined one by one.  Digests
of the words at the source coordinates decide in both cases, so a repeated path is a repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.repeats import COMPARE, REPEATED, covered, repeated_paths, with_paths
from starforge.session import materialize

WINDOW_WORDS = 50
GRAM_WORDS = 20


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``."""
    return np.array([xxhash.xxh64_intdigest(w) for w in text.encode("utf-8", "replace").split()], np.uint64)


def _same(units: np.ndarray) -> np.ndarray:
    return units


def _edges(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit digest of the words of each window in a document's spans."""
    for batch in batches:
        for row in batch.to_pylist():
            words = row["text"].encode("utf-8", "replace").split()
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            plain = b" ".join(words)
            at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["count"]) for s in row["spans"]]))
            at = at[at + length <= len(words)]
            bounds = zip(starts[at].tolist(), ends[at + length - 1].tolist(), strict=True)
            digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(plain[a:b]) for a, b in bounds]), np.int64).reshape(-1, 2)
            columns = [digests[:, 0].copy(), digests[:, 1].copy(), np.full(len(at), row["doc"]), at.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["a", "b", "doc", "start"])


def _kept(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*batch.columns, strict=True):
            words = text.as_py().encode("utf-8", "replace").split()
            gone = covered(len(words), length, spans.values)
            left = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words)
            rows.append((doc.as_py(), len(words), int(gone.sum()), left.decode()))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_words(docs: DataFrame, window_words: int = WINDOW_WORDS, gram_words: int = GRAM_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` text for every row of ``docs``.

    A word goes if a window of ``window_words`` words over it also starts in a document with a
    smaller ``doc_id``; windows are judged on the input.  Kept words are joined by one space.  A
    null or short text keeps all it has.  Rows that share a ``doc_id`` count as one document.
    """
    paths = materialize(repeated_paths(docs, word_hashes, _same, window_words, gram_words, False), "paths")
    branching = with_paths(docs, paths.where(F.col("todo") == COMPARE), "inner")
    edges = branching.mapInArrow(partial(_edges, window_words), "a long, b long, doc long, start int")
    edges = materialize(edges, "edges")
    first = edges.groupBy("a", "b").agg(F.min("doc").alias("first"))
    turned = edges.join(first, ["a", "b"]).where("doc > first").select("doc", "start", F.lit(1).alias("count"), F.lit(0).cast("long").alias("name"))
    repeated = paths.where(F.col("todo") == REPEATED).select("doc", "start", "count", "name")
    spans = with_paths(docs, repeated.unionAll(turned), "left")
    return spans.mapInArrow(partial(_kept, window_words), "doc_id long, n_words long, n_removed long, kept string")
