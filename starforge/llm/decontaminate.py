"""Benchmark leaks in documents, paraphrases included, by latent semantic retrieval.

Words are hashed to terms.  A randomised singular value decomposition of the TF-IDF matrix of all
passages gives each term a short vector; a passage is the sum of its terms.  Passages that point the
way of a benchmark item are candidates.  Documents that lack too many of an item's words to leak it
are left out before.  A candidate leaks the item if the longest common
subsequence of their words covers most of the item, and the item's answer, its last words, is there.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import map_texts, release_memory, ship_package, without_ids
from starforge.session import materialize

TERMS = 1 << 15
RANK = 16
#: Words of a passage in the decomposition, and of the two kinds of passages that are searched.
PASSAGE = 48
SHORT, LONG = 24, 48
LEAST_COSINE = 0.4
LEAST_COMMON = 0.7
ANSWER_WORDS = 8
LEAST_ANSWER = 0.5
#: Benchmark items that are searched for together.
ITEMS = 2_000
#: Punctuation outside ASCII; like all ASCII punctuation it does not count, wherever it stands.
MARKS = "«»“”„‘’…–—"
ASCII_MARKS = string.punctuation.encode()


def terms_of(text: str) -> np.ndarray:
    """The terms (from 1) of the words of ``text``, in order; what is only punctuation is left out."""
    text = text.lower().replace("\xa0", " ")
    for mark in MARKS:
        text = text.replace(mark, "")
    words = text.encode("utf-8", "replace").translate(None, ASCII_MARKS).split()
    return (1 + np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % (TERMS - 1)).astype(np.uint16)


def _packed(text: str) -> tuple[bytes]:
    return (terms_of(text).tobytes(),)


def _sums(name: str, table: np.ndarray) -> pa.RecordBatch:
    parts = np.split(np.ascontiguousarray(table, np.float32), 64)
    return pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", name])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((TERMS, 1))
    for batch in batches:
        for terms in batch.column(0):
            total[np.unique(np.frombuffer(terms.as_py(), np.uint16))] += 1
    yield _sums("sums", total)


def _passages(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The terms of some documents, each filled up with 0 to whole passages."""
    made, size = [], 0
    for terms in batch.column(0):
        terms = np.frombuffer(terms.as_py(), np.uint16)
        made += [terms, np.zeros(-len(terms) % PASSAGE, np.uint16)]
        size += len(terms)
        if size > 200_000:
            yield np.concatenate(made)
            made, size = [], 0
    if size:
        yield np.concatenate(made)


def _range(weighted: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum over passages ``a`` of ``a.T @ (a @ random)``, with ``a`` of length 1."""
    total = np.zeros((TERMS, RANK))
    for batch in batches:
        for terms in _passages(batch):
            length = (weights[terms] ** 2).reshape(-1, PASSAGE).sum(axis=1) + 1e-9
            drawn = weighted[terms].reshape(-1, PASSAGE, RANK).sum(axis=1) / length[:, None]
            each = np.repeat(drawn, PASSAGE, axis=0)
            for k in range(RANK):
                total[:, k] += np.bincount(terms, each[:, k], TERMS)
    yield _sums("sums", total * weights[:, None])


def _added(frame: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.float32).astype(float) for x in frame["sums"])
    return pd.DataFrame({"part": frame["part"][:1], "sums": [total.tobytes()]})


def _total(parts: DataFrame) -> np.ndarray:
    """The sum of one table of fixed size from each partition, added up by Spark in 64 parts."""
    rows = parts.groupBy("part").applyInPandas(_added, "part int, sums binary").collect()
    return np.concatenate([np.frombuffer(r["sums"]) for r in sorted(rows, key=lambda r: r["part"])] or [np.zeros(0)]).reshape(TERMS, -1)


def fit_terms(terms: DataFrame, seed: int = 3) -> np.ndarray:
    """A latent vector for each term, from all rows of the packed column ``terms``.

    One pass counts documents for the IDF weights, another takes the random projection of the
    passages' Gram matrix, from which its leading eigenvectors follow.
    """
    schema = "part int, sums binary"
    counts = _total(terms.mapInArrow(_document_counts, schema)).reshape(-1)
    weights = np.log1p(counts.max() / np.maximum(counts, 1)).astype(np.float32)
    weights[0] = 0
    random = np.linalg.qr(np.random.default_rng(seed).normal(size=(TERMS, RANK)))[0]
    gram = _total(terms.mapInArrow(partial(_range, (weights[:, None] * random).astype(np.float32), weights), schema))
    inner = random.T @ gram
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    kept = values > 1e-9 * max(1e-30, values.max())
    directions = np.linalg.svd(gram @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)[0]
    return (weights[:, None] * directions).astype(np.float32)


def common_subsequence(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each word of ``item``."""
    places: dict[int, int] = {}
    for n, term in enumerate(item):
        places[term] = places.get(term, 0) | 1 << n
    full = (1 << len(item)) - 1
    state = full
    for term in passage:
        found = state & places.get(term, 0)
        state = ((state + found) | (state - found)) & full
    return len(item) - state.bit_count()


class Search:
    """Some benchmark items, ready to be looked for in documents."""

    def __init__(self, items: list[tuple[int, str]], vectors: np.ndarray) -> None:
        self.vectors = vectors
        known = [(i, terms_of(text)) for i, text in items]
        self.items = [(i, t.tolist()) for i, t in known if len(t)]
        sums = np.array([vectors[t].sum(axis=0) for _, t in known if len(t)]).reshape(len(self.items), -1)
        sums /= np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9
        small = np.array([len(t) < (SHORT + LONG) / 2 for _, t in self.items], bool)
        self.held = np.zeros((TERMS, len(self.items)), np.uint8)
        for n, (_, item) in enumerate(self.items):
            self.held[item, n] = 1
        self.used = self.held.any(axis=1)
        # a common subsequence lacks at most so many words, so the document has the other ones
        lacking = np.array([(1 - LEAST_COMMON) * len(item) for _, item in self.items])
        self.least = self.held.sum(axis=0, dtype=int) - lacking
        self.sizes = [(SHORT, np.flatnonzero(small), sums[small]), (LONG, np.flatnonzero(~small), sums[~small])]

    def leaks(self, terms: np.ndarray) -> Iterator[tuple[int, float, float]]:
        """``(item_id, cosine, common)`` of each item that the document leaks; its best passage counts."""
        possible = self.held[np.unique(terms[self.used[terms]])].sum(axis=0, dtype=np.uint16) >= self.least
        if not possible.any():
            return
        half = SHORT // 2
        filled = np.concatenate([terms, np.zeros(-len(terms) % half, np.uint16)])
        pieces = self.vectors[filled].reshape(-1, half, self.vectors.shape[1]).sum(axis=1)
        sums = np.concatenate([np.zeros((1, pieces.shape[1]), np.float32), np.cumsum(pieces, axis=0)])
        best: dict[int, tuple[float, float]] = {}
        for size, which, wanted in self.sizes:
            parts, step = size // half, size // half // 2
            starts = np.arange(0, max(1, len(pieces) - parts + step), step)
            passages = sums[np.minimum(starts + parts, len(pieces))] - sums[starts]
            passages /= np.linalg.norm(passages, axis=1, keepdims=True) + 1e-9
            for n, direction in zip(which[possible[which]], wanted[possible[which]], strict=True):
                item_id, item = self.items[n]
                cosines = passages @ direction
                near = np.flatnonzero(cosines >= LEAST_COSINE)
                # only the item's own words around a passage can be in a common subsequence
                places = np.flatnonzero(self.held[:, n][terms])
                begins = np.searchsorted(places, starts[near] * half - len(item))
                ends = np.searchsorted(places, starts[near] * half + size + len(item))
                enough = ends - begins >= LEAST_COMMON * len(item)
                words = terms[places].tolist()
                for at, begin, end in zip(near[enough].tolist(), begins[enough].tolist(), ends[enough].tolist(), strict=True):
                    around = words[begin:end]
                    if len(set(around)) < self.least[n]:
                        continue
                    common = common_subsequence(item, around) / len(item)
                    answer = item[-ANSWER_WORDS:]
                    if common >= LEAST_COMMON and common_subsequence(answer, around) >= LEAST_ANSWER * len(answer):
                        best[item_id] = max(best.get(item_id, (0.0, 0.0)), (common, float(cosines[at])))
        for item_id, (common, cosine) in best.items():
            yield item_id, cosine, common


def _find(search: Search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    for batch in batches:
        found = [
            (doc.as_py(), *leak)
            for doc, terms in zip(*batch.columns, strict=True) if len(terms.as_py())
            for leak in search.leaks(np.frombuffer(terms.as_py(), np.uint16))
        ]
        columns = list(zip(*found, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "cosine", "common"])
    release_memory()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine`` and ``common`` (share of the item's words) of each leak.

    ``benchmark`` has ``item_id`` and ``text``; items are taken in blocks of fixed size.  Null and
    empty texts leak nothing and are never leaked.
    """
    ship_package(docs.sparkSession)
    terms = materialize(map_texts(docs, _packed, "terms binary"), "terms")
    vectors = fit_terms(terms.select("terms"))
    items = ((r["item_id"], r["text"]) for r in benchmark.where("text is not null").select("item_id", "text").toLocalIterator())
    schema = "doc_id long, item_id long, cosine double, common double"
    found = docs.sparkSession.createDataFrame([], schema)
    while block := list(islice(items, ITEMS)):
        found = found.unionAll(terms.mapInArrow(partial(_find, Search(block, vectors)), schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item; their columns stay."""
    return without_ids(docs, find_leaks(docs, benchmark))
