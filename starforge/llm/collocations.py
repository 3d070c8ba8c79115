"""Phrases whose words keep together, found by best-first growth from word pairs.

The score of a phrase compares its own count with the counts of the two parts that a cut leaves;
the cut with the lowest score counts.  A phrase is never more frequent than its parts, so the count
of a word pair bounds the score of every longer phrase that starts or ends with it.  Only pairs
whose bound reaches a threshold are grown, in one pass over the texts.  If a language then has too
few phrases at or above its threshold, the threshold falls and the search goes on for that language
alone, until its list is settled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.texts import release_memory, ship_package
from starforge.session import materialize

LONGEST = 4
#: Phrases scored at first for each one wanted, and how many times more in each later round.
AHEAD = 2
FURTHER = 8
#: Bytes of text that are cut into words together, and words that are counted together.
TEXT_BYTES = 200_000
CHUNK_WORDS = 700_000
OUT_ROWS = 50_000
#: Bits of each filter of word pairs; a fuller filter only lets more phrases be counted.
FILTER_BITS = 1 << 25
#: Filters of word pairs: frequent ones, those that may start or end a phrase at the threshold, those at it.
FILTERS = ("frequent", "starts", "ends", "reaches")
#: Where a text is cut into pieces; all of them become the one mark ``.``.
BREAK = b"."
TO_BREAK = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
COUNTS = "lang string, size int, phrase string, n long"


class Words:
    """The words of many texts of one language as numbers; number 0 stands for a break."""

    def __init__(self) -> None:
        self.index: dict[bytes, int] = defaultdict(count().__next__)
        self.index[BREAK]
        self.parts: list[np.ndarray] = []
        self.texts: list[bytes] = []
        self.waiting = self.size = 0

    def add(self, text: str) -> None:
        """Take in a text."""
        self.texts.append(text.encode())
        self.waiting += len(self.texts[-1])
        if self.waiting > TEXT_BYTES:
            self.number()

    def number(self) -> None:
        """Cut the waiting texts into words."""
        found = BREAK.join(self.texts).lower().translate(TO_BREAK).replace(BREAK, b" . ").split()
        self.parts.append(np.fromiter(map(self.index.__getitem__, found), np.int64, len(found)))
        self.size += len(found)
        self.texts, self.waiting = [], 0

    def take(self) -> tuple[np.ndarray, pa.Array]:
        """The numbers of all words in order, with breaks around them, and the words by number."""
        self.number()
        edge = np.zeros(LONGEST, np.int64)
        return np.concatenate([edge[:1], *(x for part in self.parts for x in (part, edge[:1])), edge]), pa.array(list(self.index), pa.binary())


def joined(*parts: pa.Array) -> pa.Array:
    """Phrases from their parts."""
    return pc.binary_join_element_wise(*parts, b" ")


def _pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct neighbours as two numbers each, how often they occur, and which starts where (-1: a break)."""
    at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    width = int(words.max(initial=0)) + 1
    keys, which, n = np.unique(words[at] * width + words[at + 1], return_inverse=True, return_counts=True)
    starts = np.full(len(words), -1)
    starts[at] = which
    return keys // width, keys % width, n, starts


def count_short(lang: str, words: np.ndarray, names: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Counts of words and word pairs, and under size 0 of all words."""
    single = np.bincount(words, minlength=len(names))[1:]
    yield 0, pa.array([b""]), np.array([single.sum()])
    yield 1, names[1:], single
    first, second, n, _ = _pairs(words)
    yield 2, joined(names.take(pa.array(first)), names.take(pa.array(second))), n


def count_long(filters: Broadcast, lang: str, words: np.ndarray, names: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Counts of phrases of three and four words that the filters of their word pairs let through."""
    first, second, _, pair = _pairs(words)
    pairs = joined(names.take(pa.array(first)), names.take(pa.array(second)))
    head = xxhash.xxh64(lang.encode() + b" ", 42)
    places = np.zeros(len(pairs) + 1, np.int64)
    for n, phrase in enumerate(pairs.to_pylist()):
        state = head.copy()
        state.update(phrase)
        places[n] = state.intdigest() & (FILTER_BITS - 1)
    frequent, starts, ends, reaches = (np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")[places].astype(bool) for bits in filters.value)
    for flags in (frequent, starts, ends, reaches):
        flags[-1] = False  # what holds a break
    a, b, c = pair[:-2], pair[1:-1], pair[2:]
    three = np.flatnonzero(frequent[a] & frequent[b] & (starts[a] | ends[b]))
    four = frequent[a] & frequent[b] & frequent[c]
    four &= reaches[a] | reaches[b] | reaches[c] | (starts[a] & (ends[b] | ends[c])) | (starts[b] & ends[c])
    keys, n = np.unique(a[three] * len(names) + words[three + 2], return_counts=True)
    yield 3, joined(pairs.take(pa.array(keys // len(names))), names.take(pa.array(keys % len(names)))), n
    four = np.flatnonzero(four)
    keys, n = np.unique(a[four] * (len(pairs) + 1) + c[four], return_counts=True)
    yield 4, joined(pairs.take(pa.array(keys // (len(pairs) + 1))), pairs.take(pa.array(keys % (len(pairs) + 1)))), n


def _count(counter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of phrases over many texts at a time; ``counter`` chooses the phrases."""

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, words in held.items():
            for size, phrases, n in counter(lang, *words.take()):
                for at in range(0, len(phrases), OUT_ROWS):
                    part = phrases[at : at + OUT_ROWS].cast(pa.string())
                    same = [pa.array([lang]).take(pa.array(np.zeros(len(part), np.int64))), pa.array(np.full(len(part), size, np.int32))]
                    yield pa.RecordBatch.from_arrays([*same, part, pa.array(n[at : at + OUT_ROWS].astype(np.int64))], ["lang", "size", "phrase", "n"])

    held: dict[str, Words] = defaultdict(Words)
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            held[lang.as_py()].add(text.as_py())
            if sum(words.size for words in held.values()) > CHUNK_WORDS:
                yield from counted()
                held.clear()
    yield from counted()
    held.clear()
    release_memory()


def count_phrases(texts: DataFrame, counter, least: int) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of the phrases that occur ``least`` times or more."""
    ship_package(texts.sparkSession)
    parts = texts.mapInArrow(partial(_count, counter), COUNTS)
    total = parts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return materialize(total.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def score(a: Column, left: Column, right: Column) -> Column:
    """Twice the count of a phrase over the counts of its parts, in whole millionths; exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", wide(a) * F.lit(2_000_000).cast("decimal(7,0)"), wide(left) + wide(right))


def _part(start: Column | int, size: Column | int) -> Column:
    """``size`` words of a phrase from word ``start`` (the first is 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Each phrase with ``a``, and ``l``, ``r`` and ``score`` of its lowest-scoring cut.

    Phrases whose parts are not all counted are left out: they lie below the threshold.
    """
    known = counts.where("size > 0").select("lang", "phrase", "n")
    cuts = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _part(1, F.col("cut"))).withColumn("right", _part(F.col("cut") + 1, F.col("size")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    lowest = F.min(F.struct(score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("low")
    found = cuts.groupBy("lang", "size", "phrase", "a").agg(lowest, F.count("*").alias("cuts")).where("cuts = size - 1")
    return found.select("lang", "size", "phrase", "a", "low.l", "low.r", "low.score")


def surviving(scored: DataFrame, counts: DataFrame, share: int) -> DataFrame:
    """``scored`` without phrases that lie in a longer one with at least ``share`` percent of their count."""
    longer = counts.where("size > 2")
    inner = [
        longer.where((F.col("size") > size) & (F.col("size") >= at + size)).select("lang", "n", _part(at + 1, size).alias("phrase"))
        for size in range(2, LONGEST) for at in range(LONGEST - size + 1)
    ]
    most = reduce(DataFrame.unionAll, inner).groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    kept = scored.join(most, ["lang", "phrase"], "left")
    wide = lambda name, times: F.col(name).cast("decimal(20,0)") * F.lit(times)
    return kept.where(F.col("longest").isNull() | (wide("longest", 100) < wide("a", share))).drop("longest")


def _thresholds(pairs: DataFrame, depth: int) -> dict[str, int]:
    """For each language the score that its first ``depth`` word pairs reach; 0 if it has fewer."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    first = pairs.select("lang", "score", F.row_number().over(order).alias("place")).where(F.col("place") <= depth)
    return {r["lang"]: r["low"] if r["n"] == depth else 0 for r in first.groupBy("lang").agg(F.min("score").alias("low"), F.count("*").alias("n")).collect()}


def _filters(pairs: DataFrame) -> list[bytes]:
    """One filter for each of :data:`FILTERS`, of a fixed size whatever the number of pairs."""
    place = F.xxhash64(F.concat_ws(" ", "lang", "phrase")).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    bound = lambda left, right: score(F.col("a"), left, right) >= F.col("threshold")
    passes = F.array(
        F.lit(0),
        F.when(bound(F.col("l"), F.col("a")), 1),
        F.when(bound(F.col("a"), F.col("r")), 2),
        F.when(F.col("score") >= F.col("threshold"), 3),
    )
    bits = pairs.select(place.alias("place"), F.explode(passes).alias("filter")).where("filter is not null")
    made = bits.groupBy("filter", F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    filters = [bytearray(FILTER_BITS // 8) for _ in FILTERS]
    for row in made.toLocalIterator():
        start = (row["block"] - 1) * len(row["bits"])
        filters[row["filter"]][start : start + len(row["bits"])] = row["bits"]
    return [bytes(f) for f in filters]


def find_collocations(docs: DataFrame, top: int = 2_000, least: int = 30, share: int = 80) -> DataFrame:
    """The ``top`` best phrases of two to four words of each language.

    ``docs`` has the columns ``text`` and ``lang``; others are not read.  A null text counts as
    empty and a null language as ``und``; repeated rows count each time.  Words are cut at spaces
    and tabs, and phrases do not cross ``.,;:!?`` or line breaks; A-Z count as a-z.  A phrase needs
    ``least`` occurrences, and goes if a longer one with ``share`` percent of its count holds it.

    Returns ``lang``, ``rank`` (from 1: by score, then count, then phrase in byte order),
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the number ``n`` of words
    of the language, and ``score`` in millionths.  No texts give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text")).where("text is not null")
    short = count_phrases(texts, count_short, least)
    pairs = materialize(score_phrases(short), "pairs")
    done, depth, open_langs = [], AHEAD * top, None
    while open_langs is None or open_langs:
        thresholds = {lang: t for lang, t in _thresholds(pairs, depth).items() if open_langs is None or lang in open_langs}
        if not thresholds:
            break
        limits = spark.createDataFrame(list(thresholds.items()), "lang string, threshold long")  # one row a language
        here = lambda df: df.join(F.broadcast(limits), "lang")
        sent = spark.sparkContext.broadcast(_filters(here(pairs)))
        long = count_phrases(here(texts).select("lang", "text"), partial(count_long, sent), least)
        counts = short.unionAll(long)
        scored = here(pairs.unionAll(score_phrases(counts).where("size > 2"))).where("score >= threshold")
        found = materialize(surviving(scored, long, share), "collocations")
        sizes = {r["lang"]: r["count"] for r in found.groupBy("lang").count().collect()}
        open_langs = {lang for lang, threshold in thresholds.items() if threshold > 0 and sizes.get(lang, 0) < top}
        done.append(found.where(~F.col("lang").isin(*open_langs)) if open_langs else found)
        depth *= FURTHER
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = reduce(DataFrame.unionAll, done) if done else pairs
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = short.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
