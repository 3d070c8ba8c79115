"""SimHash near-duplicates: fingerprints that differ in at most four bits are linked.

Cutting 64 bits into five segments would leave one segment equal in every such pair, but short
segments match by chance.  Here there are three.  With four differences over three segments,
either two segments differ by one bit at most each, or one is equal and the others differ by two
each.  So the keys of a fingerprint are:

* each segment with one bit left out (a deletion variant), together with each half of the next
  segment, one of which is equal if that segment differs by one bit;
* each whole segment together with each third of the next one.

An equality join on about 30 bits then finds every pair, and each is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.texts import map_texts, without_ids
from starforge.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
#: Groups up to this size are compared pair by pair, larger ones by elimination.
SMALL_GROUP = 12


def _mask(bits: object) -> int:
    return sum(1 << b for b in bits)


def variant_masks() -> np.ndarray:
    """The bits that each key of a fingerprint keeps."""
    masks = []
    for n, own in enumerate(SEGMENTS):
        following = SEGMENTS[(n + 1) % 3]
        half, third = len(following) // 2, len(following) // 3
        halves = following[:half], following[half:]
        thirds = following[:third], following[third : 2 * third], following[2 * third :]
        masks += [_mask(own) - (1 << gone) | _mask(part) for gone in own for part in halves]
        masks += [_mask(own) | _mask(part) for part in thirds]
    return np.array(masks, dtype=np.uint64)


MASKS = variant_masks()
#: Keeps keys of different masks apart.
MARKS = np.array([xxhash.xxh64_intdigest(str(n)) for n in range(len(MASKS))], dtype=np.uint64) & ~MASKS


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if it is set in over half the shingle hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = b"".join([digest(plain[a:b], 42) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    ones = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def _fingerprint(shingle_words: int, text: str) -> tuple[int]:
    made = fingerprint(text, shingle_words)
    return (made - (1 << 64) if made >> 63 else made,)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) for every row; texts without words get 0."""
    return map_texts(docs, partial(_fingerprint, shingle_words), "fingerprint long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2_000):
            prints = batch.column(0).slice(at, 2_000).to_numpy().astype(np.int64).view(np.uint64)
            keys = (prints[:, None] & MASKS) | MARKS
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(prints, len(MASKS)).view(np.int64))], ["key", "print"]
            )


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``max_bits`` in one group, but not every pair of it.

    Whatever a fingerprint reaches is taken out of the rest at once, so a dense group costs little
    more than one comparison for each member.
    """
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached[-1]) <= max_bits
            found = rest[near]
            links.append((np.full(len(found), reached.pop()), found))
            reached.extend(found)
            rest = rest[~near]
    return links


def _links(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; runs may go on over several batches."""

    def pairs(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(keys)]]))
        found = [(np.empty(0, np.uint64),) * 2]
        for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
            found += spanning_links(prints[start : start + size], max_bits)
        kept = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
        keys, prints = keys[kept], prints[kept]
        for apart in range(1, SMALL_GROUP):
            near = (keys[apart:] == keys[:-apart]) & (np.bitwise_count(prints[apart:] ^ prints[:-apart]) <= max_bits)
            found.append((prints[apart:][near], prints[:-apart][near]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        both = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])

    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys) >= 200_000 and keys[0] != keys[-1]:
            whole = int(np.searchsorted(keys, keys[-1]))
            yield pairs(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield pairs(keys, prints)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ by at most ``max_bits`` (up to 4) are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Equal fingerprints count once
    in the search, so exact copies add nothing to it.  An empty table gives an empty table.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    keys = first.select("fingerprint").mapInArrow(_keys, "key long, print long")
    by_key = keys.repartition(F.col("key")).sortWithinPartitions("key")
    near = by_key.mapInArrow(partial(_links, max_bits), "a long, b long").distinct()
    names = lambda end: first.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_doc"))
    links = near.join(names("a"), "a").join(names("b"), "b").select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))
    components = connected_components(links)
    known = first.join(components, first["first"] == components["node"], "left")
    known = known.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each near-duplicate component; its columns stay."""
    found = near_duplicates(docs, shingle_words, max_bits)
    return without_ids(docs, found.where("doc_id <> component_id"))
