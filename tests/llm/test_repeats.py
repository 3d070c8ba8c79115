"""Repeated bytes and words against a scan of every window."""

import random

import numpy as np
from pyspark.sql import functions as F

from starforge.llm.substrings import remove_repeated_words
from starforge.llm.suffixes import remove_repeated_bytes, suffix_runs


def _scan(units, length, seen, doc, within):
    gone = np.zeros(len(units), bool)
    for at in range(len(units) - length + 1):
        first = seen.setdefault(units[at : at + length], (doc, at))
        if first[0] < doc or (within and first != (doc, at)):
            gone[at : at + length] = True
    return gone


def _check_bytes(rows, texts):
    found, seen = {r["doc_id"]: r for r in rows}, {}
    for doc, text in enumerate(texts):
        content = (text or "").encode()
        gone = _scan(content, 100, seen, doc, True)
        assert bytes(found[doc]["kept"]) == bytes(b for b, g in zip(content, gone, strict=True) if not g)
        assert found[doc]["n_removed"] == gone.sum()
        assert found[doc]["n_spans"] == (np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()


def test_repeated_bytes_equal_a_full_scan(make_docs, repeating_texts):
    _check_bytes(remove_repeated_bytes(make_docs(repeating_texts)).collect(), repeating_texts)


def test_a_passage_in_many_texts_is_dealt_to_several_merges(make_docs):
    draw = random.Random(9)
    passage, *around = ("".join(draw.choices("abcdefgh", k=120)) for _ in range(401))
    texts = [before + passage + after for before, after in zip(around[::2], around[1::2], strict=True)]
    docs = make_docs(texts)
    # all windows around the passage's start, under one name
    paths = docs.selectExpr("doc_id AS doc", "70 AS start", "61 AS count", "5L AS name")
    sizes = suffix_runs(docs, paths, 100, 1_000).where("merge >= 0").groupBy("merge").agg(F.sum(F.length("spots") / 4).alias("n")).collect()
    assert len(sizes) > 5 and max(r["n"] for r in sizes) < 3_000
    _check_bytes(remove_repeated_bytes(docs, most=1_000).collect(), texts)


def test_a_row_given_twice_does_not_repeat_itself(make_docs, repeating_texts):
    docs = make_docs(repeating_texts[:20])
    once = sorted(map(tuple, remove_repeated_bytes(docs).collect()))
    twice = sorted(map(tuple, remove_repeated_bytes(docs.union(docs)).collect()))
    assert twice == sorted(once + once)


def test_repeated_words_equal_a_full_scan(make_docs, repeating_texts):
    found = {r["doc_id"]: r for r in remove_repeated_words(make_docs(repeating_texts)).collect()}
    seen = {}
    for doc, text in enumerate(repeating_texts):
        words = tuple((text or "").split())
        gone = _scan(words, 50, seen, doc, False)
        assert found[doc]["kept"] == " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert found[doc]["n_words"] == len(words)


def test_empty_table(make_docs):
    assert remove_repeated_bytes(make_docs([])).count() == 0
    assert remove_repeated_words(make_docs([])).count() == 0
