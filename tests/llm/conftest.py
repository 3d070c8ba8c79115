"""Texts made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def make_docs(spark):
    """A documents table from texts, numbered from 0, with columns whose names operators use too."""

    def make(texts):
        rows = [(n, t, "en", "made-up", len(t or "")) for n, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, SCHEMA)
        return docs.selectExpr("*", "1 AS shard", "2 AS slot", "'x' AS spans", "3 AS fingerprint", "4 AS name")

    return make


@pytest.fixture()
def repeating_texts():
    """Made-up texts that share passages, with edits, a very long one, null, empty and repeated ones."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    passages = [" ".join(draw.choices(words, k=90)) for _ in range(4)]
    texts = [None, "", " ", "a", "na " * 300, "na " * 310]
    for _ in range(30):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 80))) for _ in range(3)]
        texts.append(" ".join([parts[0], draw.choice(passages), parts[1], draw.choice(passages)[draw.randint(0, 90) :], parts[2]]))
    # windows of 100 bytes named by grams of 40 recur in one path up to 61 bytes apart
    lines = ["".join(draw.choices("ghijkl", k=size - 1)) + "\n" for size in (60, 61, 62)]
    return [*texts, *texts[5:9], " ".join(draw.choices(words, k=30_000)), *(line * 5 for line in lines)]
