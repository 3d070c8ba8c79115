"""Counts of texts against plain definitions, the exact bound, and what the rules lose, on made-up rows."""

import math
import random
import re

from pyspark.sql import functions as F

from starforge.llm import quality_rules as rules


def by_definition(text):
    """The first five counts, each as it is defined."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    dup = sum(line in lines[:n] for n, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_counts_equal_their_definitions():
    draw = random.Random(15)
    parts = ["a", "b", "é", "#", "|x", " ", " ", "\n", "\t", "\r", "\x85", "\x1c", "a b a b a ", "the same line\n"]
    for text in ["", " ", *("".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(2_000))]:
        assert rules.count_text(text)[:5] == by_definition(text)


def test_chance_is_the_binomial_sum():
    for found, of, share in ((0, 5, 0.5), (3, 10, 0.2), (40, 40, 0.1), (2, 300, 0.02)):
        exact = sum(math.comb(of, k) * share**k * (1 - share) ** (of - k) for k in range(found + 1))
        assert math.isclose(rules.chance_of_at_most(found, of, share), exact, rel_tol=1e-9)


def made_up_rows(draw, count):
    """Good and bad texts of a large group (en), one with more symbols (de) and one with few labels (fr)."""
    rows = []
    for n in range(count):
        lang = draw.choice(["en", "en", "de", None]) if n % 100 else "fr"
        good = draw.random() < 0.8
        words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 60))]
        marked = {"de": 0.3, None: 0.0}.get(lang, 0.02) if good else 0.9
        rows.append((n, " ".join(w + "#" * (draw.random() < marked) for w in words), lang, int(good)))
    return rows


def test_rules_lose_few_good_documents_of_each_group(spark):
    rows = made_up_rows(random.Random(16), 6_000)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int").withColumn("kept", F.lit("x"))
    labels = table.where("doc_id % 2 = 0").select("doc_id", "label", F.lit(1).alias("n_words"))
    found = {r["doc_id"]: r for r in rules.judge_quality(table, labels).collect()}
    lost, caught, sizes = {}, {}, {}
    for n, _, lang, good in rows:
        if n % 2:  # rows that were not learnt from
            sizes[lang, good] = sizes.get((lang, good), 0) + 1
            into = lost if good else caught
            into[lang] = into.get(lang, 0) + (not found[n]["kept"])
    for lang in ("en", "de", None):
        assert lost[lang] / sizes[lang, 1] < 0.03
        assert caught[lang] / sizes[lang, 0] > 0.95
    assert all(r["kept"] for r in found.values() if r["group"] == "fr")  # too few labels to promise anything


def test_odd_rows(spark, make_docs):
    docs = make_docs([None, "", "one two", "a b c d e f g h i j", "a b c d e " * 4]).unionAll(make_docs([None]))
    labels = spark.createDataFrame([], "doc_id long, label int")
    rows = rules.judge_quality(docs, labels).collect()
    assert sorted((r["doc_id"], r["base_failed"], r["kept"], r["failed"] == []) for r in rows) == [
        (0, True, False, True), (0, True, False, True), (1, True, False, True), (2, True, False, True), (3, False, True, True), (4, True, False, True)
    ]
    assert rules.judge_quality(docs.where("false"), labels).collect() == []
