"""Runs against a plain search over all periods, on made-up texts."""

import random
import time

from starforge.llm import periodic


def by_periods(words, shortest=12):
    """Runs found by trying every period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start:
                length = end - start + period
                if length >= max(shortest, 2 * period):
                    found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(draw):
    """A text with stretches that repeat."""
    letters = "ab" if draw.random() < 0.4 else "abcdefghij"
    words = draw.choices(letters, k=draw.randint(0, 30))
    for _ in range(draw.randint(0, 3)):
        unit = draw.choices(letters, k=draw.randint(1, 9))
        words += (unit * 9)[: draw.randint(1, 9 * len(unit))] + draw.choices(letters, k=draw.randint(0, 9))
    return words


def test_runs_equal_a_search_over_all_periods(monkeypatch):
    monkeypatch.setattr(periodic, "SORT_WORDS", 2_000)
    draw = random.Random(13)
    texts = [[w.encode() for w in made_up(draw)] for _ in range(3_000)]
    for words, runs in zip(texts, periodic.find_runs(texts, 12), strict=True):
        assert runs == by_periods(words), words


def test_long_texts_stay_quick():
    draw = random.Random(14)
    phrase = [b"one", b"two", b"three", b"four", b"five", b"six"]
    often = [w for n in range(6_000) for w in (b"%d" % draw.randrange(10**9), *phrase)]
    start = time.process_time()
    one, nested, none = periodic.find_runs([[b"na"] * 60_000, ([b"a"] * 50 + [b"b"]) * 800, often], 12)
    assert one == [(0, 60_000, 1)]
    assert nested[:2] == [(0, 50, 1), (0, 40_800, 51)] and len(nested) == 801
    assert none == []
    assert time.process_time() - start < 60


def test_rows(make_docs):
    texts = [None, "", " \n", "so " * 12, "x a\x0bb\ta b a b a b a b a b a b y", "a b", "é\x85z " * 13]
    rows = {r["doc_id"]: r for r in periodic.periodic_runs(make_docs(texts)).collect()}
    assert [(rows[n]["n_words"], [tuple(r) for r in rows[n]["runs"]], rows[n]["collapsed"]) for n in range(7)] == [
        (0, [], ""), (0, [], ""), (0, [], ""), (12, [(0, 12, 1)], "so"), (16, [(1, 14, 2)], "x a b y"), (2, [], "a b"), (13, [(0, 13, 1)], "é\x85z")
    ]
    assert periodic.periodic_runs(make_docs([])).collect() == []
