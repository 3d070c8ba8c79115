"""Phrase mining against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from starforge.llm import collocations


def by_counting(rows, top, least, share):
    """The same list from counts of every phrase."""
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        longer = Counter()
        for phrase, n in f.items():
            if n >= least:
                for size in range(2, len(phrase)):
                    for at in range(len(phrase) - size + 1):
                        longer[phrase[at : at + size]] = max(longer[phrase[at : at + size]], n)
        kept = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < share * a:
                score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(12)
    words = ["a", "A", "b", "c", "é", "É", "dd", "ee", ".", ",x", "f", "g!", "\n", "\t", "\x85", "h\x00"]
    phrases = ["new york city", "a b c dd", "é é", "of the", "ee f g", "one two three four five"]
    texts = [" ".join(draw.choice(phrases) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    return [(t, draw.choice(["en", "en", "de", None])) for t in texts] + [(None, "en"), ("", "fr"), ("na " * 2_000, "de"), (texts[0], "en")]


@pytest.mark.parametrize("top", [1, 5, 40, 2_000])
def test_phrases_equal_a_count_of_all(spark, rows, top, monkeypatch):
    monkeypatch.setattr(collocations, "FURTHER", 2)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS size", "'x' AS phrase", "2 AS n")
    found = collocations.find_collocations(docs, top, 3, 80).collect()
    assert sorted(map(tuple, found)) == by_counting(rows, top, 3, 80)


def test_no_texts_give_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("9000000000000000001L AS a", "9000000000000000002L AS l", "9000000000000000003L AS r")
    assert row.select(collocations.score(row.a, row.l, row.r)).first()[0] == 2_000_000 * 9000000000000000001 // 18000000000000000005
