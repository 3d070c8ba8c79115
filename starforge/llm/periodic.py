"""Stretches of text that repeat themselves, found as maximal pairs of equal word sequences.

Two equal sequences are a maximal pair if neither the words before them nor those after them agree.
If they start no further apart than they are long, they overlap or touch, and together they are a
stretch that repeats with their distance as its period and that no neighbouring word extends.  The
pairs come from a bottom-up walk over the tree of common prefixes of a document's sorted suffixes:
each node holds its places in order, in all and by the word before, and joins its branches by
looking from every place of the smaller one at the near places of the larger one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from starforge.llm.texts import map_texts

#: Words whose suffixes are sorted together, about.
SORT_WORDS = 300_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"

Run = tuple[int, int, int]


class Places:
    """Places of one sequence in order, in all and by the word before."""

    def __init__(self, place: int, before: int) -> None:
        self.all, self.by = [place], {before: [place]}

    def near(self, place: int, before: int, reach: int) -> Iterator[int]:
        """Places at most ``reach`` from ``place`` that another word leads; those with the same word are leapt over."""
        every, same = self.all, self.by.get(before, [])
        at, end, own = bisect_left(every, place - reach), bisect_right(every, place + reach), bisect_left(same, place - reach)
        while at < end:
            if own == len(same) or every[at] != same[own]:
                yield every[at]
                at += 1
            else:  # both lists agree for some places on; find how many
                low, high = 1, min(end - at, len(same) - own)
                while low < high:
                    middle = (low + high + 1) // 2
                    if every[at + middle - 1] == same[own + middle - 1]:
                        low = middle
                    else:
                        high = middle - 1
                at, own = at + low, own + low

    def take(self, other: Places) -> None:
        """Add the places of ``other``."""
        for before, places in other.by.items():
            mine = self.by.setdefault(before, [])
            for place in places:
                insort(mine, place)
                insort(self.all, place)


def near_pairs(places: list[int], shared: list[int], before: list[int]) -> Iterator[Run]:
    """Maximal pairs no further apart than they are long: both places and the length.

    ``places`` are sorted suffixes, ``shared`` how many words each has in common with the one
    before it, and ``before`` the word before each place.
    """

    def join(one: Places, other: Places, size: int) -> Places:
        small, large = sorted((one, other), key=lambda p: len(p.all))
        for word, own in small.by.items():
            for place in own:
                for found in large.near(place, word, size):
                    pairs.append((min(place, found), max(place, found), size))
        large.take(small)
        return large

    pairs: list[Run] = []
    nodes: list[tuple[int, Places]] = []
    latest = Places(places[0], before[0])
    for place, size, word in zip(places[1:], shared[1:], before[1:], strict=True):
        while nodes and nodes[-1][0] >= size:
            held, branch = nodes.pop()
            latest = join(branch, latest, held)
        nodes.append((size, latest))
        latest = Places(place, word)
    while nodes:
        held, branch = nodes.pop()
        latest = join(branch, latest, held)
    return pairs


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes in order, and how many words each shares with the one before it.

    ``words`` are numbers; each text in it must end with a number of its own.
    """
    ranks, size = [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() + 1 < len(words):
        ahead = np.zeros_like(words)
        ahead[:-size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * (len(words) + 1) + ahead, return_inverse=True)[1])
        size *= 2
    order = np.argsort(ranks[-1])
    one, other, shared = order[:-1], order[1:], np.zeros(len(words), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][one + shared[1:]] == ranks[level][other + shared[1:]]
        shared[1:] += same << level
    return order, shared


def _may_repeat(words: np.ndarray, size: int) -> np.ndarray:
    """Places where a sequence of ``size`` words starts that may occur again, by its hash."""
    codes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for at in range(size):
        codes = codes * FACTOR + words[at : at + len(codes)].astype(np.uint64)
    ordered = np.sort(codes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    return np.flatnonzero(twice[np.minimum(np.searchsorted(twice, codes), len(twice) - 1)] == codes)


def _runs_together(texts: list[np.ndarray], shortest: int) -> list[list[Run]]:
    """Runs of each text; the texts end with numbers of their own and share none."""
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    half = (shortest + 1) // 2  # a run of two periods or more repeats at least so many words
    ends = np.cumsum([len(t) for t in texts])
    busy = np.unique(np.searchsorted(ends, _may_repeat(np.concatenate(texts), half), side="right"))
    if len(busy):
        words = np.concatenate([texts[n] for n in busy])
        starts = np.cumsum([0] + [len(texts[n]) for n in busy])
        order, shared = sorted_suffixes(words)
        before = np.where(order > 0, words[order - 1], -1)
        alike = shared >= half
        # a suffix belongs to a tree if it shares enough with the one before it or the one after it
        edges = np.flatnonzero(alike & ~np.append(False, alike[:-1])) - 1, np.flatnonzero(alike & ~np.append(alike[1:], False)) + 1
        for first, end in zip(*(e.tolist() for e in edges), strict=True):
            part = slice(first, end)
            which = int(np.searchsorted(starts, order[first], side="right")) - 1
            for one, other, size in near_pairs(order[part].tolist(), shared[part].tolist(), before[part].tolist()):
                if other - one + size >= shortest:
                    place = one - int(starts[which]), other - one + size
                    mine = found[busy[which]]
                    mine[place] = min(other - one, mine.get(place, other - one))
    return [sorted((start, length, period) for (start, length), period in runs.items()) for runs in found]


def find_runs(texts: list[list[bytes]], shortest: int) -> Iterator[list[Run]]:
    """The runs of each text, given as its words: start, length and period, in order."""
    waiting: list[np.ndarray] = []
    number = count()
    for words in texts:
        index: dict[bytes, int] = defaultdict(number.__next__)
        waiting.append(np.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)), next(number)))
        if sum(map(len, waiting)) > SORT_WORDS:
            yield from _runs_together(waiting, shortest)
            waiting, number = [], count()
    if waiting:
        yield from _runs_together(waiting, shortest)


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, with only the first period of every run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[n] for n in np.flatnonzero(keep)]
    return b" ".join(words)


def _runs_of_texts(shortest: int, texts: list[str]) -> Iterator[tuple[int, list[Run], str]]:
    cut = [text.encode().split() for text in texts]
    for words, runs in zip(cut, find_runs(cut, shortest), strict=True):
        yield len(words), runs, collapse(words, runs).decode()


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are cut at ASCII white space.  A run is a stretch of ``shortest`` words or more that holds
    its smallest period twice or more and that no neighbouring word extends; ``runs`` lists start,
    length and period by start, then period.  ``collapsed`` is the text without the words that any
    run holds after its first period.  A null text counts as empty: no words, no runs, empty text.
    Repeated rows each give a row, and an empty table gives none.
    """
    return map_texts(docs, partial(_runs_of_texts, shortest), f"n_words long, {RUNS}, collapsed string", together=True)
