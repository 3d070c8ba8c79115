"""Language identification by unigram pieces, summed over every way to cut a word.

A fixed public piece vocabulary is shared by all languages; each language has its own
probabilities over it.  The probability of a word is the sum over all its segmentations, computed
by a forward pass, so no single segmentation decides.  Piece probabilities come from expected piece
counts over a bounded sample of labelled documents, counted by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import map_texts, remembers

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
SMOOTHING = 0.5
#: Longer runs of letters are scored in parts of this length, each as a word of its own.
PART = 60
#: Labelled documents of each language that the model is fitted on, about.
TRAIN_DOCS = 500
KEEP_WORDS = 300_000
#: Characters of texts that are looked at together, and words that are scored together.
TOGETHER = 1_000_000
WORDS = 2_000
FACTOR = 0x9E3779B97F4A7C15
#: Chances are multiplied by this for each letter, which keeps long words within the range of floats.
SCALE = 1_000.0


def read_pieces(model_file: str) -> list[str]:
    """The letter pieces of a piece vocabulary in lower case, word starts marked with ``▁``."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i)}
    return sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix("▁")))


def parts_of(text: str) -> list[str]:
    """The letter runs of ``text`` in lower case, each led by the word-start mark."""
    words = LETTERS.findall(text.lower())
    if len(text) > PART and any(len(w) > PART for w in words):
        words = [w[i : i + PART] for w in words for i in range(0, len(w), PART)]
    return words


def piece_key(piece: str) -> int:
    """A 64-bit hash that grows letter by letter."""
    key = 0
    for letter in piece:
        key = (key * FACTOR + ord(letter)) % (1 << 64)
    return key


class PieceModel:
    """Piece probabilities of each language, and word scores remembered while a worker lives."""

    def __init__(self, langs: list[str], priors: list[float], chances: dict[str, list[float]], other: list[float]) -> None:
        self.langs, self.priors = langs, np.log(priors)
        self.longest = max(map(len, chances), default=1)
        keyed = sorted((piece_key(p), [c * SCALE ** len(p) for c in row]) for p, row in chances.items())
        self.keys = np.array([key for key, _ in keyed], np.uint64)
        #: A row for each key, one for what is no piece, and one for a letter that is none by itself.
        self.chances = np.array([*(row for _, row in keyed), [0.0] * len(langs), [c * SCALE for c in other]])
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.keys >> np.uint64(44)] = True
        self.forget()

    def forget(self) -> None:
        """Drop the remembered word scores."""
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(self.langs)))

    def _pieces(self, keys: np.ndarray, default: int) -> np.ndarray:
        """The row of ``chances`` for each key."""
        found = np.full(keys.size, default)
        maybe = np.flatnonzero(self.possible[keys.ravel() >> np.uint64(44)])
        wanted = keys.ravel()[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[at] == wanted
        found[maybe[known]] = at[known]
        return found.reshape(keys.shape)

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language: a forward pass over all its segmentations."""
        marked = np.array(["▁" + w for w in words])
        letters = marked.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        width = letters.shape[1]
        keys, pieces = np.zeros_like(letters), []
        for size in range(1, min(self.longest, width) + 1):
            keys = keys[:, : width - size + 1] * np.uint64(FACTOR) + letters[:, size - 1 :]
            pieces.append(self._pieces(keys, len(self.keys) + (size == 1)))
        sums = np.zeros((width + 1, len(words), len(self.langs)))
        sums[0] = 1
        for end in range(1, width + 1):
            for size in range(1, min(len(pieces), end) + 1):
                sums[end] += sums[end - size] * self.chances[pieces[size - 1][:, end - size]]
        sizes = np.char.str_len(marked)
        whole = np.maximum(sums[sizes, np.arange(len(words))], np.finfo(float).tiny)
        return np.log(whole) - sizes[:, None] * np.log(SCALE)

    def _learn(self, words: set[str]) -> None:
        """Remember the scores of ``words``."""
        if len(self.rows) + len(words) > KEEP_WORDS:
            self.forget()
        fresh = sorted(words - self.rows.keys(), key=len)
        made = [self.score_words(fresh[at : at + WORDS]) for at in range(0, len(fresh), WORDS)]
        self.rows.update(zip(fresh, range(len(self.rows), len(self.rows) + len(fresh)), strict=True))
        self.table = np.concatenate([self.table, *made])

    def _predict(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        self._learn(set().union(*texts))
        for words in texts:
            if words:
                at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
                scores = self.table[at].sum(axis=0) + self.priors
                best = int(scores.argmax())
                yield self.langs[best], float(1 / np.exp(scores - scores[best]).sum())
            else:
                yield UNKNOWN, 0.0

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(parts_of(text))
            size += len(text)
            if size > TOGETHER:
                yield from self._predict(waiting)
                waiting, size = [], 0
        yield from self._predict(waiting)


def _expected_counts(pieces: frozenset[str], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Expected uses of each piece over all segmentations, every piece being equally likely."""
    chance, longest = 1 / len(pieces), max(map(len, pieces))
    for frame in frames:
        found: dict[tuple[str, str], float] = {}
        for lang, word, n in zip(frame["lang"], frame["word"], frame["n"], strict=True):
            marked = "▁" + word
            size = len(marked)
            arcs = [
                (b, e, chance)
                for e in range(1, size + 1) for b in range(max(0, e - longest), e)
                if e == b + 1 or marked[b:e] in pieces
            ]
            ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
            for b, e, p in arcs:
                ahead[e] += ahead[b] * p
            for b, e, p in sorted(arcs, reverse=True):
                behind[b] += behind[e] * p
            for b, e, p in arcs:
                if marked[b:e] in pieces:
                    key = lang, marked[b:e]
                    found[key] = found.get(key, 0.0) + n * ahead[b] * p * behind[e] / ahead[size]
        yield pd.DataFrame([(lang, piece, n) for (lang, piece), n in found.items()], columns=["lang", "piece", "n"])


def _words_of(text: str) -> tuple[list[str]]:
    return (parts_of(text),)


def fit_pieces(labelled: DataFrame, model_file: str, train_docs: int = TRAIN_DOCS) -> PieceModel:
    """A :class:`PieceModel` from the columns ``doc_id``, ``text`` and ``lang``.

    Rows without a language are left out.  About ``train_docs`` documents of each language are
    used, chosen by a hash of ``doc_id``; what reaches the driver is one count for each language
    and piece of the vocabulary.
    """
    spark = labelled.sparkSession
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return PieceModel([UNKNOWN], [1.0], {}, [1e-5])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, train_docs / n))))
    draw = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < F.element_at(share, F.col("lang")))
    words = map_texts(sample, _words_of, "words array<string>").join(sample.select("doc_id", "lang"), "doc_id")
    counts = words.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    pieces = frozenset(read_pieces(model_file))
    found = counts.mapInPandas(partial(_expected_counts, pieces), "lang string, piece string, n double")
    total = found.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sizes)
    table = total.pivot(index="piece", columns="lang", values="n").reindex(columns=langs).fillna(0.0) + SMOOTHING
    sums = table.sum() + SMOOTHING * len(pieces)
    chances = {p: row.tolist() for p, row in zip(table.index, (table / sums).to_numpy(), strict=True)}
    priors = [sizes[lang] / sum(sizes.values()) for lang in langs]
    return PieceModel(langs, priors, chances, (SMOOTHING / sums / 10).tolist())


#: The model in use, by the name that its run gave it; a worker can serve several runs.
_MODELS: dict[str, PieceModel] = {}


def _forget() -> None:
    for model in _MODELS.values():
        model.forget()
    _MODELS.clear()


remembers(__name__, _forget)


def _predict(model: Broadcast, name: str, texts: list[str]) -> Iterator[tuple[str, float]]:
    if name not in _MODELS:
        _MODELS.clear()
        _MODELS[name] = model.value
    return _MODELS[name].predict(texts)


def identify_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (posterior probability) for every row of ``docs``.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # at most a row for each piece of the vocabulary
    return map_texts(docs, partial(_predict, sent, uuid4().hex), "lang_pred string, score double", together=True)
