"""Document quality: random Fourier features of text statistics, ridge scores, isotonic calibration.

Each text is reduced to a few statistics.  Random cosine features of the standardised statistics
approximate a Gaussian kernel; partitions sum their normal equations, whose small solution is the
ridge regression.  Scores of labelled rows that the regression has not seen are then calibrated
by isotonic regression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import map_texts

FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-2
#: Labelled rows that the regression is fitted on, about; they are summed in so many partitions.
TRAIN_ROWS = 50_000
TRAIN_PARTITIONS = 16
BINS = 1_000

STATISTICS = (
    "log_chars", "log_words", "word_length", "distinct_words", "distinct_lines", "letters", "upper",
    "digits", "stops", "marks", "symbols", "mark_words", "top_word", "wide",
)

#: Class of each byte: 0 white space, 1 lower case, 2 upper case, 3 digit, 4 full stop or comma,
#: 5 other sentence marks, 6 other symbols, 7 part of a non-ASCII character.
CLASSES = np.array([
    0 if c <= 32 else 7 if c >= 128 else 1 if chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit()
    else 4 if chr(c) in ".," else 5 if chr(c) in "!?;:'\"()-" else 6
    for c in range(256)
], dtype=np.uint8).tobytes()


def text_statistics(text: str) -> tuple[float, ...]:
    """The :data:`STATISTICS` of one text; an empty text has all zeros."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    share = np.bincount(np.frombuffer(raw.translate(CLASSES), np.uint8), minlength=8) / len(raw)
    letters = share[1] + share[2] + share[7]
    distinct, lines = Counter(words), text.split("\n")
    bare = sum(not w[-1].isalnum() and w[-1] not in ".,;:?" for w in distinct) / len(distinct)
    common = max(distinct.values()) / len(words)
    return (
        float(np.log1p(len(text))), float(np.log1p(len(words))), min(40.0, len(text) / len(words)),
        len(distinct) / len(words) ** 0.9, len(set(lines)) / len(lines), float(letters),
        float(share[2] / (letters + 1e-9)), float(share[3]), float(share[4]), float(share[5]), float(share[6]),
        bare, common, float(share[7]),
    )


def _statistics(text: str) -> tuple[list[float]]:
    return (list(text_statistics(text)),)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` for every row of ``docs``."""
    return map_texts(docs, _statistics, "stats array<double>")


@dataclass
class QualityModel:
    """A kernel ridge score and the calibration from it to a probability."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random cosine features of rows of statistics, and a constant."""
        plain = np.clip((stats - self.mean) / self.scale, -6, 6)
        made = np.sqrt(2 / FEATURES) * np.cos(plain @ self.directions + self.phases)
        return np.hstack([made, np.ones((len(made), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        """Ridge scores before calibration."""
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability that the label is 1."""
        return np.interp(self.raw(stats), self.steps, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _normal_equations(model: QualityModel, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for frame in frames:
        made = model.features(np.array(frame["stats"].tolist()))
        total += made.T @ np.column_stack([made, frame["label"].to_numpy(float)])
    yield pd.DataFrame({"sums": [total.tobytes()]})


def fit_quality(labelled: DataFrame, train_rows: int = TRAIN_ROWS, seed: int = 7) -> QualityModel:
    """A model from the columns ``doc_id``, ``stats`` and ``label`` (0 or 1; null is left out).

    About ``train_rows`` rows, chosen by a hash of ``doc_id``, fit the regression; a quarter as
    many others calibrate it.  The driver gets one matrix for each of a fixed number of partitions
    and one count for each score bin.  Without rows of both labels every score is 0.5 or the one label.
    """
    rows = labelled.select("doc_id", "stats", F.col("label").cast("double").alias("label")).where("label is not null")
    count = rows.count()
    draw = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    part = min(1.0, 1.25 * train_rows / max(1, count))
    fit, held = rows.where(draw < 0.8 * part), rows.where((draw >= 0.8 * part) & (draw < part))
    moments = fit.agg(*(f(F.col("stats")[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop))).first()
    moments = np.array([0.0 if m is None else m for m in moments]).reshape(-1, 2)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        moments[:, 0], np.maximum(moments[:, 1], 1e-6), rng.normal(size=(len(STATISTICS), FEATURES)) / WIDTH,
        rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    if not count:
        return model
    parts = fit.repartition(TRAIN_PARTITIONS, "doc_id").mapInPandas(partial(_normal_equations, model), "sums binary").collect()
    sums = sum(np.frombuffer(p["sums"]) for p in parts).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:, -1])
    bins = (
        _scored(held, model, "label double").groupBy(F.round(F.col("raw") * BINS).alias("bin"))
        .agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("bin").toPandas()
    )
    if len(bins):
        model.steps = bins["bin"].to_numpy(float) / BINS
        model.chances = isotonic(bins["label"].to_numpy(float), bins["n"].to_numpy(float))
    return model


def _scored(rows: DataFrame, model: QualityModel, more: str = "") -> DataFrame:
    names = ["doc_id", *(x.split()[0] for x in more.split(",") if x)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            stats = np.array(frame["stats"].tolist()).reshape(len(frame), len(STATISTICS))
            yield frame[names].assign(raw=np.clip(model.raw(stats), -1, 2), score=model.score(stats))

    schema = ", ".join(["doc_id long", *([more] if more else []), "raw double, score double"])
    return rows.select(*names, "stats").mapInPandas(run, schema)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (probability of label 1) for every row of :func:`document_statistics`."""
    return _scored(statistics, model).select("doc_id", "score")
