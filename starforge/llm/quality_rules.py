"""Quality rules whose cutoffs keep a promise: few good documents of any group are lost.

Each rule rejects texts in which one share is too high.  Labelled good documents are split in two.
One half gives ever stricter sets of cutoffs for each group; on the other half each set is tested
with the exact binomial distribution, from the mildest on, until a test fails.  Testing in this
order needs no correction for the number of sets, and the number of groups is corrected for, so with
probability ``1 - doubt`` no group loses more than the ``loss`` share of its good documents.  Of the
sets that pass, the mildest of those that catch most bad documents counts.  A group with too few
labels to show anything keeps all that the base rules keep.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import ship_package
from starforge.session import materialize

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_top_word long, n_distinct long, n_capitals long"
)
#: What each rule looks at; a document fails if the value is above the cutoff of its group.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "one_word": "n_top_word / greatest(n_words, 1)",
    "few_words": "1 - n_distinct / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
#: The mildest cutoffs lie beyond the largest value of good documents, by so many times its distance from the median.
BEYOND = (3.0, 1.0, 0.5, 0.2)
#: Then the rules together would reject this share of good documents, from mild to strict.
SHARES = (0.0, 0.001, 0.002, 0.004, 0.006, 0.008, 0.01, 0.013, 0.016, 0.02, 0.03, 0.05)


def count_text(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of :data:`COUNTS`."""
    encoded = text.encode()
    words = encoded.split()
    windows = list(zip(*(words[at:] for at in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + WINDOW - max(end, at)
                end = at + WINDOW
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    own = Counter(words)
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        len(lines), max(own.values(), default=0), len(own), len(encoded) - len(encoded.translate(None, CAPITALS)),
    )


def document_counts(docs: DataFrame, group: str) -> DataFrame:
    """``doc_id``, ``group`` and the :data:`COUNTS` of each row's whole text; nulls count as empty texts."""
    ship_package(docs.sparkSession)
    count = F.udf(count_text, COUNTS, useArrow=True)
    found = docs.select("doc_id", F.coalesce(F.col(group).cast("string"), F.lit("")).alias("group"), count(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select("doc_id", "group", "found.*")


def base_failed() -> Column:
    """Texts of fewer than ten words, or with over a fifth of their words in windows found twice."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def chance_of_at_most(found: int, of: int, share: float) -> float:
    """The binomial probability of ``found`` or fewer among ``of``, each with probability ``share``."""
    logs = (math.lgamma(of + 1) - math.lgamma(k + 1) - math.lgamma(of - k + 1) + k * math.log(share) + (of - k) * math.log1p(-share) for k in range(found + 1))
    return min(1.0, math.fsum(map(math.exp, logs)))


def fit_cutoffs(labelled: DataFrame, loss: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """``group`` and ``cutoffs``, one for each of :data:`RULES`, of each group that can be filtered.

    ``labelled`` has the columns of :func:`document_counts` and ``label`` (1: good).  Rows that fail
    the base rules or have no label are left out.  What reaches the driver is one row a group.
    """
    values = [F.expr(rule).cast("double").alias(name) for name, rule in RULES.items()]
    half = (F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0).alias("tune")
    known = labelled.where(F.col("label").isin(0, 1) & ~base_failed()).select("group", half, (F.col("label") == 1).alias("good"), *values)
    shares, steps = [1 - share / len(RULES) for share in SHARES], range(len(BEYOND) + len(SHARES))
    at_shares = [F.percentile_approx(name, [*shares, 0.5], 10_000).alias(name) for name in RULES]
    largest = lambda name: F.col(name)[0]
    beyond = lambda name: F.array(*(largest(name) + times * (largest(name) - F.col(name)[len(shares)]) for times in BEYOND))
    cutoffs = [F.concat(beyond(name), F.slice(name, 1, len(shares))).alias(f"{name}_cutoffs") for name in RULES]
    tuned = known.where("tune and good").groupBy("group").agg(*at_shares).select("group", *cutoffs)
    tested = known.where("not tune").join(F.broadcast(tuned), "group")  # one row a group
    above = [reduce(or_, (F.col(name) > F.col(f"{name}_cutoffs")[step] for name in RULES)) for step in steps]
    lost = [F.count_if(F.col("good") & any_above).alias(f"lost{step}") for step, any_above in enumerate(above)]
    caught = [F.count_if(~F.col("good") & any_above).alias(f"caught{step}") for step, any_above in enumerate(above)]
    firsts = [F.first(f"{name}_cutoffs").alias(name) for name in RULES]
    results = tested.groupBy("group").agg(F.count_if(F.col("good")).alias("n"), *lost, *caught, *firsts).collect()
    chosen = []
    for row in results:
        passed = list(takewhile(lambda step: chance_of_at_most(row[f"lost{step}"], row["n"], loss) <= doubt / len(results), steps))
        if passed:
            best = max(passed, key=lambda step: row[f"caught{step}"])  # the mildest of those that catch most
            chosen.append((row["group"], [row[name][best] for name in RULES]))
    return labelled.sparkSession.createDataFrame(chosen, "group string, cutoffs array<double>")


def apply_rules(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed``, ``failed`` (the names of the rules broken) and ``kept``.

    A document of a group without cutoffs is judged by the base rules alone, and so is one that
    fails them.
    """
    found = counts.join(F.broadcast(cutoffs), "group", "left").withColumn("base_failed", base_failed())
    broken = F.array(*(F.when(F.expr(rule) > F.col("cutoffs")[n], F.lit(name)) for n, (name, rule) in enumerate(RULES.items())))
    judged = found.withColumn("failed", F.when(F.col("base_failed"), F.lit([]).cast("array<string>")).otherwise(F.array_compact(broken)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)).drop("cutoffs")


def judge_quality(docs: DataFrame, labels: DataFrame, group: str = "lang", loss: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Counts, ``base_failed``, ``failed`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and the column ``group``, of which null is a group of its own;
    ``labels`` has ``doc_id`` and ``label``.  Other columns are not read.  A null text counts as
    empty and fails the base rules.  Repeated rows each give a row; without labels only the base
    rules judge.
    """
    counts = materialize(document_counts(docs, group), "counts")
    cutoffs = fit_cutoffs(counts.join(labels.select("doc_id", "label"), "doc_id"), loss, doubt)
    return apply_rules(counts, cutoffs)
