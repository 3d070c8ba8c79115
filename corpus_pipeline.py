"""From raw documents to token ids, in five stages.

Language identification drops texts without a language, near-duplicates keep one document of each
group, decontamination drops documents that leak benchmark items, the secret scan blanks secrets
out, and what is left is encoded.  ``STAGES`` lists the stages in order; each takes the session,
the documents that its predecessor kept and the folder of the other input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import bpe, decontaminate, language, secret_scan, simhash
from starforge.llm.jobs import tokenizer_path
from starforge.llm.texts import without_ids
from starforge.session import materialize
from starforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters go.

    If no document names its language, none can be learned, and only texts without letters go.
    """
    model = language.fit_pieces(docs, tokenizer_path("piece_bpe_32k.model"))
    found = language.identify_language(docs, model)
    unknown = found["lang_pred"] == language.UNKNOWN
    if model.langs == [language.UNKNOWN]:
        unknown = found["score"] == 0  # what a text without letters gets
    return without_ids(docs, found.where(unknown))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, root, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.encode_texts(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``, each kept as Parquet for the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
