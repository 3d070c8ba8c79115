"""The corpus operators applied to whole tables.

Each job takes a Spark session and ``root``, the folder of the input tables, and returns a
DataFrame with one compact row for each document or query; the operators themselves return texts,
spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    bpe, collocations, decontaminate, language, nearest, periodic, quality, quality_rules,
    secret_scan, sharding, simhash, substrings, suffixes,
)
from starforge.session import materialize
from starforge.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(of: int) -> Column:
    """Which of ``of`` folds a document belongs to, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts by kind, a digest of the pattern spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *map(count, secret_scan.BASE_KINDS),
        F.sha2(secret_scan.spans_text(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt from two thirds of the labelled ones."""
    stats = materialize(quality.document_statistics(read_table(spark, root, "documents")), "statistics")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(stats.where(_fold(3) != 1).join(labels, "doc_id"))
    return quality.score_quality(stats, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = language.fit_pieces(docs.where(_fold(4) != 2), tokenizer_path("piece_bpe_32k.model"))
    found = language.identify_language(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of each document among 16, and where it would be with one more shard."""
    tree = sharding.uniform_tree(2, 2, 4)
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    grown = sharding.choose_shard(F.col("doc_id"), sharding.with_shard(tree, 16))
    return sharding.assign_shards(sized, tree).withColumn("grown_shard", grown)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document and digests of its token ids and decoded text."""
    made = bpe.encode_texts(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return made.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document that its links lead to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document's bytes when repeated strings of 100 bytes go."""
    found = suffixes.remove_repeated_bytes(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document's words when repeated windows of 50 words go."""
    found = substrings.remove_repeated_words(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document leaks, with how much of it."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def best_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.find_collocations(read_table(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document and whether quality rules keep it, with cutoffs learnt from the labels of each language."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_rules.judge_quality(read_table(spark, root, "documents"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """How many repeating stretches each text has, its longest one, and digests of all and of the text without them.

    Of equally long stretches the first counts, then the one with the smallest period.
    """
    found = periodic.periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    text = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    longest = found.withColumn("longest", F.array_max(order)).withColumn("text", text)
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.col("text").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
