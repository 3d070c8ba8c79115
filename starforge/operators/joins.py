"""Lookup joins of the warehouse: enrichment, key resolution and referential checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_key: Column,
    right_key: Column,
    columns: Sequence[Column | str],
) -> DataFrame:
    """Left outer join adding ``columns`` of ``lookup``; misses give NULLs.

    Repeated lookup keys multiply rows, as an SQL left join does.  The key
    expressions are computed once into hidden columns so both sides hash on
    plain columns.  Spark broadcasts the lookup if its size allows.
    """
    right_cols = [c if isinstance(c, Column) else F.col(c) for c in columns]
    right = lookup.select(right_key.alias("_rk"), *right_cols)
    left = df.withColumn("_lk", left_key)
    return left.join(right, left["_lk"] == right["_rk"], "left").drop("_lk", "_rk")


def _staged_misses(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct values of ``df._lk`` that are not among ``keys._ok``; NULL never is.

    Only keys are shuffled.  The misses are staged, so Spark knows how few they are before it joins them
    to whole rows.
    """
    found = df.select("_lk").distinct()
    return materialize(found.join(keys, found["_lk"] == keys["_ok"], "left_anti").withColumnRenamed("_lk", "_miss"), "misses")


def find_orphans(fact: DataFrame, dim: DataFrame, fact_key: Column | str, dim_key: Column | str) -> DataFrame:
    """Facts with no dimension row, NULL keys included (a NULL key never matches).

    ``fact`` is read twice, first for its keys alone; it should be a plain scan, not the result of large joins.
    """
    left = fact.withColumn("_lk", F.col(fact_key) if isinstance(fact_key, str) else fact_key)
    keys = dim.select((F.col(dim_key) if isinstance(dim_key, str) else dim_key).alias("_ok")).distinct()
    misses = _staged_misses(left, keys)
    return left.join(misses, left["_lk"].eqNullSafe(misses["_miss"]), "left_semi").drop("_lk")


def keys_not_in(df: DataFrame, key: Column, other: DataFrame, other_key: Column) -> DataFrame:
    """Rows of ``df`` whose key is ``NOT IN`` the keys of ``other``, with SQL semantics.

    If ``other`` is empty every row is returned, NULL keys included.  If
    ``other`` holds a NULL key no row is returned.  Otherwise rows whose key
    is not NULL and matches nothing are returned.  One small aggregate
    (row count and NULL count of ``other``) picks the case; the match itself
    compares distinct keys, so whole rows are only joined to the keys that
    match nothing.
    """
    summary = other.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(other_key.isNull()).alias("nulls")
    ).collect()[0]
    if summary["n"] == 0:
        return df
    if summary["nulls"] > 0:
        return df.where(F.lit(False))
    left = df.withColumn("_lk", key)
    misses = _staged_misses(left, other.select(other_key.alias("_ok")).distinct())
    return left.join(misses, left["_lk"] == misses["_miss"], "left_semi").drop("_lk")
