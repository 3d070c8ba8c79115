"""Operators: newest record per key, validity history, gapless keys, lookups and NOT IN."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.dedup import latest_per_key
from starforge.operators.history import close_validity
from starforge.operators.joins import find_orphans, keys_not_in
from starforge.operators.keys import number_rows

D = dt.date


def test_latest_per_key_date_rules(spark):
    rows = [(1, D(2024, 1, 1), "a"), (1, D(2024, 1, 2), "b"), (1, None, "c"), (2, None, "z"), (3, D(2020, 1, 1), "y"), (3, D(2020, 1, 1), "x")]
    df = spark.createDataFrame(rows, "k int, d date, v string")
    got = {r["k"]: (r["d"], r["v"]) for r in latest_per_key(df, ["k"], "d", ["v"]).collect()}
    assert got == {1: (D(2024, 1, 2), "b"), 2: (None, "z"), 3: (D(2020, 1, 1), "x")}


def test_latest_per_key_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 30), D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 5)) if rng.random() > 0.2 else None,
             rng.choice(["a", "b", None, "c"])) for _ in range(600)]
    df = spark.createDataFrame(rows, "k int, d date, v string")
    a = sorted(map(tuple, latest_per_key(df.repartition(1), ["k"], "d", ["v"]).collect()), key=str)
    b = sorted(map(tuple, latest_per_key(df.repartition(13, "v"), ["k"], "d", ["v"]).collect()), key=str)
    w = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_last(), F.col("v").asc_nulls_first())
    ref = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert a == b == sorted(map(tuple, ref.collect()), key=str)


def test_close_validity(spark):
    rows = [("K", dt.datetime(2020, 1, 1), 1), ("K", dt.datetime(2020, 3, 1), 2), ("E", dt.datetime(2021, 5, 5), 3), ("E", dt.datetime(2021, 5, 5, 8), 4)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    got = {r["id"]: r["e"] for r in close_validity(df, ["k"], "s", ["id"], "e").collect()}
    assert got == {1: D(2020, 2, 29), 2: None, 3: D(2021, 5, 4), 4: None}


def test_number_rows_equals_global_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "B", "é"]), rng.randint(0, 50), rng.random() > 0.5) for _ in range(2000)]
    df = spark.createDataFrame(rows, "t string, n int, f boolean")
    order = ["t", "n", "f"]
    numbered = number_rows(df, order, "key", num_partitions=7)
    assert numbered.rows == 2000
    got = sorted(map(tuple, numbered.df.collect()), key=lambda r: r[0])
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ref = df.withColumn("key", F.row_number().over(w).cast("long")).select("key", *df.columns)
    assert [r[0] for r in got] == list(range(1, 2001))
    assert [r[1:] for r in got] == [tuple(r)[1:] for r in ref.orderBy("key").collect()]


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "a int")
    n = number_rows(df, ["a"], "key")
    assert n.rows == 0 and n.df.count() == 0


def test_find_orphans_keeps_null_keys(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(1,)], "k int")
    got = sorted([r[0] for r in find_orphans(fact, dim, "k", "k").collect()], key=lambda v: (v is not None, v))
    assert got == [None, 2]


@pytest.mark.parametrize("found_by", ["find_orphans", "keys_not_in"])
def test_few_misses_need_no_shuffle_of_the_facts(spark, found_by):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        fact = spark.range(50_003).select(F.col("id").alias("k"), F.lit("x").alias("payload"))
        dim = spark.range(50_000).withColumnRenamed("id", "k")
        got = find_orphans(fact, dim, "k", "k") if found_by == "find_orphans" else keys_not_in(fact, F.col("k"), dim, F.col("k"))
        assert "hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["k"] for r in got.collect()) == [50_000, 50_001, 50_002]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keys_not_in_matches_sql(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    cases = {"one": [(1,)], "with_null": [(1,), (None,)], "empty": []}
    expected = {"one": [2], "with_null": [], "empty": [None, 1, 2]}
    for name, rows in cases.items():
        right = spark.createDataFrame(rows, "k int")
        got = keys_not_in(left, F.col("k"), right, F.col("k")).collect()
        assert sorted([r[0] for r in got], key=lambda v: (v is not None, v)) == expected[name], name
        left.createOrReplaceTempView("l")
        right.createOrReplaceTempView("r")
        sql = spark.sql("SELECT k FROM l WHERE k NOT IN (SELECT k FROM r)").collect()
        assert sorted([r[0] for r in sql], key=lambda v: (v is not None, v)) == expected[name], name


def test_close_validity_splits_a_hot_key(spark):
    rng = random.Random(11)
    rows = [("HOT", dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 400)), i) for i in range(900)]
    rows += [(rng.choice(["a", "b", None]), dt.datetime(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 30)), 1000 + i) for i in range(300)]
    rows += [("HOT", None, 5000), (None, None, 5001)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    got = sorted(map(tuple, close_validity(df, ["k"], "s", ["id"], "e", num_partitions=9).collect()), key=lambda r: r[2])
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first())
    ref = df.withColumn("e", F.date_sub(F.to_date(F.lead("s").over(w)), 1))
    assert got == sorted(map(tuple, ref.collect()), key=lambda r: r[2])


def test_number_rows_spreads_identical_rows(spark):
    rows = [("same", 1)] * 3000 + [("other", i) for i in range(100)]
    df = spark.createDataFrame(rows, "t string, n int")
    numbered = number_rows(df, ["t", "n"], "key", num_partitions=6)
    keys = sorted(r[0] for r in numbered.df.collect())
    assert keys == list(range(1, 3101))
    assert numbered.rows == 3100
    first = numbered.df.where("t = 'other'").agg(F.min("key"), F.max("key")).collect()[0]
    assert (first[0], first[1]) == (1, 100)


def test_close_validity_with_identical_versions(spark):
    rows = [("K", dt.datetime(2020, 1, 1), 1)] * 500 + [("K", dt.datetime(2020, 6, 1), 2)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, id int")
    got = close_validity(df, ["k"], "s", ["id"], "e", num_partitions=5)
    ends = got.groupBy("id", "e").count().collect()
    assert sorted((r["id"], r["e"], r["count"]) for r in ends if r["id"] == 2) == [(2, None, 1)]
    first = sorted(((r["e"], r["count"]) for r in ends if r["id"] == 1), key=str)
    assert first == [(D(2019, 12, 31), 499), (D(2020, 5, 31), 1)]
