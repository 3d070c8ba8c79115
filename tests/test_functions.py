"""Edge cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import cleanse as C
from starforge.plans import silver

REPAIRS = [
    # amount, quantity, price -> new amount, new price
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (20, 2, -10, 20, 10),
    (7, 2, None, 7, 3),
    (-7, 2, None, None, -3),
    (50, 2, 0, 0, 25),
    (30, 2, -10, 20, 15),
    (None, 2, -10, 20, None),
    (20, 0, None, 20, None),
    (20, None, 10, 20, 10),
]


def test_amount_and_price_repairs(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "a int, q int, p int")
    out = df.select(
        C.repaired_amount("a", "q", "p").alias("amount"), C.derived_price("a", "q", "p").alias("price")
    ).collect()
    assert [(r["amount"], r["price"]) for r in out] == [(r[3], r[4]) for r in REPAIRS]


def test_decode_codes(spark):
    df = spark.createDataFrame([("R ",), ("s",), ("Z",), (None,), ("M",), (" t ",)], "c string")
    got = [r[0] for r in df.select(C.decode_codes("c", C.PRODUCT_LINE_CODES)).collect()]
    assert got == ["Road", "Other Sales", "n/a", "n/a", "Mountain", "Touring"]
    g = spark.createDataFrame([("Female",), (" f",), ("m",)], "c string")
    assert [r[0] for r in g.select(C.decode_codes("c", C.GENDER_CODES)).collect()] == ["n/a", "Female", "Male"]


def test_marital_status_rules(spark):
    df = spark.createDataFrame([("S", "M"), ("M", "M"), ("M", "F"), (None, "M")], "cst_marital_status string, cst_gndr string")
    ours = [r[0] for r in df.select(silver.marital_status_from_status()).collect()]
    written = [r[0] for r in df.select(silver.marital_status_as_written()).collect()]
    assert ours == ["Single", "Married", "Married", "n/a"]
    assert written == ["Single", "Married", "n/a", "Married"]


def test_gender_synonyms(spark):
    df = spark.createDataFrame([("female ",), (" M",), (" ",), (None,), ("MALE",), ("U",)], "c string")
    got = [r[0] for r in df.select(C.normalize_synonyms("c", C.GENDER_SYNONYMS)).collect()]
    assert got == ["Female", "Male", "n/a", "n/a", "Male", "n/a"]


def test_country_open_domain(spark):
    df = spark.createDataFrame([(" usa",), ("DE",), (" ",), (None,), (" france ",), ("united states",)], "c string")
    got = [r[0] for r in df.select(C.normalize_open_domain("c", C.COUNTRY_SYNONYMS)).collect()]
    assert got == ["United States", "Germany", "n/a", "n/a", "france", "United States"]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AB-CD-EF-1",), ("AB",), (None,)], "k string")
    got = df.select(C.category_id_of("k"), C.product_number_of("k")).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "EF-1"), ("AB", ""), (None, None)]


def test_strip_prefix(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("CU1",), ("NASNAS1",), ("XNAS1",), (None,)], "c string")
    got = [r[0] for r in df.select(C.strip_prefix("c", "NAS")).collect()]
    assert got == ["CU1", "CU1", "CU1", "NAS1", "XNAS1", None]


def test_int_to_date(spark):
    df = spark.createDataFrame([(20240229,), (0,), (2023011,), (None,), (20230230,), (-1230101,)], "d int")
    got = [r[0] for r in df.select(C.int_to_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_int_to_date_knows_month_lengths(spark):
    days = [20230228, 20230229, 20000229, 19000229, 20230431, 20231231, 20231301, 20230100, 99991231, 10000101]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d int").select(C.int_to_date("d")).collect()]
    assert got == [dt.date(2023, 2, 28), None, dt.date(2000, 2, 29), None, None, dt.date(2023, 12, 31), None, None, dt.date(9999, 12, 31), dt.date(1000, 1, 1)]


def test_int_to_date_stays_short_in_filters(spark):
    assert str(C.int_to_date("day_number")).count("day_number") <= 4


def test_int_to_date_strict_raises(spark):
    df = spark.createDataFrame([(20230230,)], "d int")
    with pytest.raises(Exception):
        df.select(C.int_to_date("d", strict=True)).collect()


def test_null_future_dates(spark):
    as_of = dt.date(2026, 7, 1)
    df = spark.createDataFrame([(as_of,), (as_of + dt.timedelta(days=1),), (dt.date(1916, 2, 10),)], "d date")
    got = [r[0] for r in df.select(C.null_future_dates("d", as_of)).collect()]
    assert got == [as_of, None, dt.date(1916, 2, 10)]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), (None, "Female"), ("n/a", None)], "p string, f string")
    got = [r[0] for r in df.select(C.prefer_source("p", "f")).collect()]
    assert got == ["Male", "Female", "Female", "n/a"]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a\t ",), (" b ",), (None,)], "c string")
    got = [r[0] for r in df.select(C.trim_text("c")).collect()]
    assert got == ["a\t", " b", None]


def test_untrimmed_flags_only_ascii_spaces(spark):
    df = spark.createDataFrame([("a\t",), (" a\t",), ("a",), (None,), ("a ",)], "c string")
    got = [r[0] for r in df.select(C.untrimmed("c")).collect()]
    assert got == [False, True, False, False, True]


def test_match_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ab-1  ",), (" AB-1",), ("Ab-1",)], "c string")
    got = [r[0] for r in df.select(C.match_key("c")).collect()]
    assert got == ["AB-1", " AB-1", "AB-1"]


def test_rules_stay_in_jvm(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, q int, p int")
    plan = df.select(C.repaired_amount("a", "q", "p"), C.derived_price("a", "q", "p"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
