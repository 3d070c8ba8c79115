"""Reports over sales, versions and past loads on a few made-up rows, with the results written out."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starforge.operators.history import carry_forward, versions_at
from starforge.plans import audits, reports, silver
from starforge.plans.changes import changed_rows
from starforge.plans.gold import Dimension
from starforge.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, ddl

D = dt.date
SALES = ddl(SILVER_COLUMNS["crm_sales_details"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def line(order, product, customer, date, amount=10, quantity=1):
    return order, product, customer, date, None, None, amount, quantity, 10


def test_values_carry_over_partition_borders(spark):
    draw = random.Random(17)
    given = [(draw.choice(["a", "a", "b", None]), n, draw.choice([None, None, None, n])) for n in range(400)]
    want, last = [], {}
    for key, n, value in given:
        want.append((key, n, value, last.get(key)))
        last[key] = value if value is not None else last.get(key)
    df = spark.createDataFrame(given, "k string, n int, v int")
    for partitions in (1, 9, 60):
        assert rows(carry_forward(df.repartition(5), ["k"], ["n"], df["v"], "before", partitions)) == sorted(want, key=str)


@pytest.mark.parametrize("few", [0, 64])
def test_versions_on_a_date(spark, few):
    versions = [("p", 1, D(2024, 1, 1), D(2024, 1, 9)), ("p", 2, D(2024, 1, 10), None), ("p", 3, D(2024, 1, 5), D(2024, 1, 5)), ("p", 4, D(2024, 1, 10), D(2024, 1, 9)),
                ("q", 5, None, None), (None, 6, D(2024, 1, 1), None)]
    facts = [("p", D(2023, 12, 31)), ("p", D(2024, 1, 5)), ("p", D(2024, 1, 9)), ("p", D(2025, 1, 1)), ("p", D(2025, 1, 1)), ("p", None), ("q", D(2024, 1, 1)), (None, D(2024, 1, 1))]
    found = versions_at(spark.createDataFrame(facts, "k string, at date"), spark.createDataFrame(versions, "k string, id int, since date, until date"), "k", "at", "since", "until", few)
    got = sorted(((r["k"], r["at"], sorted(v["id"] for v in r["versions"] or [])) for r in found.collect()), key=str)
    assert got == sorted([("p", D(2023, 12, 31), []), ("p", D(2024, 1, 5), [1, 3]), ("p", D(2024, 1, 9), [1]), ("p", D(2025, 1, 1), [2]), ("p", D(2025, 1, 1), [2]),
                          ("p", None, []), ("q", D(2024, 1, 1), []), (None, D(2024, 1, 1), [])], key=str)


def test_margin_takes_the_newest_version_and_costs_each_line_once(spark):
    version = "struct<prd_id:bigint,prd_cost:int,prd_start_dt:date>"
    given = [("P", 10, 2, [(1, 9, D(2023, 1, 1)), (2, 3, D(2024, 1, 1)), (1, 8, D(2024, 1, 1))]), ("P", None, 2, [(1, 9, D(2023, 1, 1))]), ("P", 5, 1, None), ("Q", 0, 1, [(1, -1, D(2023, 1, 1))]), (None, 5, 1, [])]
    lines = spark.createDataFrame(given, f"product string, sls_sales int, sls_quantity int, versions array<{version}>")
    assert rows(reports.product_margin(lines)) == [("P", 3, 1, 10, 6, 4, 0.4), ("Q", 1, 1, 0, -1, 1, None), (None, 1, 0, None, None, None, None)]


def test_customer_versions(spark):
    record = lambda id, name, date, gender="F": (id, "CU", name, "Lee", None, gender, date)
    given = [record(1, "Ann", D(2024, 1, 1)), record(1, "Ann ", D(2024, 2, 1)), record(1, "Anna", D(2024, 3, 1)), record(1, "Ann", D(2024, 4, 1)), record(1, "Zoe", D(2024, 4, 1)),
             record(1, "Old", None), record(2, "Bo", None), record(2, "Bob", None), record(None, "No", D(2024, 1, 1))]
    df = spark.createDataFrame(given * 2, ddl(BRONZE_COLUMNS["crm_cust_info"]))
    assert [(r[0], r[2], r[6], r[7]) for r in rows(silver.customer_versions(df))] == [
        (1, "Ann", D(2024, 1, 1), D(2024, 2, 29)), (1, "Ann", D(2024, 4, 1), None), (1, "Anna", D(2024, 3, 1), D(2024, 3, 31)), (2, "Bo", None, None)]


def test_late_files_change_only_later_columns(spark):
    given = [(D(2024, 1, 5), dt.datetime(2024, 1, 31), 10), (D(2024, 1, 9), dt.datetime(2024, 3, 1), 5), (D(2024, 1, 9), dt.datetime(2024, 3, 2), None), (None, dt.datetime(2024, 3, 2), None)]
    found = reports.sales_by_arrival_month(spark.createDataFrame(given, "sls_order_dt date, received_at timestamp_ntz, sls_sales int"))
    assert rows(found) == sorted([(D(2024, 1, 1), D(2024, 1, 1), 1, 10, 1, 10), (D(2024, 1, 1), D(2024, 3, 1), 2, 5, 3, 15), (None, D(2024, 3, 1), 1, None, 1, None)], key=str)


def test_retention_counts_a_customer_with_two_keys_once(spark):
    customers = Dimension(spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "customer_key bigint, customer_id bigint"), 3)
    given = [line("a", "P", 7, D(2024, 1, 5)), line("a", "P", 7, D(2024, 1, 5)), line("b", "P", 7, D(2024, 3, 1)), line("c", "P", 8, D(2024, 1, 9)), line("d", "P", 9, D(2023, 1, 1)), line("e", "P", 8, None)]
    found = reports.customer_retention_by_cohort(spark.createDataFrame(given, SALES), customers)
    assert rows(found) == [(D(2024, 1, 1), 0, 2, 2, 1.0), (D(2024, 1, 1), 2, 2, 1, 0.5)]


def test_pairs_of_products(spark):
    products = Dimension(spark.createDataFrame([(1, "P1"), (2, "p1 "), (3, "P2"), (4, "P3")], "product_key bigint, product_number string"), 4)
    given = [line(o, p, 1, None) for o, p in [("so1", "P1"), ("SO1 ", "p2"), ("SO1", "P2"), ("SO2", "P1"), ("SO3", "P3"), ("SO3", "P2"), (None, "P1"), (None, "P3"), ("SO2", "unknown")]]
    found = reports.products_bought_together(spark.createDataFrame(given, SALES), products)
    assert rows(found) == [("P1", "P2", 1, 2, 2, 0.75), ("P2", "P3", 1, 2, 1, 1.5)]


def test_load_history_and_attempts(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    first, last = "crm_cust_info", "erp_px_cat_g1v2"
    log = [(1, "bronze", first, at(0), "ok", 5, 1, 2.0, None), (1, "bronze", last, at(1), "ok", 5, 0, 30.0, None), (1, "silver", first, at(2), "ok", 4, None, 2.0, None), (1, "silver", last, at(3), "ok", 4, None, 1.5, None),
           (2, "bronze", first, at(10), "ok", 6, 0, 2.0, None), (2, "silver", first, at(11), "failed", 0, None, 3.0, "disk full"),
           (2, "bronze", first, at(20), "ok", 7, 2, 2.0, None), (3, "silver", first, at(30), "ok", 9, None, None, None)]
    audit = spark.createDataFrame(log, "run_id bigint, layer string, table_name string, started_at timestamp_ntz, status string, rows_written bigint, rows_rejected bigint, seconds double, error string")
    assert [r for r in rows(audits.load_history(audit)) if r[0] == first] == [
        (first, 1, at(0), "ok", "ok", 4, 1, None), (first, 2, at(10), "ok", "failed", 0, 2, 4), (first, 3, at(30), None, "ok", 9, None, 4)]
    assert rows(audits.load_attempts(audit)) == [
        (1, 1, at(0), 4, 181.5, "finished", None, None, None), (2, 1, at(10), 1, 63.0, "failed", "silver", first, "disk full"),
        (2, 2, at(20), 1, 2.0, "stopped", None, None, None), (3, 1, at(30), 1, None, "stopped", None, None, None)]


def test_changes_count_repeated_rows(spark):
    table = lambda *given: spark.createDataFrame(given, "a int, b string, dwh_create_date timestamp_ntz")
    old = table((1, "x", None), (1, "x", None), (1, "x", None), (2, None, None), (3, "y", None))
    new = table(*[(1, "x", dt.datetime(2024, 1, 1))] * 5, (2, None, None), (3, "Y", None))
    assert rows(changed_rows(old, new).where("change <> 0").select("a", "b", "change")) == [(1, "x", 2), (3, "Y", 1), (3, "y", -1)]
    assert changed_rows(new, new).where("change <> 0").count() == 0


def test_yearly_sales_read_the_order_lines_once(spark, scratch_dir):
    given = [line("O1", "P1", 1, D(2024, 3, 1)), line("O2", "P1", 1, D(2025, 3, 1), 30), line("O3", "P9", 1, D(2025, 4, 1), 5), line("O4", "P1", 1, None)]
    spark.createDataFrame(given, SALES).write.parquet(f"{scratch_dir}/sales")
    products = Dimension(spark.createDataFrame([("P1", "Bikes")], "product_number string, category string"), 1)
    customers = Dimension(spark.createDataFrame([(1,)], "customer_id bigint"), 1)
    found = reports.yearly_category_sales(spark.read.parquet(f"{scratch_dir}/sales"), products, customers)
    assert rows(found) == [(2024, "Bikes", 10, 1, None), (2025, "Bikes", 30, 1, 10), (2025, None, 5, 1, None)]
    # the pairing with the year before works on stored totals, not on the lines
    assert not any(f"{scratch_dir}/sales" in f for f in found.inputFiles())
