"""Physical plan properties: no Python per row, no shuffle where none is needed, no single-partition windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from starforge import jobs
from starforge.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", [
    "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
    "read_sales_extract", "quarantine_extract_lines", "sales_by_country_category", "fact_sales",
    "quality_scorecard", "duplicate_extract_files", "sales_with_product_version_at_order",
])
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS), name


@pytest.mark.parametrize("name", ["silver_sales", "silver_demographics", "silver_locations", "silver_categories",
                                  "read_sales_extract", "read_customer_extract", "quarantine_extract_lines"])
def test_row_wise_jobs_do_not_shuffle(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan, name


def test_extract_prefix_reaches_the_scan(spark):
    df = jobs.read_sales_extract(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StartsWith(file_name" in plan


def test_no_single_partition_exchange_over_rows(spark):
    for name in ["dim_customers", "dim_products", "fact_sales", "sales_by_country_category", "silver_products"]:
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "SinglePartition" not in plan, name


def test_sales_scan_reads_only_needed_columns(spark):
    df = jobs.sales_by_country_category(spark, data_dir("sf0.001"))
    plan = _plan(df)
    sales_scan = [line for line in plan.splitlines() if "crm_sales_details" in line][0]
    assert "sls_ord_num" not in sales_scan and "sls_due_dt" not in sales_scan


def test_approx_column_profile_within_tolerance(spark):
    root = data_dir("sf0.01")
    got = jobs.approx_column_profile(spark, root).collect()
    assert len(got) == 32
    for r in got:
        df = read_table(spark, root, r["table_name"])
        exact = df.select(F.count_distinct(r["column_name"])).collect()[0][0]
        assert r["row_count"] == df.count()
        assert r["null_count"] == df.where(F.col(r["column_name"]).isNull()).count()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, r


def test_approx_monthly_active_customers_within_tolerance(spark):
    root = data_dir("sf0.01")
    got = {r["order_month"]: r for r in jobs.approx_monthly_active_customers(spark, root).collect()}
    fact = jobs.fact_sales(spark, root).where(F.col("order_date").isNotNull())
    exact = fact.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_key").alias("customers")
    ).collect()
    assert len(exact) == len(got)
    for e in exact:
        r = got[e["m"]]
        assert r["line_count"] == e["lines"]
        assert abs(r["approx_customers"] - e["customers"]) <= 0.05 * e["customers"]
