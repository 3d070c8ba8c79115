"""Reports over a small hand-written star, with ties, misses and NULLs."""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from starforge.functions import cleanse
from starforge.plans import gold, reports
from starforge.schemas import GOLD_COLUMNS, ddl


def _dimension(spark, name, rows):
    columns = [c for c, _ in GOLD_COLUMNS[name]]
    made = [tuple(row.get(c) for c in columns) for row in rows]
    return gold.Dimension(spark.createDataFrame(made, ddl(GOLD_COLUMNS[name])), len(rows))


@pytest.fixture()
def star(spark):
    sales = spark.sql(
        """SELECT * FROM VALUES
        ('SO1', 'P1', 1L, DATE'2024-01-05', 10, 1), ('SO1', 'P2', 1L, DATE'2024-01-05', 30, 2),
        ('SO2', 'P1', 2L, DATE'2024-02-01', 20, 1), ('SO3', 'P3', 1L, CAST(NULL AS DATE), 5, 1),
        ('SO4', 'P9', 9L, DATE'2024-03-01', 99, 1)
        AS t(sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity)"""
    )
    products = _dimension(spark, "dim_products", [{"product_key": n, "product_number": f"P{n}"} for n in (1, 2, 3)])
    customers = _dimension(spark, "dim_customers", [
        {"customer_key": 1, "customer_id": 1, "customer_number": "CU1", "country": "Germany"},
        {"customer_key": 2, "customer_id": 2, "customer_number": "CU2"},
    ])
    return sales, products, customers


def test_tied_products_share_a_rank(star):
    rows = {r["product_number"]: (r["total_sales"], r["sales_rank"]) for r in reports.top_products_by_sales(*star).collect()}
    assert rows == {"P1": (30, 1), "P2": (30, 1), "P3": (5, 3)}
    assert {r["product_number"] for r in reports.top_products_by_sales(*star, top=1).collect()} == {"P1", "P2"}


def test_customer_summary_sums_with_hashes(star):
    found = reports.customer_sales_summary(*star)
    rows = {r["customer_number"]: (r["country"], r["order_count"], r["line_count"], r["total_sales"]) for r in found.collect()}
    assert rows == {"CU1": ("Germany", 2, 3, 45), "CU2": (None, 1, 1, 20)}
    assert "SortAggregate" not in found._jdf.queryExecution().toString()


def test_amount_beyond_the_range_stops_the_load(spark):
    line = spark.range(1).select(F.lit(None).cast("int").alias("a"), F.lit(2_000_000_000).alias("q"), F.lit(3).alias("p"))
    with pytest.raises(ArithmeticException):
        line.select(cleanse.repaired_amount("a", "q", "p")).collect()
