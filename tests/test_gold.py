"""Star schema laws on small rows built here (made-up customers and products)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.plans import gold

D = dt.date


def _inputs(spark, repeat_location=False):
    customers = spark.createDataFrame(
        [(1, "CU1", "Ada", "Lee", "Single", "n/a", D(2020, 1, 1)), (2, "CU2 ", "Bo", "Kim", "Married", "Male", D(2021, 1, 1))],
        "cst_idd bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    demographics = spark.createDataFrame([("cu1", D(1980, 5, 5), "Female")], "cid string, bdate date, gen string")
    loc_rows = [("CU1", "Germany"), ("CU2", "France")] + ([("cu2  ", "Spain")] if repeat_location else [])
    locations = spark.createDataFrame(loc_rows, "cid string, cntry string")
    products = spark.createDataFrame(
        [(10, "AB_CD", "P-1", "Bike", 5, "Road", D(2020, 1, 1), None), (11, "AB_CD", "P-2", "Helmet", 3, "n/a", D(2020, 2, 1), None),
         (12, "AB_CD", "P-2", "Helmet", 3, "n/a", D(2019, 2, 1), D(2020, 1, 31))],
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    categories = spark.createDataFrame([("AB_CD", "Bikes", "Road", "Yes")], "id string, cat string, subcat string, maintenance string")
    sales = spark.createDataFrame(
        [("SO1", "p-1", 1, D(2021, 1, 1), None, None, 10, 2, 5), ("SO1", "P-2 ", 2, None, None, None, 3, 1, 3),
         ("SO2", "P-9", 3, None, None, None, 1, 1, 1), ("SO3", None, None, None, None, None, None, None, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
        "sls_sales int, sls_quantity int, sls_price int",
    )
    return customers, demographics, locations, products, categories, sales


def test_unique_keys_keep_one_fact_row_per_line(spark):
    c, d, l, p, g, s = _inputs(spark)
    dc = gold.dim_customers(c, d, l)
    dp = gold.dim_products(p, g)
    fact = gold.fact_sales(s, dp, dc)
    assert fact.count() == s.count()
    got = sorted(((r["order_number"], r["product_key"], r["customer_key"]) for r in fact.collect()), key=str)
    # p-1 matches P-1 ignoring case; 'P-2 ' matches the current P-2 ignoring trailing spaces.
    assert got == sorted([("SO1", 1, 1), ("SO1", 2, 2), ("SO2", None, None), ("SO3", None, None)], key=str)
    genders = {r["customer_id"]: (r["gender"], r["country"], r["birthdate"]) for r in dc.df.collect()}
    assert genders == {1: ("Female", "Germany", D(1980, 5, 5)), 2: ("Male", "France", None)}
    assert sorted(r["product_key"] for r in dp.df.collect()) == [1, 2]


def test_repeated_lookup_key_multiplies_rows(spark):
    c, d, l, p, g, s = _inputs(spark, repeat_location=True)
    dc = gold.dim_customers(c, d, l)
    assert dc.rows == 3
    assert sorted(r["customer_key"] for r in dc.df.collect()) == [1, 2, 3]
    fact = gold.fact_sales(s, gold.dim_products(p, g), dc)
    assert fact.count() == s.count() + 1
    assert fact.where(F.col("order_number") == "SO1").count() == 3
