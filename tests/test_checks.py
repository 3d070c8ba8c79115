"""Every data-quality check on a few made-up rows, with the findings written out."""

from __future__ import annotations

import datetime as dt

import pytest

from starforge.plans import quality, silver
from starforge.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, ddl

D = dt.date


def rows(df):
    """Findings as tuples, in any order."""
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def table(spark):
    """A table of the declared columns; a row names only the columns that matter."""

    def make(name, *given, layer=BRONZE_COLUMNS):
        columns = layer[name]
        return spark.createDataFrame([tuple(row.get(c) for c, _ in columns) for row in given], ddl(columns))

    return make


def test_primary_keys(table):
    customers = table("crm_cust_info", *({"cst_idd": n} for n in (1, 2, 2, 3, 3, 3, None)))
    assert rows(quality.dup_customer_ids(customers)) == [(2, 2), (3, 3), (None, 1)]
    versions = table("crm_prd_info", *({"prd_id": n} for n in (1, 1, 2, None)))
    assert rows(quality.dup_product_ids(versions)) == [(1, 2)]
    assert rows(quality.dup_product_ids(versions.unionAll(versions))) == [(1, 4), (2, 2), (None, 2)]


def test_stray_spaces_on_both_sides(table):
    customers = table(
        "crm_cust_info", {"cst_firstname": " Ann", "cst_lastname": "Lee", "cst_gndr": "F "}, {"cst_firstname": " Ann", "cst_lastname": "\tLee"},
        {"cst_firstname": " ", "cst_gndr": ""})
    assert rows(quality.untrimmed_customer_text(customers)) == [("cst_firstname", " ", 1), ("cst_firstname", " Ann", 2), ("cst_gndr", "F ", 1)]
    assert rows(quality.untrimmed_product_names(table("crm_prd_info", {"prd_nm": "Bolt "}, {"prd_nm": "Nut"}))) == [("prd_nm", "Bolt ", 1)]
    sales = table("crm_sales_details", {"sls_ord_num": "SO1 ", "sls_prd_key": " P1"}, {"sls_ord_num": "SO1"})
    assert rows(quality.untrimmed_sales_keys(sales)) == [("sls_ord_num", "SO1 ", 1), ("sls_prd_key", " P1", 1)]
    categories = table("erp_px_cat_g1v2", {"cat": "Bikes ", "subcat": "Road", "maintenance": " Yes"})
    assert rows(quality.untrimmed_category_text(categories)) == [("cat", "Bikes ", 1), ("maintenance", " Yes", 1)]


def test_domains_show_every_spelling(table):
    customers = table("crm_cust_info", {"cst_gndr": "F"}, {"cst_gndr": "f "}, {"cst_gndr": "F", "cst_marital_status": "S"})
    assert rows(quality.customer_code_domains(customers)) == [
        ("cst_gndr", "F"), ("cst_gndr", "f "), ("cst_marital_status", "S"), ("cst_marital_status", None)]
    assert rows(quality.product_line_domain(table("crm_prd_info", {"prd_line": "M"}, {}, {}))) == [("prd_line", "M"), ("prd_line", None)]
    assert rows(quality.erp_gender_domain(table("erp_cust_az12", {"gen": "Male"}, {"gen": "male"}))) == [("gen", "Male"), ("gen", "male")]
    assert rows(quality.country_domain(table("erp_loc_a101", {"cntry": "DE"}, {"cntry": "DE"}, {"cntry": ""}))) == [("",), ("DE",)]


def test_costs_and_dates(table):
    versions = table("crm_prd_info", {"prd_id": 1, "prd_cost": 0}, {"prd_id": 2, "prd_cost": -1}, {"prd_id": 3})
    assert [r["prd_id"] for r in quality.bad_product_costs(versions).orderBy("prd_id").collect()] == [2, 3]
    cleaned = table(
        "crm_prd_info", {"prd_id": 1, "prd_cost": 5, "prd_start_dt": D(2024, 1, 2), "prd_end_dt": D(2024, 1, 1)},
        {"prd_id": 2, "prd_cost": -5, "prd_start_dt": D(2024, 1, 2), "prd_end_dt": D(2024, 1, 2)}, {"prd_id": 3, "prd_cost": 0, "prd_start_dt": D(2024, 1, 2)},
        layer=SILVER_COLUMNS)
    assert rows(quality.product_dates_out_of_order(cleaned)) == [(1, None, D(2024, 1, 2), D(2024, 1, 1))]
    assert rows(quality.negative_costs_silver(cleaned)) == [(2, None, -5)]


def test_order_dates(table):
    date = lambda order, ship, due: {"sls_ord_num": f"{order}-{ship}-{due}", "sls_order_dt": order, "sls_ship_dt": ship, "sls_due_dt": due}
    raw = table("crm_sales_details", date(5, 4, 9), date(5, 9, 4), date(5, 5, 5), date(5, None, 4), date(None, 1, 1), date(5, None, None))
    assert [r[0] for r in rows(quality.sales_dates_out_of_order_raw(raw))] == ["5-4-9", "5-9-4", "5-None-4"]
    dates = [20240101, 0, None, -5, 2024011, 18991231, 19000101, 20260303, 20260304, 20230230]
    raw = table("crm_sales_details", *({"sls_order_dt": n, "sls_ship_dt": n, "sls_due_dt": 1} for n in dates))
    assert rows(quality.invalid_ship_dates(raw)) == [(-5,), (18991231,), (2024011,), (20260304,), (None,)]
    assert rows(quality.bad_order_date_length(raw)) == [(-5,), (0,), (2024011,)]
    assert rows(quality.negative_ship_or_due_dates(raw)) == [("sls_ship_dt", -5)]


def test_birth_dates(table):
    people = table("erp_cust_az12", *({"cid": str(d), "bdate": d} for d in (D(1923, 12, 31), D(1924, 1, 1), D(2024, 5, 1), D(2024, 5, 2), None)))
    assert rows(quality.implausible_birth_dates(people, D(2024, 5, 1))) == [(D(1923, 12, 31),), (D(2024, 5, 2),)]
    assert rows(quality.future_birth_dates_silver(people, D(2024, 5, 1))) == [("2024-05-02", D(2024, 5, 2))]


def measures(order, amount, quantity, price):
    return {"sls_ord_num": order, "sls_sales": amount, "sls_quantity": quantity, "sls_price": price}


def test_measures_come_sorted(table):
    lines = [measures("good", 10, 2, 5), measures("c", 30, 2, 5), measures("a", None, 2, None), measures("b", 30, 2, 4), measures("d", -10, 2, -5)]
    found = quality.unrepaired_sales_measures(table("crm_sales_details", *lines)).collect()
    assert [r["sls_ord_num"] for r in found] == ["a", "d", "b", "c"]  # by amount, then price, missing ones first
    preview = quality.sales_repair_preview(table("crm_sales_details", *lines, measures("again", 30, 2, 5))).collect()
    assert [tuple(r) for r in preview] == [(None, None, 2, None, None), (30, 8, 2, 4, 4), (-10, 10, 2, -5, -5), (30, 10, 2, 5, 5)]


def test_locations_and_mapping(table):
    raw = table("erp_loc_a101", {"cid": "CU-1", "cntry": " usa"}, {"cid": "C-U-2", "cntry": "DE"}, {"cid": "CU3", "cntry": " Peru "}, {"cid": None, "cntry": " "})
    cleaned = silver.silver_locations(raw)
    assert rows(cleaned) == [("CU1", "United States"), ("CU2", "Germany"), ("CU3", "Peru"), (None, "n/a")]
    assert rows(quality.location_ids_with_dash(raw)) == [("C-U-2",), ("CU-1",)]
    assert rows(quality.location_ids_with_dash(cleaned)) == []
    assert rows(quality.country_mapping_preview(raw.unionAll(raw))) == [(" ", "n/a"), (" Peru ", "Peru"), (" usa", "United States"), ("DE", "Germany")]


def test_silver_keeps_categories_and_fills_products(table):
    categories = table("erp_px_cat_g1v2", {"id": "AA_BB", "cat": "Bikes ", "subcat": None, "maintenance": " yes"})
    assert rows(silver.silver_categories(categories)) == [("AA_BB", "Bikes ", None, " yes")]
    versions = table("crm_prd_info", {"prd_id": 1, "prd_key": "AA-BB-P-1", "prd_line": " m", "prd_start_dt": dt.datetime(2024, 1, 2, 23, 59)})
    assert rows(silver.silver_products(versions)) == [(1, "AA_BB", "P-1", None, 0, "Mountain", D(2024, 1, 2), None)]


def test_customers_without_id_go(table):
    given = table("crm_cust_info", {"cst_idd": None, "cst_key": "CU0"}, {"cst_idd": 1, "cst_key": "CU1", "cst_firstname": " Ann "})
    assert rows(silver.silver_customers(given)) == [(1, "CU1", "Ann", None, "n/a", "n/a", None)]


def test_repeated_sales_lines_group_only_lines_that_share_a_hash(spark):
    lines = spark.createDataFrame([("SO1", 1), ("SO1", 1), ("SO1", None), ("SO2", None), ("SO2", None), ("SO2", None)], "sls_ord_num string, sls_sales int")
    found = quality.repeated_sales_lines(lines)
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [("SO1", 1, 2), ("SO2", None, 3)]
