"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines", "load_audit",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def canon_rows(rows) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, label=""):
    assert list(spark_cols) == list(ref_cols), f"{label}: columns {spark_cols} != {ref_cols}"
    a = sorted(canon_rows(spark_rows), key=sort_key)
    b = sorted(canon_rows(ref_rows), key=sort_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_ref = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(b)} reference rows; only in Spark {only_spark}; only in reference {only_ref}"
        )
