"""Typed CSV reads agree with parsing the same lines stored as extract lines (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starforge.sources import csv_files, extracts

# Invented customer and location lines, including the odd cases the parser handles.
CUSTOMER_LINES = [
    "cst_idd,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
    "1,CU1, Ada ,Lee,S,F,2024-02-29",
    "2,CU2,,,,,",
    "x3,CU3,A,B,S,F,2024-01-01",
    "4,CU4,A,B,S,F,2023-02-30",
    "5,CU5,A,B,S,F",
    "6,CU6,\"Bo\",B,M,M,2020-01-01",
    "",
    "99999999999999999999,CU7,A,B,S,F,",
    "-8,CU8,A,B, s,m ,2019-12-31",
]
LOCATION_LINES = ["cid,cntry", "CU-1,DE", "CU-2, us ", "CU-3,DE,extra", "CU-4", "   "]


def _write(folder, name, lines, crlf=False):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(("\r\n" if crlf else "\n").join(lines) + "\n")
    return path


def _as_extract_lines(spark, file_name, lines, crlf=False):
    rows = [(file_name, dt.datetime(2024, 1, 1), i + 1, line + ("\r" if crlf else "")) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no bigint, line string")


def test_csv_read_matches_line_parser(spark, scratch_dir):
    _write(scratch_dir, "cust.csv", CUSTOMER_LINES)
    got = csv_files.read_extract(spark, os.path.join(scratch_dir, "cust.csv"), "crm_cust_info").drop("file_name", "line_no")
    lines = _as_extract_lines(spark, "source_crm/cust_info/c.csv", CUSTOMER_LINES)
    want = extracts.parse_extract(lines, "crm_cust_info", keep_source=False)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.count() == 4


def test_csv_read_with_crlf_and_field_counts(spark, scratch_dir):
    _write(scratch_dir, "loc.csv", LOCATION_LINES, crlf=True)
    got = csv_files.read_extract(spark, os.path.join(scratch_dir, "loc.csv"), "erp_loc_a101")
    assert sorted((r["cid"], r["cntry"]) for r in got.collect()) == [("CU-1", "DE"), ("CU-2", " us ")]
    assert all(r["file_name"].endswith("loc.csv") for r in got.collect())
    lines = _as_extract_lines(spark, "source_erp/loc_a101/l.csv", LOCATION_LINES, crlf=True)
    want = extracts.parse_extract(lines, "erp_loc_a101", keep_source=False)
    assert sorted(map(tuple, got.drop("file_name", "line_no").collect())) == sorted(map(tuple, want.collect()))


def test_lines_keep_their_numbers_in_split_files(spark, scratch_dir):
    """A file of many parts, of which each task reads some; the lines say their own numbers."""
    os.makedirs(os.path.join(scratch_dir, "in", "deep"))
    for name, count in (("a.csv", 5_000), ("deep/b.csv", 3), ("deep/empty.csv", 0)):
        with open(os.path.join(scratch_dir, "in", name), "w", encoding="utf-8") as f:
            f.writelines(f"{n}{' é' * (n % 7)}\n" for n in range(1, count + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csv_files.read_file_lines(spark, os.path.join(scratch_dir, "in")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert all(int(r["line"].split(" ")[0]) == r["line_no"] for r in lines)
    assert sorted((r["file_name"], r["line_no"]) for r in lines) == [("a.csv", n) for n in range(1, 5_001)] + [("deep/b.csv", n) for n in (1, 2, 3)]


def test_failing_read_names_the_line(spark, scratch_dir):
    _write(scratch_dir, "loc.csv", LOCATION_LINES)
    with pytest.raises(Exception, match="malformed line 4 of loc.csv"):
        csv_files.read_extract(spark, os.path.join(scratch_dir, "loc.csv"), "erp_loc_a101", mode="fail").collect()
