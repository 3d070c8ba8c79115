"""Raw extract parsing on small lines built here (invented ids and names, not real records)."""

from __future__ import annotations

import datetime as dt

from starforge.sources import extracts

TS = dt.datetime(2024, 1, 2, 3, 4, 5)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no bigint, line string")


def test_customer_lines(spark):
    f = "source_crm/cust_info/c1.csv"
    rows = [
        (f, TS, 1, "cst_idd,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r"),
        (f, TS, 2, "1,CU1, Ada ,Lee,S,F,2024-02-29\r"),        # good, CRLF
        (f, TS, 3, "   \r"),                                     # blank after CR
        (f, TS, 4, ""),                                          # empty
        (f, TS, 5, "2,CU2,,,,,"),                                # empty fields are NULL
        (f, TS, 6, "3,CU3,A,B,S,F"),                             # missing field
        (f, TS, 7, "4,CU4,A,B,S,F,2023-02-30"),                  # impossible date
        (f, TS, 8, "x5,CU5,A,B,S,F,2024-01-01"),                 # not a number
        (f, TS, 9, "99999999999999999999,CU6,A,B,S,F,"),         # out of range
        (f, TS, 10, '"7",CU7,A,B,S,F,'),                         # quotes are characters
        (f, TS, 11, "-8,CU8,A,B,S,F,2024-1-01"),                 # one-digit month
        (f, TS, 12, "9;CU9;A;B;S;F;2024-01-01"),                 # wrong separator
        (f, TS, 13, "10,CU10,A,B,S,F,2024-01-01\r\r"),           # one CR dropped only
    ]
    lines = _lines(spark, rows)
    got = {r["line_no"]: r for r in extracts.parse_extract(lines, "crm_cust_info").collect()}
    assert sorted(got) == [2, 5]
    assert got[2]["cst_firstname"] == " Ada " and got[2]["cst_create_date"] == dt.date(2024, 2, 29)
    assert got[5]["cst_firstname"] is None and got[5]["cst_create_date"] is None
    reasons = {r["line_no"]: r["reason"] for r in extracts.quarantine_lines(lines).collect()}
    assert reasons == {6: "field_count", 7: "bad_value", 8: "bad_value", 9: "bad_value", 10: "bad_value",
                       11: "bad_value", 12: "field_count", 13: "bad_value"}
    report = extracts.arrival_report(lines).collect()[0]
    assert (report["total_lines"], report["data_lines"], report["rejected_lines"]) == (13, 10, 8)
    assert report["table_name"] == "crm_cust_info"


def test_product_timestamps(spark):
    f = "source_crm/prd_info/p1.csv"
    rows = [
        (f, TS, 2, "1,CO-RF-FR-1,Frame,10,R ,2020-01-01,"),
        (f, TS, 3, "2,CO-RF-FR-1,Frame,10,R ,2020-01-01 13:45:10,2020-01-01 23:59:59"),
        (f, TS, 4, "3,CO-RF-FR-1,Frame,10,R ,2020-01-01 24:00:00,"),
        (f, TS, 5, "4,CO-RF-FR-1,Frame,10,R ,2020-01-01 10:00:60,"),
        (f, TS, 6, "5,CO-RF-FR-1,Frame,3000000000,R ,2020-01-01,"),
    ]
    got = {r["prd_id"]: r for r in extracts.parse_extract(_lines(spark, rows), "crm_prd_info").collect()}
    assert sorted(got) == [1, 2]
    assert got[1]["prd_start_dt"] == dt.datetime(2020, 1, 1)
    assert got[2]["prd_start_dt"] == dt.datetime(2020, 1, 1, 13, 45, 10)
    assert got[2]["prd_end_dt"] == dt.datetime(2020, 1, 1, 23, 59, 59)


def test_duplicate_files(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9)
    a = "source_erp/loc_a101/a.csv"
    b = "source_erp/loc_a101/a_resend.csv"
    c = "source_erp/loc_a101/c.csv"
    other = "source_erp/cust_az12/a.csv"
    body = ["cid,cntry", "CU-1,DE", "CU-2,US"]
    rows = [(a, t1, i + 1, line) for i, line in enumerate(body)]
    rows += [(b, t2, i + 1, line) for i, line in enumerate(body)]
    rows += [(c, t3, i + 1, line) for i, line in enumerate(body[:2] + ["CU-2,us"])]
    rows += [(other, t3, i + 1, line) for i, line in enumerate(body)]
    got = [tuple(r) for r in extracts.duplicate_files(_lines(spark, rows)).collect()]
    assert got == [(b, a, t2)]


def test_lines_are_told_apart_by_whether_their_fields_parse(spark):
    # lines made up for the test
    lines = ["h", "SO1,P,7,20200101,20200102,20200103,10,1,10", "SO2,P,,,,,,,", "SO3,P, 7,,,,,,", "SO4,P,7,99999999999,,,,,", "SO5,P", "SO6,P,-7,0,,,,,\r"]
    rows = [("source_crm/sales_details/a.csv", n, line) for n, line in enumerate(lines, 1)]
    found = extracts.classified_fields(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), "crm_sales_details")
    seen = [(r["reason"], r["sls_cust_id"]) for r in found.orderBy("line_no").collect()]
    assert seen == [(None, None), (None, 7), (None, None), ("bad_value", None), ("bad_value", 7), ("field_count", None), (None, -7)]
