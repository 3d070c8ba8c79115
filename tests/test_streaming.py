"""Streams stopped halfway and restarted end exactly as the batch jobs do.

The test delivers the extract lines of the smallest tables into a landing
folder in two parts (files ordered by arrival), runs each stream to the end
of the first part, stops it, delivers the rest and restarts it from its
checkpoint.
"""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from folders import data_dir
from starforge.plans import silver
from starforge.sources import extracts
from starforge.sources.tables import read_table
from starforge.streaming import extract_stream as S


def _deliver_in_two_parts(spark, landing):
    lines = read_table(spark, data_dir("sf0.001"), "extract_lines")
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("arrived"))
    numbered = files.withColumn("delivery", F.row_number().over(Window.orderBy("arrived", "file_name")))
    n = numbered.count()
    staged = lines.join(numbered.select("file_name", "delivery"), "file_name")

    def deliver(first: bool):
        part = staged.where(F.col("delivery") <= n // 2) if first else staged.where(F.col("delivery") > n // 2)
        part.repartition("delivery").write.mode("append").partitionBy("delivery").parquet(landing)

    return lines, deliver


def _run_twice(spark, scratch_dir, start, files=3):
    landing, out, cp = (os.path.join(scratch_dir, p) for p in ("landing", "out", "cp"))
    lines, deliver = _deliver_in_two_parts(spark, landing)
    deliver(True)
    stream = S.read_extract_files(spark, landing, files_per_trigger=files, extra_columns="delivery int")
    start(stream, out, cp).awaitTermination()
    deliver(False)
    stream = S.read_extract_files(spark, landing, files_per_trigger=files, extra_columns="delivery int")
    start(stream, out, cp).awaitTermination()
    return lines, out


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_stream_restart(spark, scratch_dir):
    lines, out = _run_twice(spark, scratch_dir, S.start_sales_to_silver)
    got = S.read_batches(spark, os.path.join(out, "silver_sales"), S.SILVER_SALES_LINE_SCHEMA)
    want = silver.silver_sales(extracts.parse_extract(lines, "crm_sales_details"), keep=["file_name", "line_no"])
    _same(got, want)
    q = S.read_batches(spark, os.path.join(out, "quarantine"), S.QUARANTINE_SCHEMA)
    _same(q, extracts.quarantine_lines(lines.where(F.col("file_name").startswith("source_crm/sales_details/"))))


def test_lines_of_one_large_file_are_spread_over_tasks(spark):
    lines = spark.range(1, 40_001, numPartitions=1).select(
        F.lit("source_crm/sales_details/large.csv").alias("file_name"), F.col("id").alias("line_no"), F.lit("a,b").alias("line")
    )
    spread = S.lines_of(lines.union(lines.withColumn("file_name", F.lit("source_crm/cust_info/other.csv"))), S.SALES)
    per_task = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 40_000 and (len(per_task) > 1 or spark.sparkContext.defaultParallelism == 1)
