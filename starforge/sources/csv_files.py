"""Extract files stored as CSV files, read as numbered lines.

Files are read as text, so a line parses by the same rules whether it arrives in a file or as a stored
extract line (:mod:`starforge.sources.extracts`): line ends may be ``LF`` or ``CRLF``, the first line
is a header, byte-order mark or not, and quotes are ordinary characters.

Spark splits a large file over tasks, none of which knows how many lines come before its part.  The
lines are therefore written once with their part and their place in it; the parts' line counts then
give the number of the first line of each part.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.schemas import BRONZE_COLUMNS, column_names
from starforge.session import materialize
from starforge.sources.extracts import classified_fields


def _relative(path: str, folder: str):
    """The part of a file's path below ``folder``, or the file's name if ``folder`` is the file itself."""
    inside = unquote(urlparse(folder).path if "://" in folder else folder).rstrip("/")
    name = F.substring_index(path, "/", -1)
    at = F.locate(inside + "/", F.col(path))
    return F.when(at > 0, F.substr(F.col(path), at + F.lit(len(inside) + 1))).otherwise(name)


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files below ``folder``: ``file_name, received_at, line_no, line``.

    ``received_at`` is when the file was last written, ``line_no`` counts from 1 in each file.  A
    carriage return before the newline stays part of the line.  An empty file has no lines.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    placed = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    lines = materialize(placed.withColumn("file_name", _relative("path", folder)).drop("path"), "file_lines")
    parts = lines.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("file_name", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    # one row for each part of a file, kept so that Spark knows how few they are
    numbered = lines.join(materialize(firsts, "file_parts"), ["file_name", "part"])
    return numbered.select("file_name", "received_at", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_extract(spark: SparkSession, path: str, table: str, mode: str = "drop") -> DataFrame:
    """Typed rows of bronze table ``table`` from the CSV files at ``path``.

    Returns ``file_name``, ``line_no`` and the declared columns.  ``mode`` is ``"drop"`` (skip lines
    that fail) or ``"fail"`` (raise on the first such line).
    """
    if mode not in ("drop", "fail"):
        raise ValueError("mode must be 'drop' or 'fail'")
    parsed = classified_fields(read_file_lines(spark, path), table).where("line_no != 1")
    if mode == "fail":
        failure = F.raise_error(F.concat_ws(" ", F.lit("malformed line"), "line_no", F.lit("of"), "file_name", F.lit(":"), "line"))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), failure))
    return parsed.where("reason IS NULL").select("file_name", "line_no", *column_names(BRONZE_COLUMNS[table]))
