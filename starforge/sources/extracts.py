"""Parsing of dropped CSV extract files held as raw lines.

Extract files arrive as rows of ``(file_name, received_at, line_no, line)``.
Line 1 of each file is a header.  A data line is split at every comma
(quotes are ordinary characters) and its fields bind by position to the
declared bronze schema.  A line parses when it has the declared field count
and every non-empty typed field is valid:

* integers: an optional ``-`` then digits, within the column type's range;
* dates: ``yyyy-MM-dd`` naming a real day;
* product timestamps: a date, or a date and ``HH:mm:ss`` naming a real instant.

An empty field is NULL; any other text is kept exactly, spaces included.
One trailing carriage return is dropped first, and lines that are then empty
or only spaces are skipped.  Lines that fail are quarantined with a reason
(``field_count`` or ``bad_value``) so a load continues with the good lines.

Everything is a projection over the lines (no Python per row, no shuffle);
the per-file reports aggregate once by file name.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.schemas import EXTRACT_BY_TABLE, EXTRACT_FOLDERS

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_INT_PATTERN = r"\A-?[0-9]+\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def line_text(line: Column) -> Column:
    """The line with one trailing carriage return dropped."""
    return F.when(line.endswith(F.lit("\r")), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_data_line(line_no: Column, text: Column) -> Column:
    """A data line: not the header and not empty or only spaces."""
    return (line_no != 1) & (F.trim(text) != F.lit(""))


def _days_in_month(y: Column, m: Column) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))


def _date_parts(raw: Column) -> tuple[Column, Column, Column]:
    return (
        F.substring(raw, 1, 4).try_cast("int"),
        F.substring(raw, 6, 2).try_cast("int"),
        F.substring(raw, 9, 2).try_cast("int"),
    )


def _real_day(y: Column, m: Column, d: Column) -> Column:
    """True when (y, m, d) names a real day; no invalid date is ever built."""
    month_ok = (y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12) & (d >= 1)
    safe_y = F.when(month_ok, y).otherwise(F.lit(2000))
    safe_m = F.when(month_ok, m).otherwise(F.lit(1))
    return F.coalesce(month_ok & (d <= _days_in_month(safe_y, safe_m)), F.lit(False))


def field_ok(raw: Column, dtype: str) -> Column:
    """Whether one raw field parses as ``dtype``; an empty field always parses.

    Built only from pattern tests and small integer arithmetic, so checking
    a line never pays for building its typed values.
    """
    if dtype == "string":
        return F.lit(True)
    empty = raw == F.lit("")
    if dtype in ("int", "bigint"):
        return F.coalesce(empty | field_value(raw, dtype).isNotNull(), F.lit(False))
    if dtype == "date":
        y, m, d = _date_parts(raw)
        return F.when(empty, F.lit(True)).when(raw.rlike(_DATE_PATTERN), _real_day(y, m, d)).otherwise(F.lit(False))
    if dtype == "timestamp_ntz":
        y, m, d = _date_parts(raw)
        time_ok = (F.length(raw) == 10) | (
            (F.substring(raw, 12, 2).try_cast("int") < 24)
            & (F.substring(raw, 15, 2).try_cast("int") < 60)
            & (F.substring(raw, 18, 2).try_cast("int") < 60)
        )
        return (
            F.when(empty, F.lit(True))
            .when(raw.rlike(_TIMESTAMP_PATTERN), _real_day(y, m, d) & time_ok)
            .otherwise(F.lit(False))
        )
    raise ValueError(f"unsupported extract column type: {dtype}")


def field_value(raw: Column, dtype: str) -> Column:
    """Typed value of one raw field that :func:`field_ok` accepted (NULL when empty).

    Never raises: anything that would not parse gives NULL.
    """
    empty = raw == F.lit("")
    if dtype == "string":
        return F.when(~empty, raw)
    if dtype in ("int", "bigint"):
        return F.when(raw.rlike(_INT_PATTERN), raw.try_cast(dtype))
    if dtype == "date":
        y, m, d = _date_parts(raw)
        real = ~empty & raw.rlike(_DATE_PATTERN) & _real_day(y, m, d)
        return F.when(real, F.make_date(F.when(real, y).otherwise(2000), F.when(real, m).otherwise(1), F.when(real, d).otherwise(1)))
    if dtype == "timestamp_ntz":
        y, m, d = _date_parts(raw)
        with_time = F.length(raw) > 10
        hour = F.when(with_time, F.substring(raw, 12, 2).try_cast("int")).otherwise(F.lit(0))
        minute = F.when(with_time, F.substring(raw, 15, 2).try_cast("int")).otherwise(F.lit(0))
        second = F.when(with_time, F.substring(raw, 18, 2).try_cast("int")).otherwise(F.lit(0))
        return F.when(
            ~empty & raw.rlike(_TIMESTAMP_PATTERN) & _real_day(y, m, d) & (second < 60),
            F.try_make_timestamp_ntz(y, m, d, hour, minute, second.cast("decimal(8,6)")),
        )
    raise ValueError(f"unsupported extract column type: {dtype}")


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def table_of(file_name: Column | str = "file_name") -> Column:
    """Bronze table that receives a file, from its source folder; NULL if none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    out = None
    for spec in EXTRACT_FOLDERS:
        cond = c.startswith(F.lit(spec.prefix))
        out = F.when(cond, F.lit(spec.table)) if out is None else out.when(cond, F.lit(spec.table))
    return out


def _with_values(split: DataFrame, table: str) -> tuple[DataFrame, Column]:
    """``split`` with the typed values ``_v0, _v1, ...`` of its fields ``_f``, and whether all of them parse.

    A field parses if it is empty or has a value, so each value is worked out once for both uses.
    """
    columns = EXTRACT_BY_TABLE[table].columns
    raw = [F.try_element_at(F.col("_f"), F.lit(i + 1)) for i in range(len(columns))]
    values = {f"_v{i}": field_value(r, dtype).cast(dtype) for i, (r, (_, dtype)) in enumerate(zip(raw, columns, strict=True))}
    ok = reduce(and_, ((r == F.lit("")) | F.col(f"_v{i}").isNotNull() for i, r in enumerate(raw) if columns[i][1] != "string"), F.lit(True))
    return split.withColumns(values), ok


def parse_extract(lines: DataFrame, table: str, keep_source: bool = True, keep_received: bool = False) -> DataFrame:
    """Typed rows of one bronze table from the raw lines of its extract folder.

    Returns ``file_name, line_no`` (when ``keep_source``), ``received_at``
    (when ``keep_received``) and the declared columns, one row per data line
    that parses.  Resent files count like any other file.
    """
    spec = EXTRACT_BY_TABLE[table]
    text = line_text(F.col("line"))
    source = ["file_name", "line_no"] + (["received_at"] if keep_received else [])
    selected = lines.where(F.col("file_name").startswith(F.lit(spec.prefix))).select(
        *source, text.alias("_text")
    )
    fields = _fields(F.col("_text"))
    staged = selected.where(is_data_line(F.col("line_no"), F.col("_text"))).select(
        *source, fields.alias("_f")
    )
    valued, ok = _with_values(staged, table)
    typed = [F.col(f"_v{i}").alias(name) for i, (name, _) in enumerate(spec.columns)]
    # Each line yields its typed row only when it parses.  The row is built
    # in one projection and emitted through ``inline``, so the split fields
    # are computed once per line (a filter on the same test would repeat the
    # split for every field it reads).
    row = F.when(ok & (F.size("_f") == spec.field_count), F.array(F.struct(*typed)))
    out = valued.select(*source, F.inline(row))
    if not keep_source:
        out = out.drop("file_name", "line_no")
    return out


def of_table(table: str) -> Column:
    """Whether a line's file lies in the extract folder of ``table``."""
    return F.col("file_name").startswith(F.lit(EXTRACT_BY_TABLE[table].prefix))


def classified_fields(lines: DataFrame, table: str) -> DataFrame:
    """Header and data lines read as lines of ``table``, with their typed fields and reject reason.

    Returns the columns of ``lines``, ``reason`` (NULL for lines that parse and for headers) and the
    declared columns.  Only lines without a reason hold a row.  Each line is split once.
    """
    spec = EXTRACT_BY_TABLE[table]
    data = lines.where((F.col("line_no") == 1) | (F.trim(line_text(F.col("line"))) != F.lit("")))
    split = data.withColumn("_f", _fields(line_text(F.col("line"))))
    valued, ok = _with_values(split, table)
    reason = F.when(F.size("_f") != spec.field_count, F.lit(FIELD_COUNT)).when(~ok, F.lit(BAD_VALUE))
    typed = [F.col(f"_v{i}").alias(name) for i, (name, _) in enumerate(spec.columns)]
    return valued.select(*lines.columns, F.when(F.col("line_no") != 1, reason).alias("reason"), *typed)


def _typed_positions() -> list[tuple[int, str]]:
    """Distinct (field position, type) pairs that some extract folder must validate."""
    return sorted({(i, dtype) for spec in EXTRACT_FOLDERS for i, (_, dtype) in enumerate(spec.columns) if dtype != "string"})


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its table, whether it is a data line, and its reject reason.

    Columns: ``file_name, received_at, line_no, line, table_name, is_data,
    reason`` (``reason`` NULL for lines that parse or are not data lines).
    Each distinct (position, type) check is computed once per line as a
    flag; a folder's verdict combines the flags of its own fields, which
    keeps the generated code small whatever the number of folders.
    """
    text = line_text(F.col("line"))
    staged = lines.select(
        "file_name",
        "received_at",
        "line_no",
        "line",
        table_of("file_name").alias("table_name"),
        text.alias("_text"),
    ).withColumn("_f", _fields(F.col("_text")))
    positions = _typed_positions()
    flags = staged.select(
        "file_name",
        "received_at",
        "line_no",
        "line",
        "table_name",
        is_data_line(F.col("line_no"), F.col("_text")).alias("is_data"),
        F.size("_f").alias("_n"),
        *[field_ok(F.try_element_at(F.col("_f"), F.lit(i + 1)), d).alias(f"_ok{i}_{d}") for i, d in positions],
    )
    reason = None
    for spec in EXTRACT_FOLDERS:
        ok = F.lit(True)
        for i, (_, dtype) in enumerate(spec.columns):
            if dtype != "string":
                ok = ok & F.col(f"_ok{i}_{dtype}")
        verdict = F.when(F.col("_n") != spec.field_count, F.lit(FIELD_COUNT)).when(~ok, F.lit(BAD_VALUE))
        cond = F.col("table_name") == F.lit(spec.table)
        reason = F.when(cond, verdict) if reason is None else reason.when(cond, verdict)
    return flags.select(
        "file_name",
        "received_at",
        "line_no",
        "line",
        "table_name",
        "is_data",
        F.when(F.col("is_data"), reason).alias("reason"),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail their table's declared schema, with the reason.

    Columns: ``file_name, line_no, table_name, line, reason``; the line is
    kept exactly as stored.
    """
    c = classify_lines(lines)
    # Emitted through ``inline`` rather than filtered, so the checks are not
    # copied into a filter condition (see :func:`parse_extract`).
    row = F.when(
        F.col("reason").isNotNull(),
        F.array(F.struct("file_name", "line_no", "table_name", "line", "reason")),
    )
    return c.select(F.inline(row))


def arrival_report(lines: DataFrame) -> DataFrame:
    """One row per dropped file: table, arrival time, total, data and rejected line counts."""
    c = classify_lines(lines)
    return c.groupBy("file_name", "table_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_data")).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files sent again with the same content as an earlier file of the same folder.

    Two files are copies when they sit in the same folder and hold exactly
    the same set of ``(line_no, line)`` pairs.  Files are grouped by an
    order-independent fingerprint of their lines (two 64-bit XOR hashes and
    the line count), computed by one aggregation; each candidate is then
    verified line by line against its group's first file (earliest
    ``received_at``, then smallest name), so a hash collision cannot report a
    false copy.  Only (file, first file) pairs are compared, never all pairs.

    Columns: ``file_name, first_file, received_at``.
    """
    folder = F.regexp_extract(F.col("file_name"), r"\A(.*)/[^/]*\z", 1)
    per_file = (
        lines.select(
            "file_name",
            "received_at",
            folder.alias("folder"),
            F.xxhash64("line_no", "line").alias("_h1"),
            F.xxhash64("line", "line_no", F.lit("fingerprint")).alias("_h2"),
        )
        .groupBy("file_name", "folder")
        .agg(
            F.min("received_at").alias("received_at"),
            F.bit_xor("_h1").alias("fp1"),
            F.bit_xor("_h2").alias("fp2"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    first_of_group = per_file.groupBy("folder", "fp1", "fp2", "n_lines").agg(
        F.min(F.struct("received_at", "file_name")).getField("file_name").alias("first_file")
    )
    candidates = per_file.join(first_of_group, ["folder", "fp1", "fp2", "n_lines"]).where(
        F.col("file_name") != F.col("first_file")
    )
    cand_lines = lines.select("file_name", "line_no", "line").join(
        candidates.select("file_name", "first_file"), "file_name"
    )
    # Only the first files of candidate groups are needed on this side; the
    # semi-join keeps the verification from reading every line of every file.
    firsts = candidates.select(F.col("first_file").alias("file_name")).distinct()
    first_lines = lines.join(firsts, "file_name", "left_semi").select(
        F.col("file_name").alias("first_file"), F.col("line_no"), F.col("line")
    )
    matched = (
        cand_lines.join(first_lines, ["first_file", "line_no", "line"])
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return (
        candidates.join(matched, "file_name")
        .where(F.col("matched") == F.col("n_lines"))
        .select("file_name", "first_file", "received_at")
    )
