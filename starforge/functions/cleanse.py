"""Column-level cleansing rules.

Every function here returns a ``Column`` built from Spark built-ins, so the
rules stay inside whole-stage code generation and never call Python per row.
Functions that take a DataFrame are plain projections or filters and add no
shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Code tables of the CRM sources: trimmed, upper-cased code -> label.
GENDER_CODES = {"F": "Female", "M": "Male"}
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings: label -> trimmed, upper-cased spellings.
GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}

# ERP country spellings: label -> trimmed, upper-cased spellings.
COUNTRY_SYNONYMS = {"United States": ["US", "USA", "UNITED STATES"], "Germany": ["DE", "GERMANY"]}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def conform_columns(df: DataFrame, mapping: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Select, order and rename source columns to business names."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows that have no business key (any key column NULL)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def code_of(c: Column | str) -> Column:
    """Normalised form of a code for comparison: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a code to its label after trimming and upper-casing.

    Unknown codes and NULL give ``default``.
    """
    code = code_of(c)
    out = None
    for k, v in mapping.items():
        out = F.when(code == F.lit(k), F.lit(v)) if out is None else out.when(code == F.lit(k), F.lit(v))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def decode_rules(rules: Sequence[tuple[Column | str, str, str]], default: str = NOT_AVAILABLE) -> Column:
    """First-match decoding across several columns.

    ``rules`` is an ordered list of ``(column, code, label)``; the first rule
    whose column (trimmed, upper-cased) equals its code gives the label.
    """
    out = None
    for c, k, v in rules:
        cond = code_of(c) == F.lit(k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def normalize_synonyms(
    c: Column | str, groups: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE
) -> Column:
    """Map many spellings to a closed label set; anything else gives ``default``."""
    code = code_of(c)
    out = None
    for label, spellings in groups.items():
        cond = code.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def normalize_open_domain(
    c: Column | str, groups: Mapping[str, Sequence[str]], blank: str = NOT_AVAILABLE
) -> Column:
    """Map known spellings to labels; blank or NULL gives ``blank``; others pass through trimmed."""
    trimmed = F.trim(_col(c))
    code = F.upper(trimmed)
    out = None
    for label, spellings in groups.items():
        cond = code.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    blank_cond = trimmed.isNull() | (trimmed == F.lit(""))
    out = F.when(blank_cond, F.lit(blank)) if out is None else out.when(blank_cond, F.lit(blank))
    return out.otherwise(trimmed)


def category_id_of(product_key: Column | str) -> Column:
    """Category id of a composite product key: characters 1-5, '-' replaced by '_'."""
    return F.replace(F.substring(_col(product_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number_of(product_key: Column | str) -> Column:
    """Product number of a composite product key: characters 7 onward ('' if shorter)."""
    return F.substr(_col(product_key), F.lit(7))


def split_composite_key(df: DataFrame, column: str, category_col: str = "cat_id") -> DataFrame:
    """Split ``CC-SS-number`` keys into a category id column and the product number."""
    return df.withColumn(category_col, category_id_of(column)).withColumn(column, product_number_of(column))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any letter case) if present."""
    c = _col(c)
    return F.when(
        F.upper(F.substring(c, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substr(c, F.lit(len(prefix) + 1)),
    ).otherwise(c)


def strip_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def fill_missing(c: Column | str, value) -> Column:
    """NULL becomes ``value``; other values, negatives included, stay."""
    return F.coalesce(_col(c), F.lit(value))


def timestamp_to_date(c: Column | str) -> Column:
    """Drop the time of day."""
    return F.to_date(_col(c))


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """``yyyyMMdd`` integer to a date.

    NULL, 0, text not 8 characters long (a '-' counts) or a day that does not
    exist gives NULL.  The value appears only a few times in the expression:
    Spark copies it into every filter on the date, and a long one would grow
    beyond what the JVM compiles.  With ``strict`` an 8-character value naming
    no real day raises instead (ANSI mode).
    """
    v = _col(c)
    s = v.cast("string")
    if strict:
        return F.when((F.length(s) == 8) & (v != 0), F.to_date(s, "yyyyMMdd"))
    dashed = F.overlay(F.overlay(s, F.lit("-"), F.lit(7), F.lit(0)), F.lit("-"), F.lit(5), F.lit(0))
    return F.when(v.between(10000000, 99999999), dashed.try_cast("date"))


def null_future_dates(c: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Dates after ``as_of`` become NULL; ``as_of`` itself and old dates stay."""
    c = _col(c)
    return F.when(c <= _lit_date(as_of), c)


def _long(c: Column | str) -> Column:
    return _col(c).cast("long")


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount repaired from quantity and price.

    If the amount is NULL, not positive, or differs from ``qty * |price|`` it
    becomes that product (NULL if either is NULL).  A comparison with NULL is
    unknown, so a positive amount with a NULL quantity or price stays.
    Arithmetic runs in 64 bits and is cast back to ``int``; an amount beyond
    that range stops the load instead of dropping out of every total.
    """
    a, q, p = _long(amount), _long(qty), _long(price)
    expected = q * F.abs(p)
    fix = a.isNull() | (a <= 0) | (a != expected)
    return F.when(fix, expected).otherwise(a).cast("int")


def derived_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price repaired from the source amount.

    If the price is NULL or not positive it becomes ``amount div qty``
    (truncated toward zero; NULL when the amount is NULL or the quantity is
    0 or NULL).  Reads the source amount, never the repaired one.
    """
    a, q, p = _long(amount), _long(qty), _long(price)
    derived = F.call_function("div", a, F.nullif(q, F.lit(0)))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p).cast("int")


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = NOT_AVAILABLE) -> Column:
    """Primary value unless it is ``unknown`` or NULL; then the fallback; then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the open version of each entity (NULL end)."""
    return df.where(F.col(end_col).isNull())


def match_key(c: Column | str) -> Column:
    """Text key as the warehouse joins compare it: case ignored, trailing spaces ignored.

    Leading spaces still count.
    """
    return F.upper(F.rtrim(_col(c)))


def untrimmed(c: Column | str) -> Column:
    """True when the value carries leading or trailing ASCII spaces (NULL is never flagged)."""
    c = _col(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def decimal_length(c: Column | str) -> Column:
    """Length of an integer written as decimal text; a '-' counts."""
    return F.length(_col(c).cast("string"))


def stamp_load_time(df: DataFrame, at: _dt.datetime | None = None, column: str = "dwh_create_date") -> DataFrame:
    """Add the load time to every row: ``at`` if given, else the session's local time now.

    One literal per call, so all rows of a load share one stamp.
    """
    stamp = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return df.withColumn(column, stamp)
