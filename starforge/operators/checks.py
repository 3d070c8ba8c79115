"""Data-quality check operators.

Row-level checks come in two forms: a predicate (a ``Column`` that is true on
a failing row) and a DataFrame of the failing rows.  The predicates let many
checks on one table be counted in a single scan (:func:`count_failures`).
Profiles and key checks aggregate with map-side partial aggregation, so a
value held by a large share of the rows does not overload one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.cleanse import decimal_length, untrimmed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v):
    if isinstance(v, str):
        try:
            return F.lit(_dt.date.fromisoformat(v))
        except ValueError:
            return F.lit(v)
    return v if isinstance(v, Column) else F.lit(v)


# ---------------------------------------------------------------- predicates


def is_missing_or_negative(c: Column | str) -> Column:
    """NULL or below zero; zero passes."""
    c = _col(c)
    return c.isNull() | (c < 0)


def is_after_any(earlier: Column | str, laters: Sequence[Column | str]) -> Column:
    """``earlier`` later than any of ``laters``; comparisons with NULL never flag."""
    e = _col(earlier)
    cond = F.lit(False)
    for later in laters:
        cond = cond | F.coalesce(e > _col(later), F.lit(False))
    return cond


def is_implausible_int_date(c: Column | str, lo: int = 19000101, hi: int = 20260303) -> Column:
    """``yyyyMMdd`` integer that is not positive, not 8 characters, or out of bounds.

    Calendar validity is not tested.  NULL never flags.
    """
    c = _col(c)
    return F.coalesce((c <= 0) | (decimal_length(c) != 8) | (c > hi) | (c < lo), F.lit(False))


def has_bad_length(c: Column | str, length: int = 8) -> Column:
    """Decimal text of an integer not ``length`` characters long; NULL never flags."""
    return F.coalesce(decimal_length(c) != length, F.lit(False))


def is_negative(c: Column | str) -> Column:
    """Below zero; NULL never flags."""
    return F.coalesce(_col(c) < 0, F.lit(False))


def is_outside(c: Column | str, lo=None, hi=None) -> Column:
    """Before ``lo`` or after ``hi`` (either bound optional); NULL never flags."""
    c = _col(c)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < _lit(lo))
    if hi is not None:
        cond = cond | (c > _lit(hi))
    return F.coalesce(cond, F.lit(False))


def measures_inconsistent(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Amount differs from quantity x price (no absolute value), or any of the three is NULL or not positive."""
    a, q, p = _col(amount).cast("long"), _col(qty).cast("long"), _col(price).cast("long")
    bad = (a != q * p) | a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
    return F.coalesce(bad, F.lit(True))


def matches_pattern(c: Column | str, pattern: str) -> Column:
    """SQL ``LIKE`` match; NULL never flags."""
    return F.coalesce(_col(c).like(pattern), F.lit(False))


# ---------------------------------------------------------------- row checks


def check_primary_key(df: DataFrame, keys: Sequence[str], flag_null: bool = True, count_col: str = "row_count") -> DataFrame:
    """Keys occurring more than once, with their row counts.

    All NULL keys form one group.  With ``flag_null`` the NULL group is
    reported whatever its size.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    cond = F.col(count_col) > 1
    if flag_null:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        cond = cond | any_null
    return counted.where(cond)


def _long_form(df: DataFrame, cols: Sequence[str], name_prefix: str = "") -> DataFrame:
    """One row per (row, column): ``column_name, value`` (values cast to string)."""
    pairs = [F.struct(F.lit(f"{name_prefix}{c}").alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def profile_domain(df: DataFrame, cols: Sequence[str], name_prefix: str = "") -> DataFrame:
    """Distinct values per column, NULL included: ``column_name, value``; one scan for all columns."""
    return _long_form(df, cols, name_prefix).distinct()


def check_whitespace(df: DataFrame, cols: Sequence[str], name_prefix: str = "") -> DataFrame:
    """Values with leading or trailing ASCII spaces: ``column_name, value, row_count``."""
    return (
        _long_form(df, cols, name_prefix)
        .where(untrimmed(F.col("value")))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or negative."""
    return df.where(is_missing_or_negative(col))


def check_date_order(df: DataFrame, earlier: str, laters: Sequence[str]) -> DataFrame:
    """Rows where ``earlier`` falls after any of ``laters``."""
    return df.where(is_after_any(earlier, laters))


def check_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20260303) -> DataFrame:
    """Implausible ``yyyyMMdd`` values of ``col``, with 0 shown as NULL."""
    return df.where(is_implausible_int_date(col, lo, hi)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def check_date_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``col`` lies before ``lo`` or after ``hi``."""
    return df.where(is_outside(col, lo, hi))


def check_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Rows whose amount, quantity and price disagree or are missing or not positive."""
    return df.where(measures_inconsistent(amount, qty, price))


def order_findings(df: DataFrame, by: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Sort findings ascending, NULLs first, then keep the listed columns."""
    out = df.orderBy(*[F.col(c).asc_nulls_first() for c in by])
    return out.select(*keep) if keep is not None else out


def preview_mapping(df: DataFrame, col: str, rule: Callable[[Column], Column]) -> DataFrame:
    """Distinct ``(raw, clean)`` pairs, to review a standardisation rule before loading."""
    return df.select(F.col(col).alias("raw"), rule(F.col(col)).alias("clean")).distinct()


def check_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` still matches a forbidden ``LIKE`` pattern."""
    return df.where(matches_pattern(col, pattern))


def count_failures(df: DataFrame, checks: Mapping[str, Column], total_col: str = "total_rows") -> DataFrame:
    """Count the failing rows of many predicates and the total rows in one scan.

    Returns a one-row DataFrame with one column per check plus ``total_col``.
    """
    aggs = [F.count_if(pred).alias(name) for name, pred in checks.items()]
    return df.agg(*aggs, F.count(F.lit(1)).alias(total_col))
