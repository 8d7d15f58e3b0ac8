"""Null, NaN and number-text handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column | str) -> Column:
    """True when the value is a finite double; null and NaN give false.

    Spark orders NaN above every number, so ``abs(x) < inf`` is false for NaN.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def all_finite(arr: Column | str) -> Column:
    """True when an array is non-null and every element is finite."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.coalesce(arr.isNotNull() & F.forall(arr, lambda v: F.coalesce(F.abs(v) < F.lit(INF), F.lit(False))), F.lit(False))


def is_missing(c: Column | str) -> Column:
    """Null or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def parse_double(text: Column | str) -> Column:
    """A number written as text, after trimming white space; unreadable text gives null.

    ``nan`` and infinities read as NaN/inf, so callers test the result with ``is_finite``.
    """
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(text, r"^\s+|\s+$", "")
    return cleaned.try_cast("double")


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or null."""
    return F.try_divide(a, b)
