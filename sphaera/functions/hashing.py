"""Deterministic, partitioning-independent pseudo-random values from MD5.

Every random choice in the workload (shuffles, configuration draws, bracket
assignment) is a function of a tag and a key, so results never depend on
partitioning, task order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def md5_key(prefix: str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``prefix`` followed by the decimal text of ``key``."""
    return F.md5(F.concat(F.lit(prefix), _text(key)))


def uniform(tag: str, key: Column | str) -> Column:
    """u(tag, k): the first 8 hex digits of md5(tag || ':' || k) over 2^32, in [0, 1)."""
    digest = F.md5(F.concat(F.lit(tag + ":"), _text(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def hex_bucket(digest: Column, digits: int = 4) -> Column:
    """Integer value of the leading hex digits of a digest: an order-preserving coarse bucket."""
    return F.conv(F.substring(digest, 1, digits), 16, 10).cast("int")


def uniform_sql(tag: str, key_sql: str) -> str:
    """DuckDB form of :func:`uniform`, for reference SQL statements."""
    return f"(('0x' || substr(md5('{tag}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
