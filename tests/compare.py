"""Comparing a Spark result with a DuckDB statement of the same result, row by row via Arrow."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:+030.12f}") if isinstance(v, (int, float)) and not isinstance(v, bool)
                 else (1, str(v)) for v in row)


def rows_of(table, cols: list[str]) -> list[tuple]:
    data = table.select(cols).to_pylist()
    return [tuple(_norm(r[c]) for c in cols) for r in data]


def assert_same(spark_df, expected_arrow, key: list[str], rel: float = 1e-6, abs_: float = 1e-9) -> None:
    """Rows equal by key, all columns of the Spark result, floats within tolerance."""
    left = spark_df.toArrow()
    right = expected_arrow.to_arrow_table() if hasattr(expected_arrow, "to_arrow_table") else expected_arrow
    cols = list(left.column_names)
    missing = [c for c in cols if c not in right.column_names]
    assert not missing, f"reference lacks columns {missing}"
    assert left.num_rows == right.num_rows, f"row count {left.num_rows} != reference {right.num_rows}"
    idx = [cols.index(k) for k in key]
    lrows = sorted(rows_of(left, cols), key=lambda r: _sort_key([r[i] for i in idx]))
    rrows = sorted(rows_of(right, cols), key=lambda r: _sort_key([r[i] for i in idx]))
    for lr, rr in zip(lrows, rrows):
        for c, a, b in zip(cols, lr, rr):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in row {lr}"


def run_duckdb(folder: str, sql: str):
    """Run one statement over copies of the tables in ``folder``; returns an Arrow table.

    Tables are loaded first, since DuckDB fails now and then with an internal
    error when one statement scans the same Parquet file many times. Another, in
    its cache of dictionaries, comes up only with several threads.
    """
    import duckdb

    from sphaera.tables import TABLES

    with duckdb.connect() as con:
        con.execute("SET TimeZone = 'UTC'")
        con.execute("SET threads = 1")
        for t in TABLES:
            if t in sql:
                con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con.execute(sql).to_arrow_table()
