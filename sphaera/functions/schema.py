"""Feature sets of the workload and how their columns are named.

A sample row carries its features in set-specific columns: angular sets use
zen, azi and ufac; Cartesian sets x, y, z and ufac; the others an ``sph``
array. Jobs work on one ``features`` array per row, in the order below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature columns per feature set, in model-input order.
FEATURE_COLUMNS: dict[str, list[str]] = {
    "X3": ["zen", "azi", "ufac"],
    "X4": ["x", "y", "z", "ufac"],
    "X1": [f"sph_{i}" for i in range(5)],
    "X2": [f"sph_{i}" for i in range(6)],
    "F-din": [f"sph_{i}" for i in range(8)],
}
FEATURE_SETS = ["X1", "X2", "X3", "X4", "F-din"]
SPH_WIDTH = {"X1": 5, "X2": 6, "F-din": 8}
TARGET = "f_1"
MAX_WIDTH = max(len(v) for v in FEATURE_COLUMNS.values())


def input_width(dataset: Column | str) -> Column:
    """Feature count of a feature set, null for an unknown label."""
    dataset = F.col(dataset) if isinstance(dataset, str) else dataset
    expr = None
    for name, cols in FEATURE_COLUMNS.items():
        expr = (F.when(dataset == name, F.lit(len(cols))) if expr is None else expr.when(dataset == name, F.lit(len(cols))))
    return expr.cast("int")


def feature_array(dataset: Column | str = "dataset") -> Column:
    """The features of a sample row as one array<double>, in model-input order."""
    dataset = F.col(dataset) if isinstance(dataset, str) else dataset
    return (
        F.when(dataset == "X3", F.array("zen", "azi", "ufac"))
        .when(dataset == "X4", F.array("x", "y", "z", "ufac"))
        .otherwise(F.col("sph"))
    )


def column_name(dataset: Column | str, index: Column | str) -> Column:
    """Name of feature ``index`` (0-based) of a feature set; the index after the last feature is the target."""
    dataset = F.col(dataset) if isinstance(dataset, str) else dataset
    index = F.col(index) if isinstance(index, str) else index
    expr = None
    for name, cols in FEATURE_COLUMNS.items():
        names = F.array(*[F.lit(c) for c in cols + [TARGET]])
        branch = F.element_at(names, index + 1)
        expr = F.when(dataset == name, branch) if expr is None else expr.when(dataset == name, branch)
    return expr
