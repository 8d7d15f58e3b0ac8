"""Distributed ranking within groups.

A window ``row_number()`` over a whole group sorts that group in one task,
which fails when one feature set or one model holds a third of all rows.
Here each group is cut into order-preserving buckets: bucket sizes are
counted with a partial aggregate, running offsets are summed over the small
count table, and rows are numbered only within their (group, bucket). The
count table has at most groups × buckets rows, so it is joined back cheaply
(AQE turns the join into a broadcast when its measured size allows).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 0-based ``rank_col`` ordering rows within ``group_cols`` by ``order``.

    ``bucket`` must be monotone in ``order``: a row in a lower bucket always
    sorts before a row in a higher one (a prefix of the sort key, or a value
    range). Only rows of one (group, bucket) ever share a sort.
    """
    group_cols = list(group_cols)
    b = "_rank_bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("_bucket_n"))
    running = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, b, F.coalesce(F.sum("_bucket_n").over(running), F.lit(0)).alias("_bucket_offset"))
    within = Window.partitionBy(*group_cols, b).orderBy(*order)
    return (
        with_bucket.join(offsets, [*group_cols, b])
        .withColumn(rank_col, (F.col("_bucket_offset") + F.row_number().over(within) - F.lit(1)).cast("long"))
        .drop(b, "_bucket_offset")
    )


def value_bucket(value: Column, bounds: Column, max_bounds: int = 4096, inclusive: bool = False) -> Column:
    """Number of sorted ``bounds`` below ``value`` (with ``inclusive``, also those equal to it): a monotone bucket.

    A binary search over the bounds, ceil(log2(max_bounds + 1)) halving steps.
    """
    steps = max(1, math.ceil(math.log2(max_bounds + 1)))
    start = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))

    def halve(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        bound = F.element_at(bounds, mid + 1)
        below = bound <= value if inclusive else bound < value
        return F.when(
            acc["lo"] < acc["hi"],
            F.when(below, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))).otherwise(
                F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
            ),
        ).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)["lo"]


def rank_by_value(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    tie_cols: Sequence[str] = (),
    rank_col: str = "rank",
    n_buckets: int | None = None,
    accuracy: int = 10000,
    rows_per_bucket: int = 20000,
) -> DataFrame:
    """0-based rank of ``value`` ascending within groups, ties broken by ``tie_cols``.

    NaN values rank after all numbers and nulls after NaN. Bucket bounds are
    approximate quantiles of each group's numbers, so buckets are of similar
    size whatever the distribution. A value that many rows share fills several
    bounds; its rows are split further by quantiles of the first tie column,
    which must be numeric. Without ``n_buckets``, the count comes from the
    largest group: about ``rows_per_bucket`` rows each, 8 buckets at least.
    """
    group_cols = list(group_cols)
    v = F.col(value)
    if n_buckets is None:
        largest = df.groupBy(*group_cols).count().agg(F.max("count")).collect()[0][0] or 0
        n_buckets = max(8, math.ceil(largest / rows_per_bucket))
    number = v.isNotNull() & ~F.isnan(v)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(accuracy, 10 * n_buckets)
    quantiles = {"_bounds": F.when(number, v)} | {"_tie_bounds": F.col(c) for c in tie_cols[:1]}
    bounds = df.groupBy(*group_cols).agg(*[F.percentile_approx(c, fractions, accuracy).alias(name) for name, c in quantiles.items()])
    joined = df.join(bounds, group_cols)
    known = {name: F.coalesce(F.col(name), F.array().cast(joined.schema[name].dataType)) for name in quantiles}
    tie = value_bucket(F.col(tie_cols[0]), known["_tie_bounds"], n_buckets) if tie_cols else F.lit(0)
    below = value_bucket(v, known["_bounds"], n_buckets)
    equal = value_bucket(v, known["_bounds"], n_buckets, inclusive=True) - below
    bucket = (
        F.when(v.isNull(), 3 * n_buckets + tie)
        .when(F.isnan(v), 2 * n_buckets + tie)
        .otherwise(2 * below + F.when(equal > 0, 1 + F.floor(tie * equal / n_buckets)).otherwise(0))
    )
    ranked = rank_by_buckets(joined, group_cols, bucket, [v.asc_nulls_last(), *tie_cols], rank_col)
    return ranked.drop(*quantiles)


def running_min(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value: str,
    out_col: str,
    bucket_width: int = 1024,
) -> DataFrame:
    """Running minimum of ``value`` in ``order_col`` order within groups, without sorting a group in one task.

    ``order_col`` is integral; rows are bucketed by ``order_col div bucket_width``.
    Each bucket's minimum is found by a partial aggregate, the minimum of all
    earlier buckets by a window over the small bucket table, and the rest by a
    window within the bucket.
    """
    group_cols = list(group_cols)
    b = F.floor(F.col(order_col) / F.lit(bucket_width)).alias("_b")
    with_b = df.withColumn("_b", b)
    per_bucket = with_b.groupBy(*group_cols, "_b").agg(F.min(value).alias("_bmin"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*group_cols, "_b", F.min("_bmin").over(before).alias("_prefix"))
    within = Window.partitionBy(*group_cols, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_b.join(prefix, [*group_cols, "_b"])
        .withColumn(out_col, F.least(F.min(value).over(within), F.col("_prefix")))
        .drop("_b", "_prefix")
    )
