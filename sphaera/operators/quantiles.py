"""Exact and approximate quantiles per group.

Exact quantiles use linear interpolation between order statistics at
position p·(n − 1). An approximate sketch brackets each target rank between
two values. The distinct values inside a bracket are then counted, a fraction
of about 8/accuracy of the group or fewer when values repeat, and the order
statistics are read off the counts. One method serves groups of every size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sphaera.session import new_run_dir
from sphaera.tables import materialize


def _interp_name(p: float) -> str:
    return "q" + format(p, ".6g").replace(".", "_").replace("-", "m")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per group: ``n`` and one column per probability.

    ``value`` must hold no null or NaN. Results equal linear interpolation at
    p·(n − 1), whatever the ``accuracy`` of the sketch: a finer one counts fewer values,
    but every task sends one for each group. Groups are few, rows may be many: brackets
    and the counts outside them are written once, as several later steps read them.
    """
    group_cols = list(group_cols)
    probs = [float(p) for p in probs]
    names = list(names) if names else [_interp_name(p) for p in probs]
    delta = 4.0 / accuracy
    edges = [e for p in probs for e in (max(0.0, p - delta), min(1.0, p + delta))]
    out = new_run_dir(df.sparkSession, "quantiles")
    brackets = F.broadcast(materialize(df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, edges, accuracy).alias("_b")
    ), f"{out}/brackets"))
    v = F.col(value)
    rows = df.select(*group_cols, value).join(brackets, group_cols)
    lo, hi = [F.col("_b")[2 * i] for i in range(len(probs))], [F.col("_b")[2 * i + 1] for i in range(len(probs))]
    # The nearest value on either side of a bracket covers ranks that the sketch rounds out of it.
    outside = rows.groupBy(*group_cols, "n").agg(*[a for i in range(len(probs)) for a in (
        F.count_if(v < lo[i]).alias(f"_below{i}"), F.max(F.when(v < lo[i], v)).alias(f"_prev{i}"),
        F.min(F.when(v > hi[i], v)).alias(f"_next{i}"),
    )])
    outside = materialize(outside, f"{out}/outside")
    inside = F.filter(F.array(*[F.when((v >= lo[i]) & (v <= hi[i]), F.lit(i)) for i in range(len(probs))]), lambda i: i.isNotNull())
    counts = rows.select(*group_cols, v.alias("_v"), F.explode(inside).alias("_i")).groupBy(*group_cols, "_i", "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    before = Window.partitionBy(*group_cols, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0))).join(F.broadcast(outside), group_cols)
    picks = []
    for i, p in enumerate(probs):
        k = F.floor(F.lit(p) * (F.col("n") - 1)) - F.col(f"_below{i}")
        for step in (0, 1):
            here = (F.col("_i") == i) & (F.col("_start") <= k + step) & (k + step < F.col("_start") + F.col("_c"))
            picks.append(F.max(F.when(here, F.col("_v"))).alias(f"_at{i}_{step}"))
    picked = ranked.groupBy(*group_cols).agg(*picks).join(F.broadcast(outside), group_cols)
    cols = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        k = F.floor(pos)
        low = F.coalesce(F.when(k < F.col(f"_below{i}"), F.col(f"_prev{i}")), F.col(f"_at{i}_0"), F.col(f"_next{i}"))
        high = F.coalesce(F.col(f"_at{i}_1"), F.col(f"_next{i}"), low)
        cols.append((low + (pos - k) * (high - low)).alias(names[i]))
    return picked.select(*group_cols, "n", *cols)


def kth_smallest(df: DataFrame, group_cols: Sequence[str], value: str, k: Callable[[Column], Column]) -> DataFrame:
    """One row per group: ``n``, and the ``k(n)``-th smallest ``value`` (from 1), null when there are fewer.

    Values must be numbers of at least 0. They are counted in steps of a fiftieth of
    their logarithm; only those in the step that holds the rank are ordered. ``df`` is
    read twice and never stored, so values that can be computed again need no space.
    """
    group_cols = list(group_cols)
    stepped = df.select(*group_cols, value, F.coalesce(F.floor(F.log(value) * 50), F.lit(-1_000_000)).alias("_step"))
    groups = Window.partitionBy(*group_cols)
    lower = Window.unboundedPreceding, -1
    steps = materialize(stepped.groupBy(*group_cols, "_step").agg(F.count(F.lit(1)).alias("_c")), new_run_dir(df.sparkSession, "steps"))
    counts = steps.select(
        "*", F.sum("_c").over(groups).alias("n"), F.coalesce(F.sum("_c").over(groups.orderBy("_step").rowsBetween(*lower)), F.lit(0)).alias("_before")
    )
    rank = k(F.col("n")) - F.col("_before")
    held = counts.where((rank >= 1) & (rank <= F.col("_c"))).select(*group_cols, "_step", rank.alias("_rank"))
    inside = stepped.join(F.broadcast(held), [*group_cols, "_step"]).groupBy(*group_cols, "_rank", value).agg(F.count(F.lit(1)).alias("_c"))
    before = F.coalesce(F.sum("_c").over(groups.orderBy(value).rowsBetween(*lower)), F.lit(0))
    # A value computed again may differ in its last bit and so leave the step: the rank then is that of the largest value left.
    inside = inside.withColumns({"_before": before, "_rank": F.least("_rank", F.sum("_c").over(groups))})
    found = inside.where("_before < _rank and _rank <= _before + _c").select(*group_cols, value)
    return counts.select(*group_cols, "n").distinct().join(found, group_cols, "left")


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group: ``n`` and approximate quantiles, each an actual value of the group.

    The rank error is at most n/accuracy, from Spark's streaming quantile sketch.
    """
    group_cols = list(group_cols)
    probs = [float(p) for p in probs]
    names = list(names) if names else [_interp_name(p) for p in probs]
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("_q")
    ).select(*group_cols, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
