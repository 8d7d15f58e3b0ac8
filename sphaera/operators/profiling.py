"""Profiles of each split: summary statistics, box-plot statistics and density curves.

These are the tables behind the workload's exploratory plots. All statistics
are grouped by (dataset, split, column); the number of such groups is small
and fixed, while the rows behind them grow with the data, so every step is a
partial aggregate or a join against a group-level table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sphaera.operators.quantiles import exact_quantiles
from sphaera.operators.ranking import value_bucket
from sphaera.operators.scaling import long_values
from sphaera.session import new_run_dir
from sphaera.tables import materialize

GROUP = ["dataset", "split", "column_index", "column_name"]
SQRT_2PI = math.sqrt(2.0 * math.pi)


def describe_splits(raw_rows: DataFrame) -> DataFrame:
    """Count, mean, sample σ, min, quartiles and max of every raw feature and the target per split.

    ``raw_rows`` has sample_id, dataset, split, features, f_1.
    """
    vals = long_values(raw_rows)
    basic = vals.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    q = exact_quantiles(vals, GROUP, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    return basic.join(q, GROUP).select(
        "dataset", "split", "column_name", "n", "mean",
        F.when(F.col("n") >= 2, F.col("_std")).alias("std"),
        "min_value", "q25", "q50", "q75", "max_value",
    )


def box_statistics(vals: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """Quartiles, fences, whiskers and outlier counts per group, and the outlier rows.

    Whiskers sit at the most extreme values within 1.5 IQR of the box, but
    never inside the box. ``vals`` has the group columns, sample_id and value.
    """
    q = exact_quantiles(vals, group, "value", [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *group, "n", "q1", "q2", "q3",
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )
    joined = vals.join(fences, group)
    v = F.col("value")
    inside = joined.groupBy(*group).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_uw"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("n_outliers"),
    )
    stats = fences.join(inside, group).select(
        *group, "n", "q1", "q2", "q3", "lower_fence", "upper_fence",
        F.when(F.col("_lw") > F.col("q1"), F.col("q1")).otherwise(F.col("_lw")).alias("lower_whisker"),
        F.when(F.col("_uw") < F.col("q3"), F.col("q3")).otherwise(F.col("_uw")).alias("upper_whisker"),
        F.col("n_outliers").cast("long"),
    )
    outliers = joined.where((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).select(*group, "sample_id", "value")
    return stats, outliers


def profile_splits(raw_rows: DataFrame, scaled_rows: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Box statistics of every feature and the target per split, in raw and scaled units.

    ``raw_rows``: sample_id, dataset, split, features, f_1. ``scaled_rows``:
    sample_id, dataset, split, features, f_1_scaled. Returns the statistics
    and the outlier rows (sample_id, column, units, value). With ``out_dir``
    the statistics are written there first and the outlier rows are found
    from the written fences, so the quartiles are computed once.
    """
    raw = long_values(raw_rows.drop("campaign")).withColumn("units", F.lit("raw"))
    scaled = long_values(scaled_rows, target="f_1_scaled").withColumn("units", F.lit("scaled"))
    vals = raw.unionByName(scaled)
    if out_dir is not None:  # quartiles, whiskers and outliers each read these values
        vals = materialize(vals, f"{out_dir}/values")
    group = GROUP + ["units"]
    stats, outliers = box_statistics(vals, group)
    if out_dir is not None:
        stats = materialize(stats, f"{out_dir}/box_statistics")
        v = F.col("value")
        outliers = vals.join(stats.select(*group, "lower_fence", "upper_fence"), group).where(
            (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
        ).select(*group, "sample_id", "value")
    out_stats = stats.select(
        "dataset", "split", "column_name", "units", "n", "q1", "q2", "q3",
        "lower_fence", "upper_fence", "lower_whisker", "upper_whisker", "n_outliers",
    )
    out_rows = outliers.select("dataset", "split", "sample_id", F.col("column_name").alias("column"), "units", "value")
    return out_stats, out_rows


def campaign_drift(rows: DataFrame, stats: DataFrame, out_dir: str, buckets: int = 1000) -> DataFrame:
    """How far each campaign's values lie from the training rows of its dataset, per feature and target.

    ``rows``: dataset, campaign, split, features, f_1. ``stats``: the standard
    scaler's statistics. ``distance`` is the largest gap between the two
    cumulative distributions (Kolmogorov-Smirnov), ``mean_shift`` the difference
    of means in training standard deviations. Without training rows both are null.

    A gap can only be largest at a value of the campaign or just below one, so
    no campaign is compared with every training value. Equal values are counted
    first; running counts are summed within value ranges, ``buckets`` per column.
    """
    column = ["dataset", "column_name"]
    train = F.count_if(F.col("split") == "train")
    counts = long_values(rows).groupBy(*column, "campaign", "value").agg(F.count(F.lit(1)).alias("n"), train.alias("t"))
    counts = materialize(counts, f"{out_dir}/value_counts")
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = F.broadcast(counts.groupBy(*column).agg(F.percentile_approx("value", fractions, 10 * buckets).alias("bounds")))
    placed = counts.join(bounds, column).withColumn("bucket", value_bucket(F.col("value"), F.col("bounds"), buckets)).drop("bounds")

    def totals(keys: list[str], n: str) -> DataFrame:
        """Rows of each bucket's group: all of them, and those in lower buckets."""
        group = Window.partitionBy(*keys)
        lower = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        sums = placed.groupBy(*keys, "bucket").agg(F.sum(n).alias("s"))
        return sums.select(*keys, "bucket", F.sum("s").over(group).alias(f"{n}_all"), F.coalesce(F.sum("s").over(lower), F.lit(0)).alias(f"{n}_lower"))

    here = Window.partitionBy(*column, "bucket")
    upto = here.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = Window.partitionBy(*column, "bucket", "campaign").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy(*column, "bucket", "value")
    running = placed.select(
        "*", F.sum("t").over(upto).alias("t_upto"), F.sum("t").over(equal).alias("t_equal"), F.sum("n").over(own).alias("n_upto")
    ).join(totals(column, "t"), [*column, "bucket"]).join(totals([*column, "campaign"], "n"), [*column, "campaign", "bucket"])
    n, t = F.col("n_lower") + F.col("n_upto"), F.col("t_lower") + F.col("t_upto")
    gap = lambda a, b: F.abs(F.try_divide(a, F.col("n_all")) - F.try_divide(b, F.col("t_all")))
    drift = running.groupBy(*column, "campaign").agg(
        F.sum("n").alias("n_rows"), F.max("t_all").alias("n_train"),
        F.max(F.greatest(gap(n, t), gap(n - F.col("n"), t - F.col("t_equal")))).alias("distance"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
    )
    return drift.join(F.broadcast(stats.select(*column, "center", "scale")), column, "left").select(
        "dataset", "campaign", "column_name", "n_rows", "n_train", "distance",
        ((F.col("mean") - F.col("center")) / F.col("scale")).alias("mean_shift"),
    )


def _kde_stats(vals: DataFrame, group: list[str]) -> DataFrame:
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
    )
    return stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "bandwidth", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )


def _kernel_sums(points: int):
    """Counted values to one row per curve: the sum of their kernels at every point of the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("curve").dictionary_encode()
            number = names.indices.to_numpy()
            value, weight = (batch.column(c).to_numpy() for c in ("value", "weight"))
            for i in range(len(names.dictionary)):
                at = np.flatnonzero(number == i)
                curve = names.dictionary[i].as_py()
                low, high, bandwidth = (batch.column(c)[int(at[0])].as_py() for c in ("vmin", "vmax", "bandwidth"))
                x = low + np.arange(points) * (high - low) / (points - 1)
                z = (x[:, None] - value[at]) / bandwidth
                curves[curve] = curves.get(curve, 0.0) + np.exp(-0.5 * z * z) @ weight[at]
        if curves:
            yield pa.RecordBatch.from_pydict({"curve": list(curves), "sums": [s.tolist() for s in curves.values()]})

    return run


def density_curves(scaled_rows: DataFrame, points: int = 200) -> DataFrame:
    """Exact Gaussian kernel density of every scaled feature per dataset and split.

    Each curve is evaluated at ``points`` evenly spaced values over the split's
    own range, with bandwidth σ_sample·n^(−1/5). Equal values are counted first
    and share one kernel, so the cost is distinct values × points. The
    counted values are dealt evenly over tasks, as they are few bytes but much work;
    a task returns one sum per point of each curve.
    """
    vals = long_values(scaled_rows, include_target=False)
    stats = _kde_stats(vals, GROUP).withColumn("curve", F.concat_ws("/", "dataset", "split", "column_index"))
    stats = F.broadcast(materialize(stats, new_run_dir(vals.sparkSession, "density_statistics")))
    counted = vals.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    counted = counted.repartition(int(vals.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    joined = counted.join(stats, GROUP).select("curve", "value", "weight", "vmin", "vmax", "bandwidth")
    parts = joined.mapInArrow(_kernel_sums(points), "curve string, sums array<double>")
    curves = parts.select("curve", F.posexplode("sums").alias("k", "_s")).groupBy("curve", "k").agg(F.sum("_s").alias("_s")).join(stats, "curve")
    return curves.select(
        "dataset", "split", "column_name", "k",
        (F.col("vmin") + F.col("k") * (F.col("vmax") - F.col("vmin")) / F.lit(float(points - 1))).alias("x"),
        (F.col("_s") / (F.col("n") * F.col("bandwidth") * F.lit(SQRT_2PI))).alias("density"),
        "bandwidth",
    )


def approx_density_curves(scaled_rows: DataFrame, points: int = 200, nodes_per_bandwidth: float = 20.0,
                          cutoff: float = 9.0) -> DataFrame:
    """Kernel density curves from linearly binned values, with cost independent of the row count.

    Values are spread onto a fine node grid (spacing at most bandwidth /
    ``nodes_per_bandwidth``) by linear binning, one partial aggregate; each
    occupied node then contributes only to curve points within ``cutoff`` bandwidths.
    The binning error is of order (spacing / bandwidth)² / 8, well under 1% of
    a curve's peak.
    """
    vals = long_values(scaled_rows, include_target=False)
    stats = _kde_stats(vals, GROUP)
    rng = F.col("vmax") - F.col("vmin")
    stats = stats.withColumn(
        "n_nodes",
        F.greatest(F.lit(points), F.ceil(rng / F.col("bandwidth") * F.lit(nodes_per_bandwidth))).cast("long"),
    ).withColumn("node_w", rng / F.col("n_nodes"))
    joined = vals.join(F.broadcast(stats), GROUP)
    t = (F.col("value") - F.col("vmin")) / F.col("node_w")
    j = F.least(F.floor(t), F.col("n_nodes") - 1).cast("long")
    spread = joined.select(*GROUP, j.alias("j"), (t - j).alias("frac")).select(
        *GROUP, F.explode(F.array(
            F.struct(F.col("j").alias("node"), (F.lit(1.0) - F.col("frac")).alias("w")),
            F.struct((F.col("j") + 1).alias("node"), F.col("frac").alias("w")),
        )).alias("p")
    ).select(*GROUP, "p.node", "p.w")
    nodes = spread.groupBy(*GROUP, "node").agg(F.sum("w").alias("c")).where(F.col("c") > 0)
    nodes = nodes.join(F.broadcast(stats), GROUP)
    g = F.col("vmin") + F.col("node") * F.col("node_w")
    dx = rng / F.lit(float(points - 1))
    k_lo = F.greatest(F.lit(0), F.ceil((g - cutoff * F.col("bandwidth") - F.col("vmin")) / dx)).cast("int")
    k_hi = F.least(F.lit(points - 1), F.floor((g + cutoff * F.col("bandwidth") - F.col("vmin")) / dx)).cast("int")
    pairs = nodes.where(k_lo <= k_hi).select(
        *GROUP, "c", "vmin", "vmax", "bandwidth", g.alias("g"), F.explode(F.sequence(k_lo, k_hi)).alias("k")
    )
    z = (F.col("vmin") + F.col("k") * dx - F.col("g")) / F.col("bandwidth")
    partial = pairs.groupBy(*GROUP, "k").agg(
        F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("_s")
    )
    grid = stats.select(*GROUP, "n", "vmin", "vmax", "bandwidth", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    out = grid.join(partial, GROUP + ["k"], "left")
    steps = float(points - 1)
    return out.select(
        "dataset", "split", "column_name", F.col("k").cast("int"),
        (F.col("vmin") + F.col("k") * (F.col("vmax") - F.col("vmin")) / F.lit(steps)).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("n") * F.col("bandwidth") * F.lit(SQRT_2PI))).alias("density"),
        "bandwidth",
    )
