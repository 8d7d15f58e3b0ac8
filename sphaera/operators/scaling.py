"""Fitting and applying per-column scalers.

Statistics are fitted on the training split only, per feature set and
column, and applied to every split. A fitted scaler is a small table
``(dataset, column_index, column_name, method, center, scale, lambda)``;
its size is bounded by feature sets × columns, so it is broadcast into the
row projection.

Methods: ``standard`` (mean, population σ), ``minmax`` (min, max − min),
``robust`` (median, interquartile range), ``power`` (Yeo-Johnson with
maximum-likelihood λ, then standard), and ``none`` (identity). A zero scale
becomes 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.functions.schema import MAX_WIDTH, column_name, feature_array
from sphaera.operators.quantiles import approx_quantiles, exact_quantiles
from sphaera.session import new_run_dir
from sphaera.tables import materialize

METHODS = ("standard", "minmax", "robust", "power", "none")


def with_features(clean: DataFrame) -> DataFrame:
    """Clean samples with one ``features`` array<double> in model-input order."""
    return clean.withColumn("features", feature_array("dataset"))


def long_values(rows: DataFrame, include_target: bool = True, features: str = "features", target: str = "f_1") -> DataFrame:
    """One row per (sample, column): column_index, column_name, value and those of dataset, campaign, split, sample_id that exist.

    The target gets the index after the last feature.
    """
    arr = F.concat(F.col(features), F.array(F.col(target))) if include_target else F.col(features)
    cols = [c for c in ("sample_id", "dataset", "campaign", "split") if c in rows.columns]
    exploded = rows.select(*cols, F.posexplode(arr).alias("column_index", "value"))
    return exploded.withColumn("column_name", column_name("dataset", "column_index")).withColumn(
        "column_index", F.col("column_index").cast("int")
    )


def _wide_stats(train: DataFrame, agg_fns: dict[str, callable]) -> DataFrame:
    """Aggregate each array position (and the target) per dataset in one pass, then unpivot."""
    aggs = []
    for i in range(MAX_WIDTH + 1):
        v = F.col("f_1") if i == MAX_WIDTH else F.get(F.col("features"), i)
        for name, fn in agg_fns.items():
            aggs.append(fn(v).alias(f"{name}_{i}"))
    wide = train.groupBy("dataset").agg(F.max(F.size("features")).alias("_width"), *aggs)
    structs = []
    for i in range(MAX_WIDTH + 1):
        idx = F.col("_width") if i == MAX_WIDTH else F.lit(i)
        structs.append(F.struct(idx.alias("column_index"), *[F.col(f"{n}_{i}").alias(n) for n in agg_fns]))
    return (
        wide.select("dataset", "_width", F.explode(F.array(*structs)).alias("s"))
        .where(F.col("s.column_index") <= F.col("_width"))
        .select("dataset", "s.*")
    )


def _finish(stats: DataFrame, method: str, center: Column, scale: Column, lam: Column | None = None) -> DataFrame:
    scale = F.when((scale == 0) | scale.isNull(), F.lit(1.0)).otherwise(scale)
    return stats.select(
        "dataset",
        F.col("column_index").cast("int"),
        column_name("dataset", "column_index").alias("column_name"),
        F.lit(method).alias("method"),
        center.cast("double").alias("center"),
        scale.cast("double").alias("scale"),
        (lam if lam is not None else F.lit(None)).cast("double").alias("lambda"),
    )


def _train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train") if "split" in rows.columns else rows


def _drop_target_overlap(stats: DataFrame) -> DataFrame:
    # Positions past a narrower set's width hold only nulls; drop those rows.
    return stats.where(F.col("count").isNotNull() & (F.col("count") > 0)) if "count" in stats.columns else stats


def fit_standard(rows: DataFrame) -> DataFrame:
    """Mean and population standard deviation per dataset and column, over training rows."""
    stats = _wide_stats(_train_rows(rows), {"count": F.count, "mean": F.avg, "std": F.stddev_pop})
    stats = _drop_target_overlap(stats)
    return _finish(stats, "standard", F.col("mean"), F.col("std"))


def fit_minmax(rows: DataFrame) -> DataFrame:
    """Minimum and range per dataset and column, over training rows."""
    stats = _drop_target_overlap(_wide_stats(_train_rows(rows), {"count": F.count, "min": F.min, "max": F.max}))
    return _finish(stats, "minmax", F.col("min"), F.col("max") - F.col("min"))


def fit_robust(rows: DataFrame) -> DataFrame:
    """Median and interquartile range (linear interpolation), per dataset and column, over training rows."""
    vals = long_values(_train_rows(rows))
    q = exact_quantiles(vals, ["dataset", "column_index"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return _finish(q, "robust", F.col("q50"), F.col("q75") - F.col("q25"))


def fit_robust_approx(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Robust statistics from approximate quantiles: each an actual value with rank error ≤ n/accuracy."""
    vals = long_values(_train_rows(rows))
    q = approx_quantiles(vals, ["dataset", "column_index"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], accuracy)
    scale = F.col("q75") - F.col("q25")
    return q.select(
        "dataset",
        column_name("dataset", "column_index").alias("column_name"),
        F.col("q25").alias("q25"),
        F.col("q50").alias("center"),
        F.col("q75").alias("q75"),
        F.when(scale == 0, F.lit(1.0)).otherwise(scale).alias("scale"),
    )


# Yeo-Johnson -------------------------------------------------------------------------


def yeo_johnson(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform ψ_λ(x), with the log forms at λ = 0 and λ = 2."""
    eps = F.lit(1e-12)
    pos = F.when(F.abs(lam) < eps, F.log1p(x)).otherwise(F.expm1(lam * F.log1p(x)) / lam)
    two_minus = F.lit(2.0) - lam
    neg = F.when(F.abs(two_minus) < eps, -F.log1p(-x)).otherwise(-F.expm1(two_minus * F.log1p(-x)) / two_minus)
    return F.when(x >= 0, pos).otherwise(neg)


def inverse_yeo_johnson(y: Column, lam: Column) -> Column:
    """Inverse of :func:`yeo_johnson`."""
    eps = F.lit(1e-12)
    pos = F.when(F.abs(lam) < eps, F.expm1(y)).otherwise(F.expm1(F.log1p(lam * y) / lam))
    two_minus = F.lit(2.0) - lam
    neg = F.when(F.abs(two_minus) < eps, -F.expm1(-y)).otherwise(-F.expm1(F.log1p(-two_minus * y) / two_minus))
    return F.when(y >= 0, pos).otherwise(neg)


def _yj_loglik(vals: DataFrame, grid: DataFrame) -> DataFrame:
    """Log-likelihood of every (dataset, column_index, lambda) pair of ``grid`` over ``vals``."""
    psi = yeo_johnson(F.col("value"), F.col("lambda"))
    joined = vals.join(grid, ["dataset", "column_index"])
    agg = joined.groupBy("dataset", "column_index", "lambda").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(psi).alias("v"),
        F.sum(F.signum("value") * F.log1p(F.abs("value"))).alias("s"),
    )
    ll = -(F.col("n") / 2.0) * F.log(F.col("v")) + (F.col("lambda") - 1.0) * F.col("s")
    return agg.withColumn("ll", F.when(F.col("v") > 0, ll).otherwise(F.lit(float("-inf"))))


def yeo_johnson_dlambda(x: Column, lam: Column) -> Column:
    """∂ψ_λ(x)/∂λ, with its limits a²/2 at λ = 0 (x ≥ 0) and b²/2 at λ = 2 (x < 0)."""
    eps = F.lit(1e-8)
    a = F.log1p(x)
    pos = F.when(F.abs(lam) < eps, a * a / 2).otherwise((a * F.exp(lam * a) - F.expm1(lam * a) / lam) / lam)
    b = F.log1p(-x)
    mu = F.lit(2.0) - lam
    neg = F.when(F.abs(mu) < eps, b * b / 2).otherwise((b * F.exp(mu * b) - F.expm1(mu * b) / mu) / mu)
    return F.when(x >= 0, pos).otherwise(neg)


def _yj_slope(vals: DataFrame, lams: DataFrame) -> DataFrame:
    """dL/dλ per (dataset, column_index, lambda): Σ sign·log1p|x| − n·cov(ψ, ∂ψ/∂λ)/var(ψ)."""
    psi = yeo_johnson(F.col("value"), F.col("lambda"))
    dpsi = yeo_johnson_dlambda(F.col("value"), F.col("lambda"))
    agg = vals.join(lams, ["dataset", "column_index"]).groupBy("dataset", "column_index", "lambda").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(psi).alias("v"), F.covar_pop(psi, dpsi).alias("c"),
        F.sum(F.signum("value") * F.log1p(F.abs("value"))).alias("s"),
    )
    return agg.withColumn("slope", F.col("s") - F.try_divide(F.col("n") * F.col("c"), F.col("v")))


def fit_power_lambda(vals: DataFrame, lo: float = -4.0, hi: float = 4.0, points: int = 17, tol: float = 1e-6,
                     max_iter: int = 40) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson λ per (dataset, column_index).

    A grid of ``points`` values, widened while the best is on an edge,
    brackets the maximum of the log-likelihood for every column in one scan
    per grid. Inside the bracket, the zero of dL/dλ is found by the Illinois
    method; each step is one aggregate with one λ per column.
    """
    spark = vals.sparkSession
    keys = [(r["dataset"], int(r["column_index"])) for r in vals.select("dataset", "column_index").distinct().collect()]
    ranges = {k: (lo, hi) for k in keys}
    brackets: dict[tuple, tuple[float, float]] = {}
    grid_best: dict[tuple, float] = {}
    for _ in range(8):
        todo = [k for k in keys if k not in brackets]
        if not todo:
            break
        rows = []
        for k in todo:
            a, b = ranges[k]
            step = (b - a) / (points - 1)
            rows += [(k[0], k[1], a + i * step) for i in range(points)]
        grid = spark.createDataFrame(rows, "dataset string, column_index int, lambda double")
        scores: dict[tuple, list] = {}
        for r in _yj_loglik(vals, F.broadcast(grid)).select("dataset", "column_index", "lambda", "ll").collect():
            scores.setdefault((r["dataset"], r["column_index"]), []).append((r["lambda"], r["ll"]))
        for k in todo:
            pts = sorted(scores.get(k, []))
            if not pts:
                brackets[k] = (1.0, 1.0)
                continue
            i = max(range(len(pts)), key=lambda j: pts[j][1])
            a, b = ranges[k]
            step = (b - a) / (points - 1)
            grid_best[k] = pts[i][0]
            if i == 0 and a > -64:
                ranges[k] = (a - 3 * (b - a), a + step)
            elif i == len(pts) - 1 and b < 64:
                ranges[k] = (b - step, b + 3 * (b - a))
            else:
                brackets[k] = (max(a, pts[i][0] - step), min(b, pts[i][0] + step))

    def slopes(lams: dict[tuple, float]) -> dict[tuple, float]:
        df = spark.createDataFrame([(k[0], k[1], v) for k, v in lams.items()], "dataset string, column_index int, lambda double")
        return {(r["dataset"], r["column_index"]): r["slope"] for r in _yj_slope(vals, F.broadcast(df)).collect()}

    ends = [(k, e) for k, (a, b) in brackets.items() if a < b for e in (a, b)]
    if not ends:
        return spark.createDataFrame([(k[0], k[1], grid_best.get(k, 1.0)) for k in keys], "dataset string, column_index int, lambda double")
    df = spark.createDataFrame([(k[0], k[1], e) for k, e in ends], "dataset string, column_index int, lambda double")
    end_slopes = {(r["dataset"], r["column_index"], r["lambda"]): r["slope"] for r in _yj_slope(vals, F.broadcast(df)).collect()}
    state = {}
    for k, (a, b) in brackets.items():
        fa, fb = end_slopes.get((k[0], k[1], a)), end_slopes.get((k[0], k[1], b))
        if a == b or fa is None or fb is None or fa * fb > 0 or math.isnan(fa) or math.isnan(fb):
            state[k] = {"done": True, "x": grid_best.get(k, (a + b) / 2)}
        else:
            state[k] = {"done": False, "a": a, "b": b, "fa": fa, "fb": fb, "side": 0, "x": (a + b) / 2}
    for _ in range(max_iter):
        live = {k: st for k, st in state.items() if not st["done"]}
        if not live:
            break
        trial = {}
        for k, st in live.items():
            a, b, fa, fb = st["a"], st["b"], st["fa"], st["fb"]
            x = b - fb * (b - a) / (fb - fa)
            if not (min(a, b) < x < max(a, b)):
                x = (a + b) / 2
            trial[k] = x
        fx = slopes(trial)
        for k, x in trial.items():
            st = state[k]
            f = fx.get(k)
            st["x"] = x
            if f is None or math.isnan(f) or f == 0 or abs(st["b"] - st["a"]) < tol:
                st["done"] = True
                continue
            if f * st["fb"] < 0:
                st["a"], st["fa"] = st["b"], st["fb"]
                st["b"], st["fb"] = x, f
                st["side"] = 0
            else:
                st["b"], st["fb"] = x, f
                st["fa"] = st["fa"] / 2 if st["side"] == 1 else st["fa"]
                st["side"] = 1
            lo_, hi_ = sorted((st["a"], st["b"]))
            if hi_ - lo_ < tol:
                st["done"] = True
    out = [(k[0], k[1], float(st["x"])) for k, st in state.items()]
    return spark.createDataFrame(out, "dataset string, column_index int, lambda double")


def fit_power(rows: DataFrame) -> DataFrame:
    """Yeo-Johnson λ by maximum likelihood, then mean and population σ of ψ_λ, over training rows."""
    vals = long_values(_train_rows(rows)).select("dataset", "column_index", "value")
    vals = materialize(vals, new_run_dir(rows.sparkSession, "power-values"))  # every step of the search scans them
    lam = fit_power_lambda(vals)
    psi = yeo_johnson(F.col("value"), F.col("lambda"))
    stats = vals.join(F.broadcast(lam), ["dataset", "column_index"]).groupBy("dataset", "column_index", "lambda").agg(
        F.avg(psi).alias("mean"),
        F.when(F.min("value") == F.max("value"), F.lit(0.0)).otherwise(F.stddev_pop(psi)).alias("std"),
    )
    out = _finish(stats, "power", F.col("mean"), F.col("std"), F.col("lambda"))
    return out


def fit_scaler(rows: DataFrame, method: str = "standard") -> DataFrame:
    """Fit statistics of ``method`` per dataset and column on the training rows of ``rows``."""
    if method == "standard":
        return fit_standard(rows)
    if method == "minmax":
        return fit_minmax(rows)
    if method == "robust":
        return fit_robust(rows)
    if method == "power":
        return fit_power(rows)
    if method == "none":
        stats = _drop_target_overlap(_wide_stats(_train_rows(rows), {"count": F.count}))
        return _finish(stats, "none", F.lit(0.0), F.lit(1.0))
    raise ValueError(f"unknown scaling method {method!r}; expected one of {METHODS}")


# Applying ------------------------------------------------------------------------------


def _packed(stats: DataFrame) -> DataFrame:
    """One row per dataset with the statistics as arrays in column order (tiny; broadcast)."""
    return stats.groupBy("dataset").agg(
        F.sort_array(F.collect_list(F.struct("column_index", "method", "center", "scale", "lambda"))).alias("_st")
    )


def _forward(v: Column, st: Column) -> Column:
    method, center, scale, lam = st["method"], st["center"], st["scale"], st["lambda"]
    base = F.when(method == "power", yeo_johnson(v, lam)).otherwise(v)
    return F.when(method == "none", v).otherwise((base - center) / scale)


def _backward(v: Column, st: Column) -> Column:
    method, center, scale, lam = st["method"], st["center"], st["scale"], st["lambda"]
    raw = v * scale + center
    return F.when(method == "none", v).when(method == "power", inverse_yeo_johnson(raw, lam)).otherwise(raw)


def apply_scaler(rows: DataFrame, stats: DataFrame, features: str = "features", target: str = "f_1",
                 out_features: str = "features", out_target: str = "f_1_scaled") -> DataFrame:
    """Scale the feature array and the target of every row with fitted statistics of its dataset.

    Rows of a dataset without statistics (no training rows) stay, with null scaled values.
    """
    packed = F.broadcast(_packed(stats))
    joined = rows.join(packed, "dataset", "left")
    width = F.size(F.col(features))
    scaled = F.transform(F.col(features), lambda v, i: _forward(v, F.col("_st")[i]))
    tgt = _forward(F.col(target), F.element_at(F.col("_st"), width + 1))
    return joined.withColumn(out_target, tgt).withColumn(out_features, scaled).drop("_st")


def scale_by_methods(rows: DataFrame, stats: DataFrame, methods: Sequence[str] = METHODS) -> DataFrame:
    """Features and target of every row scaled by each method, and the scaled target taken back to raw units.

    ``stats`` holds the fitted statistics of all ``methods``. A dataset without
    statistics has null values for every method but ``none``. One row per input row and method.
    """
    unknown = set(methods) - set(METHODS)
    if unknown:
        raise ValueError(f"unknown scaling methods {sorted(unknown)}; expected some of {METHODS}")
    packed = stats.where("method <> 'none'").groupBy("dataset", "method").agg(
        F.sort_array(F.collect_list(F.struct("column_index", "method", "center", "scale", "lambda"))).alias("_st")
    )
    each = rows.withColumn("method", F.explode(F.array(*[F.lit(m) for m in methods]))).join(F.broadcast(packed), ["dataset", "method"], "left")
    fitted = F.col("_st").isNotNull()
    target = F.element_at("_st", F.size("features") + 1)
    scaled = each.select(
        "sample_id", "method", "dataset", "split", "f_1", target.alias("_target"),
        F.when(F.col("method") == "none", F.col("features"))
        .when(fitted, F.transform("features", lambda v, i: _forward(v, F.col("_st")[i]))).alias("features"),
        F.when(F.col("method") == "none", F.col("f_1")).when(fitted, _forward(F.col("f_1"), target)).alias("f_1_scaled"),
    )
    restored = F.when(F.col("method") == "none", F.col("f_1_scaled")).otherwise(_backward(F.col("f_1_scaled"), F.col("_target")))
    return scaled.select("sample_id", "method", "dataset", "split", "features", "f_1_scaled", restored.alias("f_1_restored"))


def inverse_scale_value(value: Column, stats_struct: Column) -> Column:
    return _backward(value, stats_struct)


def inverse_scale(rows: DataFrame, stats: DataFrame, features: str = "features", target: str = "f_1_scaled",
                  out_features: str = "features_raw", out_target: str = "f_1_raw") -> DataFrame:
    """Return scaled features and target to raw units, for every method."""
    packed = F.broadcast(_packed(stats))
    joined = rows.join(packed, "dataset")
    width = F.size(F.col(features))
    raw = F.transform(F.col(features), lambda v, i: _backward(v, F.col("_st")[i]))
    tgt = _backward(F.col(target), F.element_at(F.col("_st"), width + 1))
    return joined.withColumn(out_features, raw).withColumn(out_target, tgt).drop("_st")


def target_stats(stats: DataFrame) -> DataFrame:
    """The target's statistics per dataset (the row after the last feature)."""
    return stats.where(F.col("column_name") == "f_1")


def scaled_samples(clean: DataFrame, splits: DataFrame, stats: DataFrame) -> DataFrame:
    """Every clean sample scaled with training statistics: sample_id, dataset, split, features, f_1_scaled."""
    rows = with_features(clean).select("sample_id", "dataset", "features", "f_1").join(
        splits.select("sample_id", "split"), "sample_id"
    )
    return apply_scaler(rows, stats).select("sample_id", "dataset", "split", "features", "f_1_scaled")
