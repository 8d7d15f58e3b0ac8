"""Operators on small hand-built rows: worked values and brute-force cross-checks."""

from __future__ import annotations

import math
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from sphaera.operators import  profiling, quantiles, ranking, scaling, study


def _values(spark, vals, dataset="X3", split="train"):
    """Made-up rows with a single-feature array and target, for scaler worked values."""
    rows = [(i, dataset, split, [float(v)], float(v)) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "sample_id long, dataset string, split string, features array<double>, f_1 double")


def test_standard_minmax_robust_worked_values(spark):
    rows = _values(spark, [1, 2, 3, 10])
    std = {r["column_index"]: r for r in scaling.fit_standard(rows).collect()}
    assert std[0]["center"] == pytest.approx(4.0) and std[0]["scale"] == pytest.approx(3.535534, rel=1e-6)
    mm = scaling.apply_scaler(rows, scaling.fit_minmax(rows)).orderBy("sample_id").collect()
    assert [r["features"][0] for r in mm] == pytest.approx([0, 0.111111, 0.222222, 1], abs=1e-6)
    rob = {r["column_index"]: r for r in scaling.fit_robust(rows).collect()}
    assert rob[0]["center"] == pytest.approx(2.5) and rob[0]["scale"] == pytest.approx(3.0)


def test_power_lambda_worked_value_and_inverse(spark):
    rows = _values(spark, [1, 2, 3, 10])
    st = scaling.fit_power(rows)
    lam = st.where(F.col("column_index") == 0).collect()[0]["lambda"]
    assert lam == pytest.approx(-0.6916, abs=1e-3)
    back = scaling.inverse_scale(scaling.apply_scaler(rows, st), st, features="features").orderBy("sample_id").collect()
    assert [r["features_raw"][0] for r in back] == pytest.approx([1, 2, 3, 10], rel=1e-9)


def test_yeo_johnson_edges(spark):
    df = spark.createDataFrame([(x, l) for x in (-2.0, -0.5, 0.0, 0.5, 3.0) for l in (0.0, 2.0, 0.7)], "x double, l double")
    out = df.select("x", "l", scaling.yeo_johnson(F.col("x"), F.col("l")).alias("y")).collect()
    for r in out:
        x, l = r["x"], r["l"]
        if x >= 0:
            exp = math.log1p(x) if l == 0 else ((x + 1) ** l - 1) / l
        else:
            exp = -math.log1p(-x) if l == 2 else -((1 - x) ** (2 - l) - 1) / (2 - l)
        assert r["y"] == pytest.approx(exp, rel=1e-12, abs=1e-12)


def test_box_statistics_example(spark):
    vals = spark.createDataFrame([(i, "g", float(v)) for i, v in enumerate([1, 2, 3, 10])], "sample_id long, g string, value double")
    stats, outliers = profiling.box_statistics(vals, ["g"])
    r = stats.collect()[0]
    assert (r["q1"], r["q2"], r["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    assert (r["lower_fence"], r["upper_fence"]) == pytest.approx((-2.75, 9.25))
    assert (r["lower_whisker"], r["upper_whisker"]) == pytest.approx((1.0, 4.75))
    assert r["n_outliers"] == 1 and [o["value"] for o in outliers.collect()] == [10.0]


def test_density_bandwidth_and_exact_sum(spark):
    rows = _values(spark, [1, 2, 3, 10])
    curves = profiling.density_curves(rows).orderBy("k").collect()
    assert len(curves) == 200
    h = curves[0]["bandwidth"]
    assert h == pytest.approx(3.093943, rel=1e-6)
    v = np.array([1, 2, 3, 10.0])
    for r in curves[::37]:
        exp = np.exp(-0.5 * ((r["x"] - v) / h) ** 2).sum() / (4 * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(exp, rel=1e-12)


def test_approx_density_within_one_percent_of_peak(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(0, 1, 3000), rng.normal(4, 0.3, 500)])
    rows = _values(spark, vals)
    exact = {r["k"]: r for r in profiling.density_curves(rows).collect()}
    approx = {r["k"]: r for r in profiling.approx_density_curves(rows).collect()}
    peak = max(r["density"] for r in exact.values())
    assert set(exact) == set(approx)
    for k, r in exact.items():
        assert approx[k]["x"] == pytest.approx(r["x"], rel=1e-9)
        assert abs(approx[k]["density"] - r["density"]) <= 0.01 * peak


def test_large_group_quantiles_match_exact(spark):
    rng = np.random.default_rng(7)
    data = [("a", float(x)) for x in rng.exponential(2.0, 5000)] + [("b", float(x)) for x in rng.integers(0, 5, 3000)]
    df = spark.createDataFrame(data, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    forced = {r["g"]: r for r in quantiles.exact_quantiles(df, ["g"], "v", probs, ["a", "b", "c", "d", "e"], accuracy=100).collect()}
    for g in ("a", "b"):
        vals = np.array([v for k, v in data if k == g])
        for name, p in zip("abcde", probs):
            assert forced[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_repeated_values_rank_over_several_buckets(spark):
    """One value, null or NaN in most rows: ranks stay right and no bucket holds more than a small share."""
    rows = [(i, float("nan") if i % 4 == 1 else None if i % 4 == 2 else 1.0 if i % 8 else float(i)) for i in range(8000)]
    df = spark.createDataFrame(rows, "id long, v double").withColumn("g", F.lit("a"))
    sizes = []
    original = ranking.rank_by_buckets

    def spy(joined, groups, bucket, order, rank_col):
        sizes.append(joined.groupBy(bucket).count().agg(F.max("count")).first()[0])
        return original(joined, groups, bucket, order, rank_col)

    ranking.rank_by_buckets = spy
    try:
        ranked = ranking.rank_by_value(df, ["g"], "v", ["id"], "r", n_buckets=16).collect()
    finally:
        ranking.rank_by_buckets = original
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] is not None and math.isnan(r[1]), r[1] if r[1] and r[1] == r[1] else 0.0, r[0]))
    assert {r["id"]: r["r"] for r in ranked} == {i: at for at, (i, _) in enumerate(order)}
    assert sizes[0] <= 1100


def test_bucketed_rank_equals_window_rank(spark):
    rng = np.random.default_rng(11)
    data = [(int(g), int(i), float(v)) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 4000), rng.normal(size=4000)))]
    data += [(0, 10_000 + i, float("nan")) for i in range(3)] + [(1, 20_000, None)]
    df = spark.createDataFrame(data, "g int, id long, v double")
    ranked = ranking.rank_by_value(df, ["g"], "v", ["id"], "r", n_buckets=16).collect()
    by = {}
    for r in ranked:
        by.setdefault(r["g"], []).append(r)
    for g, rows in by.items():
        def key(r):
            v = r["v"]
            return (2, 0, r["id"]) if v is None else (1, 0, r["id"]) if math.isnan(v) else (0, v, r["id"])
        expected = [r["id"] for r in sorted(rows, key=key)]
        got = [r["id"] for r in sorted(rows, key=lambda r: r["r"])]
        assert got == expected
        assert sorted(r["r"] for r in rows) == list(range(len(rows)))


@pytest.mark.parametrize("d,h,layers,kind,widths,n", [
    (4, 900, 5, "constant", [900] * 5, 3249001),
    (4, 750, 5, "downward", [750, 375, 187, 93, 64], 379252),
    (3, 32, 3, "downward", [64, 64, 64], 8641),
    (3, 600, 4, "upward", [600, 1200, 2048, 2048], 7381649),
])
def test_model_size_worked_values(spark, d, h, layers, kind, widths, n):
    df = spark.createDataFrame([(d, h, layers, kind)], "d int, h int, l int, t string")
    w = study.layer_widths(F.col("h"), F.col("l"), F.col("t"))
    r = df.select(w.alias("w"), study.parameter_count(F.col("d"), w).alias("n")).collect()[0]
    assert r["w"] == widths and r["n"] == n


def test_yeo_johnson_derivative_matches_finite_difference(spark):
    pts = [(x, l) for x in (-3.0, -0.2, 0.0, 0.4, 5.0) for l in (-1.3, 0.0, 1e-9, 0.6, 2.0, 2.5)]
    df = spark.createDataFrame(pts, "x double, l double")
    h = 1e-5
    out = df.select(
        "x", "l", scaling.yeo_johnson_dlambda(F.col("x"), F.col("l")).alias("d"),
        ((scaling.yeo_johnson(F.col("x"), F.col("l") + h) - scaling.yeo_johnson(F.col("x"), F.col("l") - h)) / (2 * h)).alias("fd"),
    ).collect()
    for r in out:
        assert r["d"] == pytest.approx(r["fd"], rel=1e-5, abs=1e-6)


def test_power_lambda_is_the_likelihood_maximum(spark):
    rng = np.random.default_rng(2)
    vals = np.concatenate([rng.lognormal(0, 0.8, 400), -rng.exponential(0.5, 100)])
    rows = _values(spark, vals)
    lam = scaling.fit_power(rows).where(F.col("column_index") == 0).collect()[0]["lambda"]

    def ll(l):
        x = vals
        psi = np.where(x >= 0, np.log1p(x) if l == 0 else np.expm1(l * np.log1p(x)) / l,
                       -np.log1p(-x) if l == 2 else -np.expm1((2 - l) * np.log1p(-x)) / (2 - l))
        return -len(x) / 2 * np.log(np.var(psi)) + (l - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    grid = np.linspace(lam - 0.01, lam + 0.01, 2001)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert lam == pytest.approx(best, abs=2e-5)


def _study_rows(spark, n=30):
    # Made-up complete trials with random parameters from the search space.
    rng = np.random.default_rng(9)
    rows = []
    for i in range(n):
        rows.append((i, 1, i, "COMPLETE", float(rng.random()), float(10 ** rng.uniform(-5, -2)), int(rng.choice([64, 128, 256, 512])),
                     float(10 ** rng.uniform(-6, -3)), int(rng.integers(1, 11)), int(rng.integers(32, 1025)),
                     str(rng.choice(["constant", "downward", "upward"])), float(rng.uniform(0, 0.5))))
    return spark.createDataFrame(rows, "trial_id long, study_id long, trial_number long, state string, value double, lr double, "
                                       "batch_size int, weight_decay double, hidden_layers int, hidden_units int, width_type string, drop_out double")


def test_param_frequencies_log_edges(spark):
    cur = _study_rows(spark)
    plain = study.param_frequencies(cur)
    logged = study.param_frequencies(cur, log=("lr",))
    lr = logged.where(F.col("parameter") == "lr").orderBy("bucket").collect()
    assert len(lr) == 19 and sum(r["n_values"] for r in lr) == 30
    assert lr[0]["lo"] == pytest.approx(min(r["lr"] for r in cur.collect()), rel=1e-9)
    other = lambda df: sorted(tuple(r) for r in df.where(F.col("parameter") != "lr").collect())
    assert other(plain) == other(logged)


def test_parallel_coordinates_fixed_ranges(spark):
    rep = _study_rows(spark).select(
        "study_id", "trial_number", F.col("width_type").alias("st"), F.col("hidden_units").alias("nhu"),
        F.col("hidden_layers").alias("nhl"), "lr", F.col("batch_size").alias("bs"), F.col("weight_decay").alias("wd"),
        F.col("drop_out").alias("do"), F.col("value").alias("nmae"),
    )
    fixed = study.parallel_coordinates(rep, ranges={"nhl": (1, 10)}, colour_range=(0.0, 1.0)).where(F.col("axis") == "nhl").collect()
    codes = study.parallel_coordinates(rep).where(F.col("axis") == "st").collect()
    lo0, hi0 = min(r["position"] for r in codes), max(r["position"] for r in codes)
    for r in fixed:
        assert r["position"] == pytest.approx((r["raw_value"] - 1) / 9 * (hi0 - lo0) + lo0)


def test_kth_smallest_counts_repeated_values(spark):
    values = {1: [0.0, 0.0, 3.0, 3.0, 3.0001, 1e9], 2: [5.0] * 40 + [5.001] * 60, 3: [1.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g int, v double")
    for k in (1, 2, 3, 5, 6, 41, 100):
        got = {r["g"]: (r["n"], r["v"]) for r in quantiles.kth_smallest(df, ["g"], "v", lambda n: F.lit(k) + 0 * n).collect()}
        assert got == {g: (len(vs), sorted(vs)[k - 1] if k <= len(vs) else None) for g, vs in values.items()}
