"""Repeated values, constant columns, sets without training rows and half-written batches, on rows built here."""

from __future__ import annotations

import io
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sphaera.functions.geometry import cartesian_to_angles
from sphaera.operators import profiling, scaling, study
from sphaera.operators.quantiles import exact_quantiles
from sphaera.streaming.core import BatchLog

ROWS = "sample_id long, dataset string, split string, features array<double>, f_1 double"


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_exact_quantiles_match_numpy_for_any_group(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = {f"small{n}": rng.normal(size=n) for n in (1, 2, 3, 4, 5, 7, 10)}
    groups |= {"eight": rng.integers(1, 9, 5000) * 25.0, "many": rng.normal(size=5000), "one": np.full(900, 3.5)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, list("abcdef"), accuracy=accuracy).collect()}
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        assert [got[g][c] for c in "abcdef"] == pytest.approx(np.quantile(vs, probs), abs=1e-12)


def test_constant_column_gets_power_scale_one(spark):
    rows = spark.createDataFrame([(i, "X3", "train", [2.0, float(i), 25.0], float(i * i)) for i in range(40)], ROWS)
    stats = {r["column_index"]: r for r in scaling.fit_power(rows).collect()}
    assert stats[0]["scale"] == 1.0 and stats[1]["scale"] > 0


def test_set_without_training_rows_keeps_its_rows(spark):
    rows = [(i, "X3", "train", [float(i), 1.0, 25.0], float(i)) for i in range(5)] + [(9, "X4", "test", [0.0, 0.0, 1.0, 25.0], 1.0)]
    rows = spark.createDataFrame(rows, ROWS)
    out = {r["sample_id"]: r["f_1_scaled"] for r in scaling.apply_scaler(rows, scaling.fit_standard(rows)).collect()}
    assert len(out) == 6 and out[9] is None and out[0] is not None


def test_zero_vector_has_no_zenith(spark):
    zen, _ = cartesian_to_angles("x", "y", "z")
    row = spark.createDataFrame([(0.0, 0.0, 0.0)], "x double, y double, z double").select(zen.alias("zen")).first()
    assert row["zen"] is None


def test_binned_density_with_an_outlier(spark):
    values = np.append(np.random.default_rng(2).normal(size=4000), 3000.0)
    rows = spark.createDataFrame([(i, "X3", "train", [float(v), 0.0, 0.0], 0.0) for i, v in enumerate(values)], ROWS)
    rows = rows.withColumnRenamed("f_1", "f_1_scaled")
    exact = {(r["column_name"], r["k"]): r["density"] for r in profiling.density_curves(rows).collect()}
    approx = {(r["column_name"], r["k"]): r["density"] for r in profiling.approx_density_curves(rows).collect()}
    assert exact.keys() == approx.keys()
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 0.01 * max(exact.values())


def test_half_written_batch_is_replaced(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="sphaera-log-") + "/log")
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.root}/batch_id=0")
    log.write(spark.range(2), 0)
    log.write(spark.range(2), 0)
    assert log.read().count() == 2


def test_feature_sets_compare_from_summary_rows(spark):
    rows = [("X1", 2, 0.5, 1.0, 3.0, 10), ("X1", 1, 0.5, 2.0, 4.0, 30), ("X3", 1, 0.1, 1.0, 2.0, 20)]
    df = spark.createDataFrame(rows, "feature_set string, trial_number long, val_loss double, duration double, nmae double, nparams long")
    best = study.compare_feature_sets(df, n=1).select("feature_set", "trial_number").collect()
    assert sorted(map(tuple, best)) == [("X1", 1), ("X3", 1)]


def test_infinite_losses_and_null_elements(spark):
    """An infinite loss is a loss; a null element of a feature array is not a NaN."""
    from sphaera.operators import cleaning, study

    report = spark.createDataFrame([(1, 0, float("inf"), 1.0), (1, 1, float("nan"), 1.0), (2, 0, None, 1.0)], "study_id long, trial_number long, val_loss double, duration double")
    assert {r["study_id"]: r["study_min_loss"] for r in study.loss_by_trial(report).collect()} == {1: float("inf"), 2: None}
    schema = "dataset string, zen double, azi double, x double, y double, z double, ufac double, sph array<double>, f_1 double"
    sph = [[1.0, None], [1.0, float("nan")], [None, float("nan")], None, []]
    samples = spark.createDataFrame([("X1", *[1.0] * 6, v, 1.0) for v in sph], schema)
    assert [r["n_missing"] for r in cleaning.null_counts(samples).where("column_name = 'sph'").collect()] == [3]


def test_candidates_score_by_density_ratio(spark):
    """Scores of the drawn candidates against densities computed trial by trial."""
    from sphaera.operators import search

    names = ["lr", "batch_size", "weight_decay", "hidden_layers", "hidden_units", "width_type", "drop_out"]
    draws = [r.asDict() for r in search.sample_configurations(spark, 30, offset=500).collect()]
    trials = [(1, i, i, "COMPLETE", float((i * 13) % 30), *[d[c] for c in names]) for i, d in enumerate(draws)]
    current = spark.createDataFrame(trials, "study_id long, trial_id long, trial_number long, state string, value double, lr double, "
                                            "batch_size int, weight_decay double, hidden_layers int, hidden_units int, width_type string, drop_out double")
    candidates = search.sample_configurations(spark, 24)
    scored = {r["candidate"]: r["score"] for r in search.score_candidates(current, spark.createDataFrame([(1, "tuning")], "study_id long, kind string"), candidates).collect()}

    def unit(d):
        return [(math.log10(d["lr"]) + 5) / 3, (math.log10(d["weight_decay"]) + 6) / 3, (d["hidden_layers"] - 1) / 9, (d["hidden_units"] - 32) / 992, d["drop_out"] / 0.5]

    def density(x, members):
        s = len(members)
        h, total = 0.2 * s ** (-1 / 9), 0.0
        for t in members:
            p = math.prod(math.exp(-0.5 * ((a - b) / h) ** 2) / (h * math.sqrt(2 * math.pi)) for a, b in zip(unit(x), unit(t)))
            for c, q in (("width_type", 3), ("batch_size", 4)):
                p *= ((x[c] == t[c]) + 1 / s) / (1 + q / s)
            total += p
        return total / s

    ranked = [draws[i] for i in sorted(range(30), key=lambda i: ((i * 13) % 30, i))]
    for x in candidates.collect():
        assert scored[x["candidate"]] == pytest.approx(math.log(density(x, ranked[:3])) - math.log(density(x, ranked[3:])))
    assert sorted(scored) == list(range(24))
