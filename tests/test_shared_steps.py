"""What shared steps shuffle, compute and write, on small tables built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sphaera.operators import profiling, quantiles, splitting
from sphaera.session import new_run_dir
from sphaera.tables import write_predictions


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def _samples(spark, n: int = 50):
    return spark.range(n).select(F.col("id").alias("sample_id"), F.lit("X3").alias("dataset"), (F.col("id") * 0.5).alias("f_1"))


def test_predictions_store_the_order_of_samples_once(spark):
    models, samples = 60, 30_000
    rows = spark.range(0, models * samples, 1, 1).select(
        F.floor(F.col("id") / samples).alias("trial_id"), F.xxhash64(F.col("id") % samples).alias("sample_id")
    )
    path = new_run_dir(spark, "predictions")
    assert write_predictions(rows, path).count() == models * samples
    folder = path.removeprefix("file://").removeprefix("file:")
    assert sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder)) < 1_000_000


def test_preview_sorts_no_whole_table(spark):
    clean = _samples(spark)
    splits = clean.select("sample_id", "dataset", F.lit("train").alias("split"), F.col("sample_id").alias("position"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shown = splitting.preview_samples(clean, splits, n=5)
        assert "SortMergeJoin" not in _plan(shown)
        assert {(r["sample_id"], r["f_1"]) for r in shown.collect()} == {(i, i * 0.5) for i in range(5)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_quantile_sketches_are_computed_once(spark):
    found = quantiles.exact_quantiles(_samples(spark, 101), ["dataset"], "f_1", [0.25, 0.5], ["a", "b"])
    assert "percentile_approx" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("X3", 101, 12.5, 25.0)]


def test_density_kernels_are_summed_where_the_values_are(spark):
    rows = _samples(spark).select("sample_id", "dataset", F.lit("train").alias("split"), F.array("f_1", "f_1", "f_1").alias("features"))
    curves = profiling.density_curves(rows, points=20)
    assert "EXP(" not in _plan(curves)
    assert curves.count() == 3 * 20
