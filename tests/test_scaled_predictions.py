"""Scaling by every method, predictions of array rows, and which delivery of an array file counts."""

from __future__ import annotations

import io
import tempfile

import numpy as np
import pytest

from sphaera.operators import scaling
from sphaera.plans import jobs, streams
from sphaera.plans.samples import SampleStages

ROWS = "sample_id long, dataset string, split string, features array<double>, f_1 double"


def test_every_method_scales_and_restores_the_target(spark, sf_dir):
    rows = jobs.scale_by_method(spark, sf_dir).collect()
    clean = {r["sample_id"]: r["f_1"] for r in jobs.clean_samples(spark, sf_dir).select("sample_id", "f_1").collect()}
    standard = {r["sample_id"]: r for r in jobs.fit_and_scale_samples(spark, sf_dir).collect()}
    assert len(rows) == len(clean) * len(scaling.METHODS)
    for r in rows:
        assert r["f_1_restored"] == pytest.approx(clean[r["sample_id"]], rel=1e-8, abs=1e-8)
        if r["method"] == "standard":
            assert r["features"] == standard[r["sample_id"]]["features"]
    train = [r for r in rows if r["split"] == "train" and r["dataset"] == "X3"]
    columns = {m: np.array([r["features"] for r in train if r["method"] == m]) for m in scaling.METHODS}
    assert columns["minmax"].min(axis=0) == pytest.approx(0) and columns["minmax"].max(axis=0) == pytest.approx(1)
    assert np.median(columns["robust"], axis=0) == pytest.approx(0)
    assert columns["power"].std(axis=0) == pytest.approx(1)


def test_without_training_rows_only_unscaled_values_are_given(spark):
    rows = [(i, "X3", "train", [float(i), 1.0, 25.0], float(i)) for i in range(5)] + [(9, "X4", "test", [0.0, 0.0, 1.0, 25.0], 7.0)]
    rows = spark.createDataFrame(rows, ROWS)
    out = scaling.scale_by_methods(rows, scaling.fit_standard(rows), ["standard", "none"]).where("sample_id = 9").collect()
    got = {r["method"]: (r["features"], r["f_1_scaled"], r["f_1_restored"]) for r in out}
    assert got == {"standard": (None, None, None), "none": ([0.0, 0.0, 1.0, 25.0], 7.0, 7.0)}
    with pytest.raises(ValueError):
        scaling.scale_by_methods(rows, scaling.fit_standard(rows), ["cubic"])


def test_array_file_predictions_cover_every_row(spark, sf_dir):
    rows = jobs.ingest_npy_files(spark, sf_dir).where("features is not null")
    out = jobs.predict_array_files(spark, sf_dir)
    assert out.count() == rows.count() == out.select("stem", "row_idx").distinct().count()


def test_response_surface_matches_numpy(spark, sf_dir):
    rows = jobs.response_surface(spark, sf_dir)
    grid = rows.where("kind = 'grid'").toPandas()
    assert len(grid) == 250_000 and len(grid[["zen_idx", "azi_idx"]].drop_duplicates()) == 250_000
    trial = int(grid["trial_id"].iloc[0])
    layers = spark.read.parquet(f"{sf_dir}/weights.parquet").where(f"trial_id = {trial}").dropDuplicates(["epoch", "layer"]).toPandas()
    layers = layers[layers["epoch"] == layers["epoch"].max()].sort_values("layer")
    stats = {r["column_name"]: (r["center"], r["scale"]) for r in SampleStages(spark, sf_dir).scaler("standard").where("dataset = 'X3'").collect()}
    some = grid.sample(500, random_state=1)
    x = np.column_stack([(some["zen_idx"] * np.pi / 2 / 499), some["azi_idx"] * 2 * np.pi / 499, np.full(len(some), 100.0)])
    a = (x - [stats[c][0] for c in ("zen", "azi", "ufac")]) / [stats[c][1] for c in ("zen", "azi", "ufac")]
    for i, layer in enumerate(layers.itertuples()):
        a = a @ np.reshape(layer.weight, (layer.n_out, layer.n_in)).T + layer.bias
        a = np.maximum(a, 0) if i < len(layers) - 1 else a
    r = a[:, 0] * stats["f_1"][1] + stats["f_1"][0]
    assert some["r"].to_numpy() == pytest.approx(r, rel=1e-5, abs=1e-7)
    assert some["z"].to_numpy() == pytest.approx(r * np.cos(x[:, 0]), rel=1e-5, abs=1e-6)


def test_feature_names_follow_width_and_stem(spark, sf_dir):
    rows = jobs.name_features(spark, sf_dir).collect()
    arrays = {(r["stem"], r["row_idx"]): r for r in jobs.ingest_npy_files(spark, sf_dir).where("features is not null").collect()}
    got = {}
    for r in rows:
        got.setdefault((r["stem"], r["row_idx"]), {})[r["column_index"]] = (r["column_name"], r["value"])
    assert got.keys() == arrays.keys()
    for key, columns in got.items():
        features = arrays[key]["features"]
        names = ["zen", "azi", "uFac"] if len(features) == 3 or "X3" in key[0] else []
        names = names or (["x", "y", "z", "uFac"] if len(features) == 4 or "X4" in key[0] else [])
        names = (names + [f"sph_{i}" for i in range(len(names), len(features))])[: len(features)]
        assert [columns[i] for i in range(len(features) + 1)] == [*zip(names, features), ("F_1", arrays[key]["f_1"])]


def test_streamed_array_files_give_the_rows_of_the_batch_job(spark, sf_dir):
    columns = ["stem", "dataset", "row_idx", "features", "f_1"]
    streamed, batch = (sorted(map(str, job(spark, sf_dir).select(columns).collect())) for job in (streams.stream_npy_ingest, jobs.ingest_npy_files))
    assert streamed == batch and batch
