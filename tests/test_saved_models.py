"""Jobs that judge and publish saved models, against plain NumPy and set computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from sphaera.operators.cleaning import clean_samples
from sphaera.plans import jobs
from sphaera.plans.reference_sql import load_sql
from sphaera.plans.samples import SampleStages
from sphaera.tables import read_table
from tests.test_networks import FreshDuck, _feature_sets, _forward, _models


@pytest.fixture(scope="module")
def outputs(sf_dir):
    """Feature set, latest epoch, and scaled outputs and truth per split, of every saved model; and the target statistics."""
    duck = FreshDuck(sf_dir)
    rows = duck.execute(f"SELECT * FROM ({load_sql('fit_and_scale_samples')}) WHERE split <> 'train' ORDER BY sample_id").fetchall()
    target = {d: (c, s) for d, c, s in duck.execute(
        f"SELECT dataset, center, scale FROM ({load_sql('standard_stats')}) WHERE column_name = 'f_1'").fetchall()}
    models, sets, out = _models(duck), _feature_sets(duck), {}
    for trial, epoch in sorted(models):  # the largest epoch comes last
        parts = {}
        for split in ("val", "test"):
            part = [r for r in rows if r[1] == sets[trial] and r[2] == split]
            parts[split] = _forward(np.array([r[3] for r in part]), models[trial, epoch]), np.array([r[4] for r in part])
        out[trial] = sets[trial], epoch, parts
    return out, target


def test_margins_are_the_order_statistic_of_validation_errors(spark, sf_dir, outputs):
    models, target = outputs
    got = {r["trial_id"]: r for r in jobs.prediction_intervals(spark, sf_dir).collect()}
    assert set(got) == set(models)
    for trial, (dataset, epoch, parts) in models.items():
        val, test = (np.abs(p - y) * target[dataset][1] for p, y in (parts["val"], parts["test"]))
        m, row = len(val) + 1, got[trial]
        k = m - m // 10
        assert (row["epoch"], row["n_val"], row["n_test"]) == (epoch, len(val), len(test))
        if k > len(val):
            assert row["margin"] is None and row["coverage"] is None
        else:
            margin = np.sort(val)[k - 1]
            assert row["margin"] == pytest.approx(margin, rel=1e-9)
            assert row["coverage"] == pytest.approx(np.mean(test <= margin))


def test_ensembles_average_the_best_models(spark, sf_dir, outputs):
    models, _ = outputs
    values = {r["trial_id"]: r["value"] for r in read_table(spark, sf_dir, "trials").orderBy("updated_at").collect() if r["state"] == "COMPLETE"}
    good = sorted((values[t], t) for t in models if values.get(t) is not None and not math.isnan(values[t]))
    expected = {}
    for dataset in {m[0] for m in models.values()}:
        ranked = [t for _, t in good if models[t][0] == dataset]
        for k in range(1, len(ranked) + 1):
            mse = []
            for split in ("val", "test"):
                mean = np.mean([models[t][2][split][0] for t in ranked[:k]], axis=0)
                mse.append(np.mean((mean - models[ranked[0]][2][split][1]) ** 2))
            expected[dataset, k] = ranked[k - 1], *mse
    got = {(r["feature_set"], r["k"]): (r["trial_id"], r["val_mse"], r["test_mse"]) for r in jobs.ensemble_errors(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for key, (trial, *mse) in expected.items():
        assert got[key][0] == trial and got[key][1:] == pytest.approx(mse, rel=1e-9)


def test_published_models_need_no_scaling(spark, sf_dir):
    layers = {}
    for r in jobs.publish_models(spark, sf_dir).orderBy("feature_set", "layer").collect():
        layers.setdefault((r["feature_set"], r["trial_id"]), []).append((np.reshape(r["weight"], (r["n_out"], r["n_in"])), np.array(r["bias"])))
    assert layers
    raw = {(r["dataset"], r["sample_id"]): r["features"] for r in SampleStages(spark, sf_dir).rows.where("split = 'test'").collect()}
    scores = {(r["trial_id"], r["sample_id"]): r["pred_raw"] for r in jobs.score_test_split(spark, sf_dir).collect()}
    for (dataset, trial), network in layers.items():
        ids = [i for d, i in raw if d == dataset]
        assert _forward(np.array([raw[dataset, i] for i in ids]), network) == pytest.approx([scores[trial, i] for i in ids], rel=1e-7, abs=1e-9)
