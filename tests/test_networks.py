"""Scoring jobs against a NumPy forward pass over rows and statistics stated in DuckDB."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from sphaera.plans import jobs
from sphaera.plans.reference_sql import load_sql
from tests.compare import run_duckdb


class _Rows:
    def __init__(self, table):
        self.table = table
        self.description = [(n,) for n in table.column_names]

    def fetchall(self):
        cols = self.table.column_names
        return [tuple(r[c] for c in cols) for r in self.table.to_pylist()]


class FreshDuck:
    """Runs each statement on a new DuckDB connection over the table views.

    One connection running several Parquet statements can trip an internal
    dictionary-cache assertion in DuckDB; separate connections avoid it.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.description = None

    def execute(self, sql: str):
        return _Rows(run_duckdb(self.folder, sql))


@pytest.fixture()
def con(sf_dir):
    return FreshDuck(sf_dir)


def _models(duck):
    cur = duck.execute("SELECT DISTINCT ON (trial_id, epoch, layer) * FROM weights ORDER BY trial_id, epoch, layer")
    w = cur.fetchall()
    cols = [d[0] for d in cur.description]
    models = {}
    for row in w:
        r = dict(zip(cols, row))
        models.setdefault((r["trial_id"], r["epoch"]), []).append(r)
    out = {}
    for key, layers in models.items():
        layers.sort(key=lambda r: r["layer"])
        out[key] = [(np.asarray(r["weight"], np.float64).reshape(r["n_out"], r["n_in"]), np.asarray(r["bias"], np.float64)) for r in layers]
    return out


def _forward(x, layers):
    a = x
    for i, (w, b) in enumerate(layers):
        a = a @ w.T + b
        if i < len(layers) - 1:
            a = np.maximum(a, 0)
    return a[:, 0]


def _feature_sets(duck):
    return dict(duck.execute(f"SELECT c.trial_id, s.feature_set FROM {{q}} c JOIN studies s USING (study_id)".replace(
        "{q}", "(" + load_sql("current_trials") + ")")).fetchall())


def test_score_test_split_matches_numpy(spark, sf_dir, con):
    duck = con
    scaled = duck.execute(f"SELECT * FROM ({load_sql('fit_and_scale_samples')}) WHERE split = 'test'").fetchall()
    stats = {(d, c): (m, s) for d, c, m, s in duck.execute(
        f"SELECT dataset, column_name, center, scale FROM ({load_sql('standard_stats')})").fetchall()}
    models = _models(duck)
    fs = _feature_sets(duck)
    latest = {}
    for (tid, ep) in models:
        latest[tid] = max(ep, latest.get(tid, ep))
    expected = {}
    for tid, ep in latest.items():
        rows = [r for r in scaled if r[1] == fs[tid]]
        x = np.array([r[3] for r in rows])
        p = _forward(x, models[(tid, ep)])
        c, s = stats[(fs[tid], "f_1")]
        for r, v in zip(rows, p):
            expected[(tid, r[0])] = (v, r[4], v * s + c)
    got = jobs.score_test_split(spark, sf_dir).collect()
    assert len(got) == len(expected)
    for g in got:
        pred, truth, raw = expected[(g["trial_id"], g["sample_id"])]
        assert g["pred_scaled"] == pytest.approx(pred, rel=1e-9, abs=1e-9)
        assert g["true_scaled"] == pytest.approx(truth, rel=1e-9, abs=1e-12)
        assert g["pred_raw"] == pytest.approx(raw, rel=1e-9, abs=1e-9)


def test_validate_checkpoints_matches_numpy(spark, sf_dir, con):
    duck = con
    val = duck.execute(f"SELECT * FROM ({load_sql('fit_and_scale_samples')}) WHERE split = 'val'").fetchall()
    models = _models(duck)
    fs = _feature_sets(duck)
    got = {(r["trial_id"], r["epoch"]): r for r in jobs.validate_checkpoints(spark, sf_dir).collect()}
    assert set(got) == set(models)
    for key, layers in models.items():
        rows = [r for r in val if r[1] == fs[key[0]]]
        x, y = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
        e = y - _forward(x, layers)
        assert got[key]["mse"] == pytest.approx(np.mean(e * e), rel=1e-9)
        assert got[key]["loss"] == pytest.approx(np.mean(np.where(np.abs(e) < 1, 0.5 * e * e, np.abs(e) - 0.5)), rel=1e-9)
        assert got[key]["r2"] == pytest.approx(1 - np.sum(e * e) / np.sum((y - y.mean()) ** 2), rel=1e-9)
