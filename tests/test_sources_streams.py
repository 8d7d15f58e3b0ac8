"""Array-file decoding, idempotent stores, CSV round trips and stream restarts, on rows built here."""

from __future__ import annotations

import datetime as dt
import io
import io
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sphaera.operators import cleaning, study
from sphaera.plans.samples import merge_deliveries
from sphaera.sources import  stores
from sphaera.streaming import monitors
from sphaera.tables import materialize, read_table


def _npy(arr, fortran=False) -> bytes:
    buf = io.BytesIO()
    np.save(buf, np.asfortranarray(arr) if fortran else arr, allow_pickle=False)
    return buf.getvalue()


def test_append_is_idempotent_and_merge_keeps_latest(spark):
    root = tempfile.mkdtemp(prefix="sphaera-store-")
    snaps = spark.createDataFrame([
        (1, "2026-01-01 00:00:00", "RUNNING"), (1, "2026-01-02 00:00:00", "COMPLETE"), (2, "2026-01-01 00:00:00", "FAIL"),
    ], "trial_id long, updated_at string, state string").withColumn("updated_at", F.to_timestamp("updated_at"))
    stores.append_new(snaps, f"{root}/store", stores.TRIAL_KEY)
    stores.append_new(snaps, f"{root}/store", stores.TRIAL_KEY)
    assert stores.read_store(spark, f"{root}/store").count() == 3
    newer = snaps.where(F.col("state") == "COMPLETE")
    older = snaps.where(F.col("state") == "RUNNING")
    for rows in (newer, older, snaps.where("trial_id = 2")):  # the second holds a late, older snapshot
        merged = stores.merge_latest(rows, f"{root}/table", "trial_id", "updated_at")
    assert {r["trial_id"]: r["state"] for r in merged.collect()} == {1: "COMPLETE", 2: "FAIL"}


def test_later_deliveries_merge_into_the_cleaned_table(spark, sf_dir):
    table = tempfile.mkdtemp(prefix="sphaera-samples-")
    samples = read_table(spark, sf_dir, "samples")
    late = F.col("loaded_at") >= F.lit("2026-05-01").cast("timestamp")
    for part in (samples.where(late), samples.where(~late), samples.where(late)):
        merged = merge_deliveries(part, table)
    valid = merged.where("status = 'valid'").select(*cleaning.SAMPLE_COLUMNS)
    expected = cleaning.clean_samples(samples)
    assert valid.count() == expected.count() and valid.exceptAll(expected).count() == 0
    assert merged.where("status = 'rejected' and reason is null").count() == 0


def test_loading_checkpoints_reads_only_their_partitions(spark):
    root = tempfile.mkdtemp(prefix="sphaera-checkpoints-")
    weights = spark.range(60).selectExpr("id % 3 as study_id", "id % 6 as trial_id", "cast(id div 6 as int) as epoch", "0 as layer", "id as weight")
    stores.write_checkpoints(weights, f"{root}/store")
    keys = materialize(stores.latest_checkpoint_keys(spark, f"{root}/store"), f"{root}/keys")
    loaded = stores.load_checkpoints(spark, f"{root}/store", keys)
    assert sorted(r["weight"] for r in loaded.collect()) == list(range(54, 60))
    assert "dynamicpruning" in loaded._jdf.queryExecution().executedPlan().toString()


def _pieces(df, n):
    """``df`` cut into ``n`` pieces in shuffled row order, as deliveries arriving in any order."""
    pdf = df.toPandas().sample(frac=1.0, random_state=0)
    return [pdf.iloc[idx] for idx in np.array_split(np.arange(len(pdf)), n)]


def _deliver(spark, piece, schema, folder, name):
    spark.createDataFrame(piece, schema=schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_trial_monitor_restart_counts_once(spark, sf_dir):
    epochs = spark.read.parquet(f"{sf_dir}/epochs.parquet")
    root = tempfile.mkdtemp(prefix="sphaera-stream-")
    src = f"{root}/in"
    pieces = _pieces(epochs, 4)
    # The first run sees two pieces; the restart sees the other two and a repeated first piece.
    for i in (0, 1):
        _deliver(spark, pieces[i], epochs.schema, src, f"part{i}")
    monitors.trial_monitor(spark, src + "/*", f"{root}/out", schema=epochs.schema)
    for i in (2, 3):
        _deliver(spark, pieces[i], epochs.schema, src, f"part{i}")
    _deliver(spark, pieces[0], epochs.schema, src, "repeat")
    res = {r["trial_id"]: r for r in monitors.trial_monitor(spark, src + "/*", f"{root}/out", schema=epochs.schema).collect()}
    exp = study.unique_epochs(epochs).groupBy("trial_id").agg(F.count(F.lit(1)).alias("n"), F.max("epoch").alias("m")).collect()
    assert {r["trial_id"]: (r["n"], r["m"]) for r in exp} == {k: (v["n_epochs"], v["last_epoch"]) for k, v in res.items()}


def test_sample_validation_stream_equals_batch_clean(spark, sf_dir):
    samples = spark.read.parquet(f"{sf_dir}/samples.parquet")
    root = tempfile.mkdtemp(prefix="sphaera-stream-")
    for i, piece in enumerate(_pieces(samples, 3)):
        _deliver(spark, piece, samples.schema, f"{root}/in", f"part{i}")
    clean, _ = monitors.sample_validation(spark, root + "/in/*", f"{root}/out", schema=samples.schema, max_files_per_trigger=1)
    batch = cleaning.clean_samples(samples)
    assert clean.count() == batch.count() == clean.join(batch.select("sample_id", "loaded_at"), ["sample_id", "loaded_at"]).count()


def test_pruning_stream_decides_touched_brackets_only(spark):
    """Two studies report in turn over a restart; a trial first reports before it is known."""
    from sphaera.operators import search

    schema = "trial_id long, epoch int, val_loss double"
    trials = spark.createDataFrame([(i, 1 + i % 2, i) for i in range(40)], "trial_id long, study_id long, trial_number long")
    studies = spark.createDataFrame([(1, "tuning"), (2, "tuning")], "study_id long, kind string")
    losses = [(i, e, float((i * 7) % 11)) for i in range(40) for e in (26, 51)]
    root = tempfile.mkdtemp(prefix="sphaera-stream-")
    known = trials.where("trial_id <> 4")
    for name, study, e in (("a", 0, 26), ("b", 1, 26), ("c", 0, 51), ("d", 1, 51)):
        rows = [r for r in losses if r[0] % 2 == study and r[1] == e]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/{name}")
        result = monitors.pruning_decisions(spark, root + "/in/*", known if name == "a" else trials, studies, f"{root}/out", spark.createDataFrame([], schema).schema)
    expected = search.successive_halving(trials, spark.createDataFrame(losses, schema), studies)
    assert sorted(map(tuple, result.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    batches = {r["batch_id"]: {x["study_id"] for x in spark.read.parquet(f"{root}/out/decisions/batch_id={r['batch_id']}").collect()}
               for r in spark.read.parquet(f"{root}/out/decisions").select("batch_id").distinct().collect()}
    assert {2} in batches.values() and len(batches) == 4
