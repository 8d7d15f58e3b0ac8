"""Streaming jobs over arriving epoch logs, predictions, samples, trials and array files.

Every job keeps its running state in Spark's state store (deduplication and
aggregates in update mode) or in a :class:`~sphaera.streaming.core.BatchLog`,
and records progress in a checkpoint folder under ``out``. Running a job
again with the same ``out`` resumes from its checkpoint: rows already
counted are not counted again. Each job returns its current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sphaera.operators import cleaning, search, study
from sphaera.operators.metrics import r2_expr
from sphaera.sources import npy
from sphaera.streaming.core import BatchLog, file_stream, run_to_end


def _schema(spark: SparkSession, path: str, schema: T.StructType | None) -> T.StructType:
    return schema if schema is not None else spark.read.parquet(path).schema


def trial_monitor(spark: SparkSession, epochs_path: str, out: str, schema: T.StructType | None = None,
                  max_files_per_trigger: int | None = None, target_nmae: float = 3.0) -> DataFrame:
    """Per trial: distinct epochs, last epoch, best validation loss and its first epoch, first epoch at the target, NaN seen, last log time."""
    s = file_stream(spark, epochs_path, _schema(spark, epochs_path, schema), max_files_per_trigger)
    d = s.dropDuplicates(["trial_id", "epoch"])
    agg = d.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(~F.isnan("val_loss"), F.struct("val_loss", "epoch"))).alias("_best"),
        F.min(F.when((F.col("val_nmae") <= target_nmae) & ~F.isnan("val_nmae"), F.col("epoch"))).alias("first_target_epoch"),
        F.max(F.isnan("val_loss").cast("int")).alias("_nan"),
        F.max("logged_at").alias("last_logged_at"),
    )
    log = BatchLog(spark, f"{out}/state")
    run_to_end(agg, log.write, f"{out}/_checkpoint")
    return log.latest(["trial_id"]).select(
        "trial_id", F.col("n_epochs").cast("long"), F.col("last_epoch").cast("int"),
        F.col("_best.val_loss").alias("best_val_loss"), F.col("_best.epoch").cast("int").alias("best_epoch"),
        F.col("first_target_epoch").cast("int"), (F.col("_nan") == 1).alias("has_nan"), "last_logged_at",
    )


def prediction_metrics(spark: SparkSession, predictions_path: str, out: str, schema: T.StructType | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running n_rows, MSE, MAE and R² per model; a repeated prediction_id counts once, across restarts too."""
    s = file_stream(spark, predictions_path, _schema(spark, predictions_path, schema), max_files_per_trigger)
    kept = s.where(~F.isnan("true_value") & ~F.isnan("predicted_value")).dropDuplicates(["prediction_id"])
    rows = kept.select("trial_id", F.col("true_value").alias("y"), (F.col("true_value") - F.col("predicted_value")).alias("e"))
    agg = rows.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("e") * F.col("e")).alias("mse"), F.avg(F.abs("e")).alias("mae"),
        r2_expr().alias("r2"),
    )
    log = BatchLog(spark, f"{out}/state")
    run_to_end(agg, log.write, f"{out}/_checkpoint")
    return log.latest(["trial_id"]).select("trial_id", F.col("n_rows").cast("long"), "mse", "mae", "r2")


def campaign_counts(spark: SparkSession, samples_path: str, out: str, schema: T.StructType | None = None,
                    max_files_per_trigger: int | None = None, late_hours: float = 24.0) -> DataFrame:
    """Per campaign and UTC day of measurement: distinct deliveries, distinct samples and late deliveries.

    No watermark is set, so no row is ever dropped as late. Two streams share
    the source: one deduplicates deliveries, the other samples per day.
    """
    sch = _schema(spark, samples_path, schema)
    day = F.window("recorded_at", "1 day").start.alias("window_start")

    s1 = file_stream(spark, samples_path, sch, max_files_per_trigger)
    deliveries = s1.dropDuplicates(["sample_id", "loaded_at"]).groupBy("campaign", day).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(cleaning.lateness_hours() > late_hours).alias("n_late"),
    )
    log1 = BatchLog(spark, f"{out}/deliveries")
    run_to_end(deliveries, log1.write, f"{out}/_checkpoint_deliveries")

    s2 = file_stream(spark, samples_path, sch, max_files_per_trigger)
    per_day = s2.select("campaign", "sample_id", day).dropDuplicates(["campaign", "window_start", "sample_id"])
    samples = per_day.groupBy("campaign", "window_start").agg(F.count(F.lit(1)).alias("n_samples"))
    log2 = BatchLog(spark, f"{out}/samples")
    run_to_end(samples, log2.write, f"{out}/_checkpoint_samples")

    a = log1.latest(["campaign", "window_start"])
    b = log2.latest(["campaign", "window_start"])
    return a.join(b, ["campaign", "window_start"]).select(
        "campaign", "window_start", F.col("n_rows").cast("long"), F.col("n_samples").cast("long"), F.col("n_late").cast("long")
    )


def _latest_per_key(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Streaming aggregate holding, per key, the row with the largest ``order`` value seen so far."""
    cols = [c for c in stream.columns]
    return stream.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")).select("_row.*")


def study_leaderboard(spark: SparkSession, trials_path: str, out: str, schema: T.StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each study's best complete trial, counting every trial by its latest snapshot whatever the arrival order."""
    s = file_stream(spark, trials_path, _schema(spark, trials_path, schema), max_files_per_trigger)
    latest = _latest_per_key(s, "trial_id", "updated_at")
    log = BatchLog(spark, f"{out}/trials")
    run_to_end(latest, log.write, f"{out}/_checkpoint")
    current = log.latest(["trial_id"])
    return study.best_trial(current)


def sample_validation(spark: SparkSession, samples_path: str, out: str, schema: T.StructType | None = None,
                      max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The cleaned sample table kept current as deliveries arrive, and the quarantine of invalid latest deliveries.

    The state holds each sample's latest delivery; every changed sample is
    assessed again, so a newer invalid delivery removes a sample that an older
    valid one had admitted.
    """
    s = file_stream(spark, samples_path, _schema(spark, samples_path, schema), max_files_per_trigger)
    latest = _latest_per_key(s.select(*cleaning.SAMPLE_COLUMNS), "sample_id", "loaded_at")
    log = BatchLog(spark, f"{out}/latest")

    def assess(batch: DataFrame, batch_id: int) -> None:
        assessed = batch.withColumn("_norm", cleaning.normalise_label("dataset"))
        assessed = assessed.withColumn("reason", cleaning.rejection_reason(F.col("_norm")))
        log.write(assessed, batch_id)

    run_to_end(latest, assess, f"{out}/_checkpoint")
    current = log.latest(["sample_id"])
    clean = current.where(F.col("reason").isNull()).withColumn("dataset", F.col("_norm")).select(*cleaning.SAMPLE_COLUMNS)
    quarantine = current.where(F.col("reason").isNotNull()).select("sample_id", "dataset", "campaign", "loaded_at", "source_file", "reason")
    return clean, quarantine


def npy_ingest(spark: SparkSession, files_path: str, out: str, schema: T.StructType | None = None,
               max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode array files as they arrive; pair features with targets over everything decoded so far.

    Each arriving file is decoded in exactly one micro-batch; a restart skips
    committed batches, so no file is decoded twice. A path that is delivered
    again replaces its earlier delivery, whichever of them arrives first.
    """
    s = file_stream(spark, files_path, _schema(spark, files_path, schema), max_files_per_trigger)
    decoded, deliveries = BatchLog(spark, f"{out}/decoded"), BatchLog(spark, f"{out}/deliveries")

    def decode(batch: DataFrame, batch_id: int) -> None:
        versions = batch.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("version"))
        decoded.write(npy.decode_files(npy.latest_files(batch)), batch_id)
        deliveries.write(versions, batch_id)

    run_to_end(s.select("path", "content", "modified_at", "file_id"), decode, f"{out}/_checkpoint", output_mode="append")
    versions = deliveries.read(T._parse_datatype_string("path string, version struct<modified_at: timestamp, file_id: bigint>"))
    current = versions.groupBy("path").agg(F.max_by("batch_id", F.struct("version", "batch_id")).alias("batch_id"))
    rows = decoded.read(T._parse_datatype_string(npy.DECODED_SCHEMA)).join(current, ["path", "batch_id"], "left_semi")
    return npy.pair_files(rows)


def pruning_decisions(spark: SparkSession, epochs_path: str, current: DataFrame, studies: DataFrame, out: str,
                      schema: T.StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rung decisions kept current as validation losses arrive.

    A new report can move every rank of its rungs, so a batch decides the
    brackets it has reports for anew, and leaves the others as they are.
    Reports are stored by study and bracket, which limits what a batch reads.
    Ranking is distributed, so a study may hold most of the trials. Reports of
    a trial that ``current`` does not know yet are kept and count from the
    first batch after a restart that knows it.
    """
    steps = sorted({s for ss in search.RUNGS.values() for s in ss})
    s = file_stream(spark, epochs_path, _schema(spark, epochs_path, schema), max_files_per_trigger)
    reports = s.where(F.col("epoch").isin([x + 1 for x in steps])).select("trial_id", "epoch", "val_loss").dropDuplicates(["trial_id", "epoch"])
    report_log = BatchLog(spark, f"{out}/reports")
    decision_log = BatchLog(spark, f"{out}/decisions")
    bracket = ["study_id", "bracket"]
    owners = current.select("trial_id", "study_id", search.bracket_of(F.col("trial_number")).alias("bracket"))

    def decide(batch: DataFrame, batch_id: int) -> None:
        report_log.write(batch.join(owners, "trial_id", "left"), batch_id, bracket)
        stored = report_log.read()
        adopted = stored.where("study_id IS NULL").drop(*bracket).join(owners, "trial_id")
        owned = stored.where("study_id IS NOT NULL")
        touched = owned.where(F.col("batch_id") == batch_id).select(*bracket).unionByName(adopted.select(*bracket)).distinct()
        seen = owned.unionByName(adopted).join(touched, bracket, "left_semi").select("trial_id", "epoch", "val_loss")
        decision_log.write(search.successive_halving(current, seen, studies), batch_id)

    run_to_end(reports, decide, f"{out}/_checkpoint", output_mode="append")
    rows = decision_log.read()
    last = rows.groupBy(*bracket).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*bracket, "batch_id"]).select(*[c for c in rows.columns if c != "batch_id"])
