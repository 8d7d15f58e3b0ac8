"""Streaming jobs run over a table folder: each treats its table's files as the arriving stream.

Each call processes everything available and stops; its state and checkpoint
live in a fresh run folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sphaera.operators import study
from sphaera.session import new_run_dir
from sphaera.streaming import monitors
from sphaera.tables import materialize, read_table, table_path


def stream_trial_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.trial_monitor(spark, table_path(data_dir, "epochs"), new_run_dir(spark, "stream_trial_monitor"))


def stream_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.prediction_metrics(spark, table_path(data_dir, "predictions"), new_run_dir(spark, "stream_prediction_metrics"))


def stream_campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.campaign_counts(spark, table_path(data_dir, "samples"), new_run_dir(spark, "stream_campaign_counts"))


def stream_study_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.study_leaderboard(spark, table_path(data_dir, "trials"), new_run_dir(spark, "stream_study_leaderboard"))


def stream_sample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid samples as of the last delivery; they and the quarantine are written as tables."""
    out = new_run_dir(spark, "stream_sample_validation")
    clean, quarantine = monitors.sample_validation(spark, table_path(data_dir, "samples"), out)
    quarantine.write.parquet(f"{out}/tables/quarantine")
    return materialize(clean, f"{out}/tables/clean")


def stream_npy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all array files that arrived; unreadable files are written to a quarantine table with the reason."""
    out = new_run_dir(spark, "stream_npy_ingest")
    rows, unreadable = monitors.npy_ingest(spark, table_path(data_dir, "npy_files"), out)
    unreadable.write.parquet(f"{out}/quarantine")
    return rows


def stream_pruning_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    current = study.current_trials(read_table(spark, data_dir, "trials"))
    return monitors.pruning_decisions(
        spark, table_path(data_dir, "epochs"), current, read_table(spark, data_dir, "studies"),
        new_run_dir(spark, "stream_pruning_decisions"),
    )
