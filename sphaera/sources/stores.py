"""Parquet stores with idempotent writes.

* The **study store** holds trial records; appending a batch first removes
  rows already stored (``left_anti`` on the record key), so a retried append
  adds nothing and never alters a stored row.
* A **current table** holds the latest row per key: trials by their snapshots,
  samples by their deliveries. A merge writes a new version folder from the
  previous version and the arriving rows; readers use the highest version.
  Merging the same rows again gives the same table.
* The **checkpoint store** holds model weights partitioned by study, trial and
  epoch, so loading a model reads only that model's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sphaera.sources import fs

TRIAL_KEY = ["trial_id", "updated_at"]


def append_new(batch: DataFrame, store: str, key: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``batch`` whose key is not yet in ``store``.

    Exact copies within the batch are written once; a retried append adds nothing.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(key))
    if fs.exists(spark, store):
        stored = spark.read.parquet(store).select(*key)
        fresh = fresh.join(stored, list(key), "left_anti")
    w = fresh.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store)


def _latest_version(spark: SparkSession, table: str) -> int | None:
    versions = [int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, table) if d.startswith("v=")]
    return max(versions) if versions else None


def read_current(spark: SparkSession, table: str) -> DataFrame:
    v = _latest_version(spark, table)
    if v is None:
        raise FileNotFoundError(f"no current table at {table}")
    return spark.read.parquet(f"{table}/v={v:08d}")


def merge_latest(rows: DataFrame, table: str, key: str, updated: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Merge rows into a current table: per ``key`` the latest ``updated`` wins, whichever arrives first.

    Rows equal in both are copies. Returns the table as it is after the merge.

    The latest row is the one without a row before it. A row number would let Spark cut
    each group before the shuffle as well, for which it sorts, and spills, whole input
    files; most keys have one row, so that would save nothing.
    """
    spark = rows.sparkSession
    v = _latest_version(spark, table)
    combined = rows if v is None else read_current(spark, table).unionByName(rows)
    w = Window.partitionBy(key).orderBy(F.col(updated).desc())
    current = combined.withColumn("_older", F.lag(F.lit(True)).over(w)).where(F.col("_older").isNull()).drop("_older")
    current.write.partitionBy(*partition_by).option("compression", "zstd").parquet(f"{table}/v={0 if v is None else v + 1:08d}")
    return read_current(spark, table)


CHECKPOINT_PARTITIONS = ["study_id", "trial_id", "epoch"]


def write_checkpoints(weights: DataFrame, store: str) -> None:
    """Add checkpoint rows (with study_id) to the store; rows already stored are skipped."""
    append_new(weights, store, ["study_id", "trial_id", "epoch", "layer"], CHECKPOINT_PARTITIONS)


def latest_checkpoint_keys(spark: SparkSession, store: str) -> DataFrame:
    """(study_id, trial_id, epoch) of each trial's largest stored epoch, from partition columns only."""
    return spark.read.parquet(store).select(*CHECKPOINT_PARTITIONS).distinct().groupBy("study_id", "trial_id").agg(
        F.max("epoch").alias("epoch")
    )


def load_checkpoint(spark: SparkSession, store: str, study_id: int, trial_id: int, epoch: int) -> DataFrame:
    """One model's layers; the filter on partition columns limits the scan to that model's folder."""
    return spark.read.parquet(store).where(
        (F.col("study_id") == study_id) & (F.col("trial_id") == trial_id) & (F.col("epoch") == epoch)
    )


def load_checkpoints(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """Layers of the requested (study_id, trial_id, epoch) models.

    ``keys`` should be a written table: Spark then knows its size, broadcasts it
    while it is small and prunes the store's partitions by it. It prunes only by
    filtered tables, hence the filter that every key passes.
    """
    requested = keys.where(F.col("trial_id").isNotNull() & (F.col("epoch") >= 0))
    return spark.read.parquet(store).join(requested, CHECKPOINT_PARTITIONS, "left_semi")
