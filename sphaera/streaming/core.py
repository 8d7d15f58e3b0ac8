"""Building blocks for exactly-once micro-batch jobs.

A stream reads arriving files with a declared schema; its progress lives in
a checkpoint folder, so a stopped job resumes where it left off. Micro-batch
outputs go to a :class:`BatchLog`: one folder per batch id, written once. A
batch replayed after a failure finds its folder committed and writes nothing,
so restarts never double count.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sphaera.sources import fs


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder receiving files, or one file.

    A single file is addressed with a one-file glob pattern, which the file
    source accepts where a plain file path is refused.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("/"):
        head, base = os.path.split(path)
        path = f"{head}/[{base[0]}]{base[1:]}"
    return reader.parquet(path)


class BatchLog:
    """Append-only table of micro-batch outputs, partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Write one batch's rows unless that batch id is committed; a half-written batch is written anew."""
        target = f"{self.root}/batch_id={batch_id}"
        if fs.exists(self.spark, f"{target}/_SUCCESS"):
            return
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(target)

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        if not fs.exists(self.spark, self.root):
            if schema is None:
                raise FileNotFoundError(self.root)
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
        return self.spark.read.option("basePath", self.root).parquet(self.root)

    def latest(self, key: list[str], schema: T.StructType | None = None) -> DataFrame:
        """Per key, the row of the highest batch id (the latest state of that key)."""
        rows = self.read(schema)
        w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Process everything available now through ``handler`` (foreachBatch), then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
