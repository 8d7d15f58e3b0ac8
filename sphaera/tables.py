"""Reading the workload's Parquet tables from a folder given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("samples", "studies", "trials", "epochs", "weights", "predictions", "npy_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the workload, read as Parquet so filters and projections push down."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting the lineage.

    Stage outputs that several later steps read are written once, so a lost
    executor recomputes from the written table rather than from raw input.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_predictions(df: DataFrame, path: str) -> DataFrame:
    """:func:`materialize` for tables with a row per model and sample.

    Samples recur with every model, so a large dictionary stores their values once
    per file part. Pages hold the rows of many models, so that Zstandard also packs the
    order of the samples, which is the same for each.
    """
    pages = {"parquet.dictionary.page.size": 16 << 20, "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 4 << 20}
    return materialize(df, path, compression="zstd", **pages)
