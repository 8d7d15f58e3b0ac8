"""The shared stages of every sample job: clean, split, fit and scale.

Each stage is written once as a Parquet table under a fresh run folder in
the session's checkpoint directory and read back, so later stages and any
retried task start from the written table, not from the raw deliveries.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sphaera.operators import cleaning, scaling, splitting
from sphaera.session import new_run_dir
from sphaera.sources import stores
from sphaera.tables import materialize, read_table, table_path


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Size and modification time of the samples files, so a changed input gets new stages."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "samples"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ()
    st = fs.getContentSummary(path)
    return (int(st.getLength()), int(st.getFileCount()), int(fs.getFileStatus(path).getModificationTime()))


def merge_deliveries(deliveries: DataFrame, table: str) -> DataFrame:
    """Merge delivered samples into the assessed sample table at ``table``, the latest delivery of each sample winning.

    The table has a folder of valid and one of rejected samples. Later
    deliveries are merged by calling this again; merging the same ones changes nothing.
    """
    return stores.merge_latest(cleaning.assess_deliveries(deliveries), table, "sample_id", "loaded_at", ["status"])


class SampleStages:
    """Lazily computed, written stages of the sample pipeline for one input folder.

    Stages written in this session are shared: a later job on the same,
    unchanged input reads the cleaned, split and scaled tables already written
    instead of rebuilding them.
    """

    _shared: dict[tuple, dict] = {}

    def __init__(self, spark: SparkSession, data_dir: str, run_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        if run_dir is None:
            key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _fingerprint(spark, data_dir))
            shared = self._shared.setdefault(key, {"run_dir": new_run_dir(spark, "samples"), "paths": {}})
            self.run_dir = shared["run_dir"]
            self._paths = shared["paths"]
        else:
            self.run_dir = run_dir
            self._paths = {}

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if name in self._paths:
            return self.spark.read.parquet(self._paths[name])
        out = materialize(df, f"{self.run_dir}/{name}", compression="zstd")
        self._paths[name] = f"{self.run_dir}/{name}"
        return out

    @cached_property
    def raw(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "samples")

    @cached_property
    def assessed(self) -> DataFrame:
        if "assessed" not in self._paths:
            merge_deliveries(self.raw, f"{self.run_dir}/assessed")
            self._paths["assessed"] = f"{self.run_dir}/assessed"
        return stores.read_current(self.spark, self._paths["assessed"])

    @cached_property
    def clean(self) -> DataFrame:
        return self.assessed.where("status = 'valid'").select(*cleaning.SAMPLE_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Samples whose latest delivery is invalid, with the reason and the label as delivered."""
        return self.assessed.where("status = 'rejected'").select("sample_id", "dataset", "campaign", "loaded_at", "source_file", "reason")

    @cached_property
    def rows(self) -> DataFrame:
        """Clean samples with split, position and feature array, raw units: written once, with no join on the sample."""
        carried = ["campaign", "features", "f_1"]
        return self._keep(splitting.split_samples(scaling.with_features(self.clean), carry=carried), "split_samples")

    @cached_property
    def splits(self) -> DataFrame:
        return self.rows.select("sample_id", "dataset", "split", "position")

    def scaler(self, method: str = "standard") -> DataFrame:
        key = f"_scaler_{method}"
        if key not in self.__dict__:
            self.__dict__[key] = self._keep(scaling.fit_scaler(self.rows, method), f"scaler_{method}")
        return self.__dict__[key]

    @cached_property
    def scaled(self) -> DataFrame:
        """Every clean sample scaled with the standard scaler fitted on training rows."""
        return self._keep(
            scaling.apply_scaler(self.rows, self.scaler("standard")).select(
                "sample_id", "dataset", "split", "features", "f_1_scaled"
            ),
            "scaled_samples",
        )
