"""Cleaning delivered sample rows, and reports on deliveries.

Samples arrive with exact repeats, later re-deliveries of the same
``sample_id`` carrying a corrected target, stray white space or lower case in
the feature-set label, and invalid values. ``clean_samples`` keeps the latest
delivery of each sample and assesses validity on that row alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sphaera.functions.numeric import all_finite, is_finite, is_missing
from sphaera.functions.schema import FEATURE_SETS, SPH_WIDTH

SAMPLE_COLUMNS = [
    "sample_id", "dataset", "campaign", "zen", "azi", "x", "y", "z", "ufac", "sph", "f_1",
    "recorded_at", "loaded_at", "source_file",
]


WHITE_SPACE = " \t\n\r\f\v"


def normalise_label(label: Column | str, keep_unknown: bool = False) -> Column:
    """Trim white space and match case-insensitively to a known feature set, in its canonical spelling.

    Unknown labels become null, or stay as given with ``keep_unknown``. The
    lookup is one constant map, so the label is trimmed and upper-cased once.
    """
    label = F.col(label) if isinstance(label, str) else label
    key = F.upper(F.trim(label, F.lit(WHITE_SPACE)))
    canonical = F.create_map(*[x for name in FEATURE_SETS for x in (F.lit(name.upper()), F.lit(name))])
    found = F.try_element_at(canonical, key)
    return F.coalesce(found, label) if keep_unknown else found


def latest_delivery(samples: DataFrame) -> DataFrame:
    """One row per sample_id: the delivery with the latest loaded_at.

    Rows equal in (sample_id, loaded_at) are copies, so any of them may win. The
    ``row_number() = 1`` filter lets Spark cut each group before the shuffle.
    """
    w = Window.partitionBy("sample_id").orderBy(F.col("loaded_at").desc())
    return samples.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rejection_reason(dataset: Column | None = None) -> Column:
    """Why a (latest, label-normalised) sample row is invalid; null when it is valid."""
    ds = F.col("dataset") if dataset is None else dataset
    angle_ok = (
        is_finite("zen") & (F.col("zen") >= 0) & (F.col("zen") <= F.lit(math.pi / 2))
        & is_finite("azi") & (F.col("azi") >= 0) & (F.col("azi") <= F.lit(2 * math.pi))
    )
    ufac_ok = is_finite("ufac") & (F.col("ufac") > 0)
    xyz_ok = is_finite("x") & is_finite("y") & is_finite("z")
    sph_width = F.when(ds == "X1", SPH_WIDTH["X1"]).when(ds == "X2", SPH_WIDTH["X2"]).when(ds == "F-din", SPH_WIDTH["F-din"])
    sph_ok = F.coalesce(F.size("sph") == sph_width, F.lit(False)) & all_finite("sph")
    return (
        F.when(ds.isNull(), F.lit("unknown dataset label"))
        .when(~is_finite("f_1"), F.lit("target not finite"))
        .when((ds == "X3") & ~angle_ok, F.lit("angles missing or out of range"))
        .when(ds.isin("X3", "X4") & ~ufac_ok, F.lit("load factor missing or not positive"))
        .when((ds == "X4") & ~xyz_ok, F.lit("direction not finite"))
        .when(ds.isin("X1", "X2", "F-din") & ~sph_ok, F.lit("feature array of wrong length or not finite"))
    )


def assess_deliveries(samples: DataFrame) -> DataFrame:
    """Every delivered row with its ``status`` (valid or rejected) and ``reason``. Valid rows get the canonical label, others keep theirs."""
    label = normalise_label("dataset")
    judged = samples.select(*SAMPLE_COLUMNS, rejection_reason(label).alias("reason"))
    valid = F.col("reason").isNull()
    return judged.withColumn("dataset", F.when(valid, label).otherwise(F.col("dataset"))).withColumn(
        "status", F.when(valid, "valid").otherwise("rejected")
    )


def clean_samples(samples: DataFrame) -> DataFrame:
    """The cleaned sample table: one valid row per sample_id, latest delivery, canonical label."""
    return assess_deliveries(latest_delivery(samples)).where("status = 'valid'").select(*SAMPLE_COLUMNS)


def campaign_quality_report(samples: DataFrame, clean: DataFrame) -> DataFrame:
    """Per campaign: rows delivered, distinct deliveries, samples, re-delivered samples, and clean survivors."""
    per_delivery = samples.groupBy("campaign", "sample_id", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    per_sample = per_delivery.groupBy("campaign", "sample_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("deliveries")
    )
    delivered = per_sample.groupBy("campaign").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("deliveries").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("deliveries") >= 2).alias("n_redelivered"),
    )
    valid = clean.groupBy("campaign").agg(F.count(F.lit(1)).alias("n_valid"))
    return (
        delivered.join(valid, "campaign", "left")
        .select(
            "campaign",
            F.col("n_rows").cast("long"),
            F.col("n_distinct_rows").cast("long"),
            F.col("n_samples").cast("long"),
            F.col("n_redelivered").cast("long"),
            F.coalesce(F.col("n_valid"), F.lit(0)).cast("long").alias("n_valid"),
            (F.coalesce(F.col("n_valid"), F.lit(0)) / F.col("n_samples")).alias("valid_share"),
        )
    )


def lateness_hours(loaded_at: str = "loaded_at", recorded_at: str = "recorded_at") -> Column:
    """Hours from measurement to delivery, microsecond exact."""
    return (F.unix_micros(F.col(loaded_at)) - F.unix_micros(F.col(recorded_at))) / F.lit(3.6e9)


def late_arrival_report(samples: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per campaign: distinct deliveries, how many arrived more than ``late_hours`` late, and the worst delay."""
    distinct = samples.select("campaign", "sample_id", "loaded_at", "recorded_at").dropDuplicates(["sample_id", "loaded_at"])
    lat = lateness_hours()
    return distinct.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lat > late_hours).alias("n_late"),
        (F.count_if(lat > late_hours) / F.count(F.lit(1))).alias("late_share"),
        F.max(lat).alias("max_lateness_hours"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


NULL_COUNT_COLUMNS = ["zen", "azi", "x", "y", "z", "ufac", "sph", "f_1"]


def null_counts(samples: DataFrame) -> DataFrame:
    """Missing values (null or NaN) per normalised label and column, over every delivered row.

    ``sph`` is missing when the array is null or holds a NaN; null elements are not counted.
    """
    sph_missing = F.col("sph").isNull() | F.exists("sph", F.isnan)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in NULL_COUNT_COLUMNS:
        miss = sph_missing if c == "sph" else is_missing(c)
        aggs.append(F.count_if(miss).alias(c))
    wide = samples.withColumn("dataset", normalise_label("dataset", keep_unknown=True)).groupBy("dataset").agg(*aggs)
    stacked = F.stack(
        F.lit(len(NULL_COUNT_COLUMNS)), *[x for c in NULL_COUNT_COLUMNS for x in (F.lit(c), F.col(c))]
    ).alias("column_name", "n_missing")
    return wide.select("dataset", stacked, "n_rows").select("dataset", "column_name", "n_rows", F.col("n_missing").cast("long"))


def approx_distinct_samples(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sample_id per campaign from HyperLogLog++ sketches (relative error ``rsd``)."""
    return samples.groupBy("campaign").agg(F.approx_count_distinct("sample_id", rsd).cast("long").alias("n_samples_approx"))


def distinct_values(clean: DataFrame, datasets: tuple[str, ...] = ("X3", "X4")) -> DataFrame:
    """Distinct load factors of the angular feature sets with their clean-sample counts."""
    return (
        clean.where(F.col("dataset").isin(*datasets))
        .groupBy("dataset", "ufac")
        .agg(F.count(F.lit(1)).alias("n_samples"))
    )
