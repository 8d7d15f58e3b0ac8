"""Feature arrays: naming decoded columns, model-input vectors, slices and point clouds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphaera.functions.geometry import spherical_to_cartesian
from sphaera.functions.numeric import parse_double

ANGULAR_NAMES = ["zen", "azi", "uFac"]
CARTESIAN_NAMES = ["x", "y", "z", "uFac"]


def feature_names(width, stem):
    """Column names of a w-wide feature row: angular if w = 3 or the stem holds 'X3', Cartesian if w = 4 or 'X4', else sph_i.

    A rule that names more columns than w names only the first w; positions
    beyond a rule's names keep ``sph_i``.
    """
    generic = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.concat(F.lit("sph_"), i.cast("string")))

    def named(names):
        arr = F.array(*[F.lit(n) for n in names])
        return F.transform(generic, lambda g, i: F.when(i < len(names), F.element_at(arr, i + 1)).otherwise(g))

    angular = (width == 3) | F.contains(stem, F.lit("X3"))
    cartesian = (width == 4) | F.contains(stem, F.lit("X4"))
    return F.when(angular, named(ANGULAR_NAMES)).when(cartesian, named(CARTESIAN_NAMES)).otherwise(generic)


def name_features(decoded: DataFrame) -> DataFrame:
    """One row per array element and one for the target F_1 (index w), for rows with features."""
    rows = decoded.where(F.col("features").isNotNull()).withColumn("_w", F.size("features"))
    names = feature_names(F.col("_w"), F.col("stem"))
    elems = F.arrays_zip(names.alias("name"), F.col("features").alias("value"))
    feats = rows.select("stem", "row_idx", F.posexplode(elems).alias("column_index", "e")).select(
        "stem", "row_idx", F.col("e.name").alias("column_name"), F.col("column_index").cast("int"), F.col("e.value").alias("value")
    )
    target = rows.select("stem", "row_idx", F.lit("F_1").alias("column_name"), F.col("_w").cast("int").alias("column_index"),
                         F.col("f_1").alias("value"))
    return feats.unionByName(target)


def assemble_feature_vectors(scaled: DataFrame) -> DataFrame:
    """Model input: scaled features and target rounded to 32-bit floats, rows unchanged."""
    return scaled.select(
        "sample_id", "dataset", "split", F.col("features").cast("array<float>").alias("features"),
        F.col("f_1_scaled").cast("float").alias("target"),
    )


def slice_by_factor(clean: DataFrame, u: float = 100.0, dataset: str = "X3") -> DataFrame:
    """Angular samples measured at exactly load factor ``u``: sample_id, zen, azi, f_1.

    Asking for a dataset without zen, azi and ufac columns is an error.
    """
    if dataset not in ("X3",):
        raise ValueError(f"dataset {dataset!r} has no zen, azi and ufac columns")
    missing = [c for c in ("zen", "azi", "ufac", "f_1") if c not in clean.columns]
    if missing:
        raise ValueError(f"samples lack columns {missing}")
    return clean.where((F.col("dataset") == dataset) & (F.col("ufac") == F.lit(float(u)))).select("sample_id", "zen", "azi", "f_1")


def radial_point_cloud(predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """True (label 1) and predicted (label 2) raw values of scored X3 samples as 3-D points on their angles."""
    preds = predictions.dropDuplicates(["prediction_id"]).select("prediction_id", "trial_id", "sample_id", "y_test_original", "y_pred_original")
    x3 = clean.where(F.col("dataset") == "X3").select("sample_id", "zen", "azi")
    j = preds.join(x3, "sample_id")
    radii = F.array(
        F.struct(F.lit(1).alias("radius_label"), parse_double("y_test_original").alias("r")),
        F.struct(F.lit(2).alias("radius_label"), parse_double("y_pred_original").alias("r")),
    )
    pts = j.select("prediction_id", "trial_id", "zen", "azi", F.explode(radii).alias("p")).select(
        "prediction_id", "trial_id", "zen", "azi", "p.radius_label", "p.r"
    ).where(~F.isnan("r") & F.col("r").isNotNull())
    x, y, z = spherical_to_cartesian("zen", "azi", "r")
    return pts.select("prediction_id", F.col("radius_label").cast("int"), "trial_id", "r", x.alias("x"), y.alias("y"), z.alias("z"))

