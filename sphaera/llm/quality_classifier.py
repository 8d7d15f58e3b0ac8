"""Document quality by regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed document statistics. Its covariance
is shrunk towards a multiple of the pooled diagonal, which keeps it invertible,
and its Cholesky factor is computed once. A document's score comes from the
difference of the two log densities, each a squared Mahalanobis distance from a
triangular solve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphaera.llm.statistics import features, with_statistics
from sphaera.session import new_run_dir
from sphaera.tables import materialize

SHRINKAGE = 0.1
#: Log-density differences are divided by this before the logistic function, as the statistics are not Gaussian.
TEMPERATURE = 4.0


@dataclass(frozen=True)
class Gaussian:
    """Log density of one class, with its prior, from a cached lower Cholesky factor."""

    mean: np.ndarray
    factor: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = np.linalg.solve(self.factor, (x - self.mean).T)
        return self.constant - 0.5 * np.einsum("ij,ij->j", z, z)


def transformed() -> dict:
    """The features as the classifier sees them: long-tailed shares are put on a log scale."""
    plain = {"word_length", "distinct_word_rate", "log_words"}
    return {f: c if f in plain else F.log1p(100 * c) for f, c in features().items()}


def fit_classes(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> dict[int, Gaussian]:
    """One Gaussian per class of ``labelled`` (``label`` and the transformed features), from sums over all rows."""
    names = list(transformed())
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = labelled.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(f) for f in names]).alias("first"),
        F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("second"),
    )
    moments = {}
    for row in sums.collect():
        mean = np.array(row["first"]) / row["n"]
        second = np.zeros((len(names), len(names)))
        for (i, j), s in zip(pairs, row["second"]):
            second[i, j] = second[j, i] = s / row["n"]
        moments[row["label"]] = (row["n"], mean, second - np.outer(mean, mean))
    total = sum(n for n, _, _ in moments.values())
    pooled = sum(n * np.diag(c) for n, _, c in moments.values()) / total if moments else None
    out = {}
    for label, (n, mean, covariance) in moments.items():
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + np.diag(shrinkage * pooled + 1e-4))
        out[label] = Gaussian(mean, factor, float(np.log(n / total) - np.log(np.diag(factor)).sum()))
    return out


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). A document is held out, and teaches nothing, when
    the CRC-32 of its id as text leaves 2 on division by 4. Scores depend on the
    text alone.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1; null texts count as empty)
    and ``predicted`` (1 from ``threshold`` on), one row per input row. Rows
    without a doc_id are scored but teach nothing, and their ``held_out`` is
    false. When only one class is labelled every score is that class; without labels it is 0.5.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    measured = materialize(
        with_statistics(docs, ["doc_id"]).select("doc_id", held_out.alias("held_out"), *[c.alias(f) for f, c in transformed().items()]),
        new_run_dir(spark, "quality-features"),
    )
    marks = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
    classes = fit_classes(measured.where("not held_out").join(marks, F.col("doc_id") == F.col("_id")))
    names = list(transformed())

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(classes) == 2:
                x = frame[names].to_numpy()
                difference = classes[1].log_density(x) - classes[0].log_density(x)
                scores = 1 / (1 + np.exp(-np.clip(difference / TEMPERATURE, -500, 500)))
            else:
                scores = np.full(len(frame), float(next(iter(classes), 0.5)))
            yield frame[["doc_id", "held_out"]].assign(score=scores, predicted=(scores >= threshold).astype("int32"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return measured.mapInPandas(score, f"doc_id {id_type}, held_out boolean, score double, predicted int")
