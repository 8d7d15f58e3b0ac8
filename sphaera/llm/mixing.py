"""Mixing sources to target weights by Poisson replication.

A document of a source whose target share is ``w`` is wanted ``w * N / n``
times, where ``N`` and ``n`` count all documents and those of its source. Its
number of copies is drawn from the Poisson distribution with that mean, by
inverting the distribution at a uniform number hashed from the row, so every
task decides alone and a repeated run decides alike. A large mean is cut into
equal parts of at most ``MOST_RATE``, and the numbers drawn for them are added.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.session import new_run_dir
from sphaera.tables import materialize


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(0), P(0..1), ... up to where the rest is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("sums"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.ln(rate) - F.ln(k)
        return F.struct(log_p.alias("log_p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + F.exp(log_p))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["sums"]).otherwise(F.array(F.lit(1.0)))


MOST_RATE = 64


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares, in random order.

    ``docs`` has ``source``; all columns are kept, and ``copy`` (0, 1, ...)
    numbers the copies of a row. ``weights`` gives the target weight of each
    source, scaled to sum to one over the sources present; a source that it does
    not name gets none. Without weights all sources count alike. Rows whose
    source is null form a source of their own, named ``None`` in ``weights``.
    The expected number of rows is the number of input rows. An input column
    named ``copy`` is replaced.

    Rows equal in ``doc_id`` and ``text`` (in all columns, where both are missing) get equal draws, so they are repeated alike. The result is sorted
    by a hashed number, which is the global shuffle.
    """
    spark = docs.sparkSession
    docs = docs.drop("copy")
    counts = docs.groupBy("source").agg(F.count("*").alias("_n"))
    if weights is None:
        weighted = counts.withColumn("_w", F.lit(1.0))
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "_s string, _w double")
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(0.0, ["_w"])
    weighted = materialize(weighted, new_run_dir(spark, "source-counts"))
    total = weighted.agg(F.sum("_n").alias("_all"), F.sum("_w").alias("_sum"))
    rate = F.coalesce(F.try_divide(F.col("_w") * F.col("_all"), F.col("_sum") * F.col("_n")), F.lit(0.0))
    parts = F.greatest(F.ceil(rate / MOST_RATE), F.lit(1)).cast("int")
    rates = weighted.crossJoin(total).select(F.col("source").alias("_s"), parts.alias("_parts"), poisson_steps(rate / parts).alias("_steps"))
    rates = materialize(rates, new_run_dir(spark, "source-rates"))

    columns = [F.col(f"`{c}`") for c in docs.columns]
    identity = F.xxhash64(F.lit(seed), *([c for c, name in zip(columns, docs.columns) if name in ("doc_id", "text")] or columns))

    def add_draw(copies: Column, part: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), F.col("row") + part), 11) / F.lit(float(1 << 53))
        return copies + F.size(F.filter("_steps", lambda p: p <= draw))

    drawn = (
        docs.select(F.struct(*columns).alias("doc"), identity.alias("row"))
        .join(rates, F.col("doc.source").eqNullSafe(F.col("_s")))
        .withColumn("copies", F.aggregate(F.sequence(F.lit(0), F.col("_parts") - 1), F.lit(0), add_draw))
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    return drawn.orderBy(F.xxhash64(F.lit("order"), "row", "copy")).select("doc.*", "copy")
