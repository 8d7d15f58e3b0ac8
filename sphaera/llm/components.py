"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphaera.session import new_run_dir
from sphaera.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (``a``, ``b``): one row ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Both keep
    the graph connected and turn it into stars around the smallest nodes within
    a logarithmic number of steps. Each step is an aggregate and a join. The rows
    of a node with very many neighbours are joined in one task until adaptive
    execution finds them large enough to split. Every step is written before the
    next, so a lost executor repeats one step only.
    """
    spark = edges.sparkSession
    stars = materialize(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(),
        new_run_dir(spark, "component-edges"),
    )
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.where("u <> v").distinct(), new_run_dir(spark, "component-edges"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        stars = materialize(small, new_run_dir(spark, "component-edges"))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = now
