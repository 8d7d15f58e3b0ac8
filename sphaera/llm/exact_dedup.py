"""Exact duplicate documents by deterministic block naming.

Each text is cut into blocks of a fixed number of characters. Distinct blocks
are sorted and numbered, so a block's name is an integer that no other block
has. Adjacent pairs of names are then sorted and numbered in turn, which halves
the length each time, until every document is one name. Two documents get the
same name at the same level exactly when their texts are equal; no decision
rests on a hash.

Block texts cross the network once, already combined within each task. Blocks
find their names again by a digest, and a digest shared by two different blocks
would stop the job instead of joining them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.session import new_run_dir
from sphaera.tables import materialize

BLOCK_CHARS = 16384


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, "  +", " ")).otherwise(text)


def _number(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows of ``keys``, sorted within hash partitions and numbered; written, so numbers never change."""
    named = df.select(*keys).distinct().sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())
    return materialize(named, new_run_dir(df.sparkSession, "block-names"))


def name_documents(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``level`` and ``name`` of every document: together they identify its text.

    ``docs`` has ``row_key`` (binary, never null), ``text`` (never null) and
    others, which are kept. Rows that repeat a row_key must repeat the text too.
    """
    spark = docs.sparkSession
    cut = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    blocks = docs.select("*", F.posexplode(cut).alias("at", "block")).drop("text")
    blocks = materialize(blocks.withColumn("digest", F.unhex(F.sha2("block", 256))), new_run_dir(spark, "blocks"))
    names = blocks.select("block", "digest").distinct().sortWithinPartitions("block")
    names = names.select("digest", F.monotonically_increasing_id().alias("name"))
    names = materialize(names, new_run_dir(spark, "block-names"))
    if names.groupBy("digest").count().where("count > 1").take(1):
        raise ValueError("two different blocks share a digest")
    level = materialize(
        blocks.select("row_key", "at", "digest").join(names, "digest").select("row_key", "at", "name"),
        new_run_dir(spark, "block-levels"),
    )
    done, height = [], 0
    while True:
        last = level.groupBy("row_key").agg(F.max("at").alias("last"))
        level = materialize(level.join(last, "row_key"), new_run_dir(spark, "block-levels"))
        done.append(level.where("last = 0").select("row_key", F.lit(height).alias("level"), "name").distinct())
        rest = level.where("last > 0")
        if not rest.take(1):
            break
        pairs = rest.groupBy("row_key", F.expr("at div 2").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = materialize(pairs, new_run_dir(spark, "block-pairs"))
        level = pairs.join(_number(pairs, ["left", "right"]), ["left", "right"]).select("row_key", "at", "name")
        height += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return blocks.where("at = 0").drop("at", "block", "digest").join(out, "row_key")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Groups of documents whose texts are equal once runs of white space count as one space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of the group),
    ``group_size``, ``kept`` (doc_id = keep_id) and ``text_sha256`` (of the
    normalised text). A null text counts as empty. Rows that repeat a doc_id and
    its text all count and are all kept or all dropped. A row without a doc_id is
    kept only when no row of its group has one.
    """
    spark = docs.sparkSession
    text = one_space(F.col("text"))
    rows = docs.select("doc_id", text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    key = F.concat(F.unhex("text_sha256"), F.encode(id_text, "UTF-8")).alias("row_key")
    members = materialize(name_documents(rows.select("*", key), block_chars), new_run_dir(spark, "exact-members"))
    groups = members.groupBy("level", "name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = materialize(groups, new_run_dir(spark, "exact-groups"))
    return members.join(groups, ["level", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
