"""Training data from raw documents: filter, deduplicate, mix and pack, each stage written before the next reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sphaera.llm.exact_dedup import exact_duplicates
from sphaera.llm.mixing import mix_sources
from sphaera.llm.near_dedup import near_duplicates
from sphaera.llm.packing import pack_documents
from sphaera.llm.quality_rules import apply_quality_rules
from sphaera.llm.queries import vocabulary_path
from sphaera.session import new_run_dir, temporary_run_dirs
from sphaera.tables import materialize, read_table


def _read_from_files(docs: DataFrame) -> bool:
    """Whether ``docs`` is a table as read, at most filtered: only then does it offer the place of a row in its file."""
    try:
        return bool(docs.select("_metadata.row_index").columns)
    except AnalysisException:
        return False


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """The row with the smallest doc_id of each group that ``find`` names in column ``group``.

    Rows are grouped by their number, so rows that repeat a doc_id or have none are told apart. The numbers follow
    from the files, in which every read finds the rows at the same place; other input is written first. Only the numbers
    of the rows that stay are kept on disk, and the texts are shuffled once, to meet them.
    """
    spark = docs.sparkSession
    kept = new_run_dir(spark, "kept")
    if not _read_from_files(docs):
        docs = materialize(docs, new_run_dir(spark, "documents"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"))
    with temporary_run_dirs(spark):
        groups = find(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
        members = groups.join(rows.select("row", "doc.doc_id"), "row")
        first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
        kept = materialize(first.select("first.row"), kept)
    return rows.join(kept.hint("merge"), "row", "left_semi").select("doc.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or a rule learned from the labels."""
    judged = apply_quality_rules(docs, read_table(spark, sf_dir, "labels"), docs.columns)
    return judged.where("_kept").select(docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return _one_of_each(docs, exact_duplicates, "keep_id")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: 80 % of five-word shingles shared."""
    return _one_of_each(docs, lambda rows: near_duplicates(rows, shingle_words=5, percent=80), "component_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that all sources weigh the same, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path(), capacity=1024, end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each stage's result is a Parquet table that the next reads."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}"))
    return docs
