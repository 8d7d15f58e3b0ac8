"""The corpus jobs over a table folder: each reads whole tables and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sphaera.llm.exact_dedup import exact_duplicates
from sphaera.llm.html_text import extract_text
from sphaera.llm.mixing import mix_sources
from sphaera.llm.near_dedup import near_duplicates
from sphaera.llm.packing import pack_documents
from sphaera.llm.personal_data import find_personal_data
from sphaera.llm.quality_classifier import classify_quality
from sphaera.llm.quality_rules import apply_quality_rules
from sphaera.llm.suffix_dedup import repeated_passages
from sphaera.llm.vector_search import nearest_vectors
from sphaera.llm.window_dedup import near_duplicate_passages
from sphaera.tables import read_table


def vocabulary_path(folder: str | None = None) -> str:
    """Rank file of the byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand word for word in several documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"), least_words=50)


def near_duplicate_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more of which another document holds a near copy."""
    return near_duplicate_passages(read_table(spark, data_dir, "documents"), least_words=50, percent=80)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *[F.col(f"_statistics.{c}") for c in counts],
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
        F.col("_rule").alias("rule"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked at 80 % of shared two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each document closed by token 2."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path(), capacity=1024, end_id=2)


def evenly_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated or left out so that every source holds the same share."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal apart from white space, with the one that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth embedding, searched among all."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
