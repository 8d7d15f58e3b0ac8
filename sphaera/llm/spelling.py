"""Spelling variants: words one typing error apart, and the common word each rare one stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.session import new_run_dir
from sphaera.tables import materialize

CHUNKS = 4


def _chunked(words: DataFrame, extra: int) -> DataFrame:
    """Each word once per chunk: ``gap`` is the chunk's text and ``rest`` the text around it.

    Chunks are cut as in a word that is ``extra`` characters shorter, and the gap takes those characters up. So what
    lies behind the gap is a gram of this word that stands ``extra`` places to the right of the shorter word's chunk.
    """
    size = F.length("word") - extra

    def cut(i: Column) -> Column:
        start, end = F.floor(i * size / CHUNKS), F.floor((i + 1) * size / CHUNKS) + extra
        rest = F.concat(F.substring("word", F.lit(1), start), F.substring("word", end + 1, F.length("word")))
        return F.struct(i.alias("chunk"), F.substring("word", start + 1, end - start).alias("gap"), rest.alias("rest"))

    chunks = F.transform(F.array(*map(F.lit, range(CHUNKS))), cut)
    return words.select("word", "n", size.alias("size"), F.lit(extra).alias("extra"), F.inline(chunks))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``a``, ``b``, with counts ``a_n``, ``b_n``) that differ by one character, each pair in one order.

    One edit leaves one half of a word whole, and of the other half, cut in two again, one chunk. The shorter word
    gives its chunks where they stand; the longer one gives the grams that stand there or one place on. The join asks
    for equal text on both sides of the one damaged chunk, so few pairs remain to be compared, and those by
    that chunk alone.
    """
    plain = _chunked(words, 0)
    left = plain.select("size", "chunk", "rest", F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("gap").alias("a_gap"))
    right = plain.unionByName(_chunked(words, 1)).withColumnsRenamed({"word": "b", "n": "b_n", "gap": "b_gap"})
    met = left.join(right, ["size", "chunk", "rest"]).where("extra = 1 OR a < b")
    return met.where(F.levenshtein("a_gap", "b_gap", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` over ``form``: every step doubles the distance covered."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots, new_run_dir(roots.sparkSession, "spelling-roots"))
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every frequent enough word of column ``word`` with the more common spelling it is a variant of.

    ``words`` has a row per occurrence; other columns are ignored, as are nulls and words of fewer than
    ``least_length`` characters or ``least_count`` occurrences. Two words are near if one inserted, deleted or replaced
    character turns one into the other. A word's form is its most frequent near word (ties: the first in character
    order) if that occurs at least ``ratio`` times as often.

    Returns one row per word: ``word``, ``form`` (null without one), ``root`` (the last word over forms, or the word
    itself), ``n`` occurrences, ``n_near`` near words, and ``form_n``, the form's occurrences.
    """
    spark = words.sparkSession
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = materialize(counts, new_run_dir(spark, "spelling-words"))
    pairs = near_words(counts)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word")).alias("near")),
    )))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    judged = counts.join(nearest, "word", "left").withColumn("best", F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")))
    judged = judged.select("word", F.col("best.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.n")).alias("form_n"))
    judged = materialize(judged, new_run_dir(spark, "spelling-forms"))
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
