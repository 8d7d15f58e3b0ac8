"""Passages that several documents share, by a sparse suffix array.

Every passage selects one of its own positions: where its smallest seed, a run of
a few words, begins. Only the suffixes that begin there are kept, about one in 20,
and two copies of a passage keep the same one. A suffix carries hashes of
the passages that selected it, which tell how far a match reaches to both sides.

The suffixes are sorted by their seeds. One whose neighbours begin with other
words is in no shared passage and goes at once. Equal suffixes of several
documents are shared as a whole; the others are extended passage by passage.
Equal suffixes count as one there, so the work grows with the differing ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphaera.llm import words
from sphaera.llm.passages import join_spans
from sphaera.session import new_run_dir
from sphaera.tables import materialize

#: Words by which a passage selects a position and by which suffixes are sorted.
SEED_WORDS = 8


def first_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value, the first of equal ones, in every run of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at


def _suffixes(least_words: int):
    """Texts to suffixes: words before the first passage that selected it, seed hash, and hashes of these passages in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, w in words.slices(batch.column(1)):
                passages = words.shingle_hashes(w.hashes, least_words)
                text = np.repeat(np.arange(len(w)), np.diff(w.first))[: len(passages)]
                whole = np.flatnonzero(np.arange(len(text)) + least_words <= w.first[1:][text])
                if not len(whole):
                    continue
                seeds = words.shingle_hashes(w.hashes, SEED_WORDS)
                chosen = first_minima(seeds, least_words - SEED_WORDS + 1)[whole]
                new = np.flatnonzero(np.diff(chosen, prepend=-1))
                start = whole[new]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + text[start])),
                        pa.array((start - w.first[:-1][text[start]]).astype(np.int32)),
                        pa.array(seeds[chosen[new]].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.append(new, len(whole)).astype(np.int32)), pa.array(passages[whole].view(np.int64))),
                    ],
                    names=["doc_id", "start", "seed", "passages"],
                )

    return run


def _beside_equal_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes without those whose neighbours have other seeds; the ends of a batch stay, as their neighbours are elsewhere."""
    for batch in batches:
        seed = batch.column("seed").to_numpy()
        same = np.concatenate(([True], seed[1:] == seed[:-1], [True]))
        yield batch.filter(pa.array((same[1:] | same[:-1])[: len(seed)]))


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Word spans of each document that stand word for word in another document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``start`` and ``end`` (words before the span, and up to its end),
    ``n_words`` and ``other_id`` (a document that shares words of the span). A word
    is in a span exactly if it is in a run of ``least_words`` words that another
    document holds too; touching runs are joined. Documents without one have no
    row. Repetition within one document does not count, nor does a repeated row
    with the same doc_id; rows without a doc_id are left out. Null texts count as
    empty. Passages are compared by 64-bit hashes.
    """
    if least_words < SEED_WORDS:
        raise ValueError(f"passages have at least {SEED_WORDS} words")
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start int, seed long, passages array<long>"
    suffixes = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_suffixes(least_words), schema)
    # A frequent seed may fill many partitions: the range goes on over documents.
    ordered = suffixes.repartitionByRange("seed", "doc_id", "start").sortWithinPartitions("seed")
    kept = ordered.mapInArrow(_beside_equal_seeds, schema).withColumn("suffix", F.xxhash64("passages"))
    kept = materialize(kept, new_run_dir(spark, "suffixes"))

    ends = [F.min("low").alias("low"), F.max("high").alias("high")]
    distinct = kept.groupBy("seed", "suffix", "passages").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    distinct = materialize(distinct, new_run_dir(spark, "distinct-suffixes"))
    differing = distinct.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    whole = distinct.where("low < high").join(differing, "seed", "left_anti").selectExpr(
        "seed", "suffix", "0 as first", "size(passages) - 1 as last", "low", "high"
    )
    passages = distinct.join(differing, "seed", "left_semi").select("seed", "suffix", "low", "high", F.posexplode("passages").alias("at", "passage"))
    shared = passages.groupBy("passage").agg(*ends).where("low < high")
    # All passages of a suffix hold its seed, so they are one span.
    extended = passages.drop("low", "high").join(shared, "passage").groupBy("seed", "suffix").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), *ends
    )
    spans = kept.select("doc_id", "start", "seed", "suffix").join(whole.unionByName(extended), ["seed", "suffix"]).selectExpr(
        "doc_id", "start + first as start", f"start + last + {least_words} as end", "if(doc_id <> low, low, high) as other_id"
    )
    spans = join_spans(spans)
    return spans.selectExpr("doc_id", "start", "end", "end - start as n_words", "other_id")
