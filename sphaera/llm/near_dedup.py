"""Near-duplicate documents by min-max hashing.

Every document becomes the set of its distinct word shingles. Under each hash
permutation both the smallest and the largest value are kept, so a signature
needs half as many permutations as with minima alone. Signatures are cut into
bands, and documents that agree on a whole band fall into one family. Within a
family every pair is compared on its full sets, as blocks of a matrix product,
so pairs are never rows and a large family is spread over many tasks.

With 6 values a band and 50 bands, a pair at similarity 0.8 misses every band
with probability (1 - 0.8**6)**50, about one in four million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphaera.llm import words
from sphaera.llm.components import connected_components
from sphaera.session import new_run_dir
from sphaera.tables import materialize

BANDS = 50
BAND_VALUES = 6
#: Shingles and documents that one block of a family holds on average at most; two blocks are compared in one task.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2_000
_COLUMNS = 4096


def _distinct_shingles(texts: pa.Array, k: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text; a text of fewer than ``k`` words is one shingle."""
    for _, w in words.slices(texts, lower=True):
        runs = words.shingle_hashes(w.hashes, k)
        sets = []
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            if b - a >= k:
                s = np.sort(runs[a : b - k + 1])
                sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
            elif b > a:
                sets.append(words.shingle_hashes(w.hashes[a:b], b - a) ^ np.uint64(b - a))
            else:
                sets.append(runs[:0])
        yield sets


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = words.mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:n], seeds[n:] | np.uint64(1)


def min_max_signatures(values: np.ndarray, starts: np.ndarray, n_permutations: int) -> np.ndarray:
    """Smallest and largest value of every set under each permutation: shape (2 * permutations, sets).

    ``values`` holds non-empty sets back to back, each beginning at one of ``starts``.
    """
    signature = np.empty((2 * n_permutations, len(starts)), dtype=np.uint64)
    for i, (flip, factor) in enumerate(zip(*_permutations(n_permutations))):
        permuted = (values ^ flip) * factor
        signature[2 * i] = np.minimum.reduceat(permuted, starts)
        signature[2 * i + 1] = np.maximum.reduceat(permuted, starts)
    return signature


def _fingerprints(k: int, bands: int, band_values: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in _distinct_shingles(batch.column(1), k):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                some = np.flatnonzero(sizes)
                keys = np.zeros((len(sets), bands), dtype=np.uint64)
                digest = np.zeros((len(sets), 2), dtype=np.uint64)
                if len(some):
                    values = np.concatenate([sets[i] for i in some])
                    starts = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
                    signature = min_max_signatures(values, starts, -(-bands * band_values // 2))
                    for b in range(bands):
                        key = np.full(len(some), b + 1, dtype=np.uint64)
                        for row in signature[b * band_values : (b + 1) * band_values]:
                            key = words.mix(key ^ row)
                        keys[some, b] = key
                    digest[some, 0] = np.add.reduceat(words.mix(values ^ np.uint64(1)), starts)
                    digest[some, 1] = np.add.reduceat(words.mix(values ^ np.uint64(2)), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array(sizes),
                        pa.array(digest[:, 0].view(np.int64)),
                        pa.array(digest[:, 1].view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).ravel())
                        ),
                    ],
                    names=["doc_id", "n_shingles", "d1", "d2", "bands"],
                )
                at += len(sets)

    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in _distinct_shingles(batch.column("text"), k):
                part = batch.slice(at, len(sets)).drop_columns(["text"])
                yield part.append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
                at += len(sets)

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    owner, values = owner[order], values[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    column = np.cumsum(np.diff(column, prepend=-1) > 0) - 1
    shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        has = np.zeros((len(sets), min(_COLUMNS, int(column[b - 1]) + 1 - low)), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    return shared


def _link(percent: int):
    """Nodes of two blocks of a family, with their sets, to (node, smallest node it is linked with here)."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"].combine_chunks()]
        sizes = np.array([len(s) for s in sets])
        common = shared_counts(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, True)
        label, before = linked.argmax(axis=1), None
        while before is None or not np.array_equal(label, before):
            before = label
            label = np.where(linked, label[None, :], len(sets)).min(axis=1)
            label = label[label]
        nodes, moved = group["node"].combine_chunks(), np.flatnonzero(label < np.arange(len(sets)))
        return pa.table({"a": nodes.take(pa.array(moved)), "b": nodes.take(pa.array(label[moved]))})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents, chained over links of similar word-shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    split at ASCII white space with A-Z folded. Two documents are linked when
    100 * |intersection| >= ``percent`` * |union| for their sets of distinct
    ``shingle_words``-word shingles; a shorter text is one shingle.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable over links) and ``kept`` (doc_id = component_id), one row per
    input row. Texts without words, null ones included, are linked with nothing.
    Rows that share a doc_id count as one document. A row without a doc_id takes
    the component of the documents with its words and is kept only if there are none.

    Documents with equal sets are joined into one node first, so a group of
    copies costs one row however large it is.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = materialize(
        texts.mapInArrow(
            _fingerprints(shingle_words, BANDS, BAND_VALUES),
            f"doc_id {id_type}, n_shingles long, d1 long, d2 long, bands array<long>",
        ),
        new_run_dir(spark, "near-fingerprints"),
    )
    nodes = materialize(
        prints.where("n_shingles > 0")
        .groupBy("d1", "d2", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
        .where("node is not null"),
        new_run_dir(spark, "near-nodes"),
    )

    bands = nodes.select("node", F.explode("bands").alias("key"))
    heads = bands.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last").select("key", "head")
    heads = materialize(heads, new_run_dir(spark, "near-heads"))
    families = connected_components(bands.join(heads, "key").select(F.col("node").alias("a"), F.col("head").alias("b")))
    sizes = nodes.groupBy("node").agg(F.sum("n_shingles").alias("n"))
    families = materialize(families.join(sizes, "node"), new_run_dir(spark, "near-families"))
    size = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    blocks = families.groupBy("component").agg(F.ceil(size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = families.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", own.alias("own"), "blocks")
    sets = texts.join(members.hint("merge"), "doc_id").mapInArrow(
        _sets(shingle_words), f"node {id_type}, component {id_type}, own int, blocks int, shingles binary"
    )
    links = (
        sets.select("*", other.alias("other"))
        .select("node", "shingles", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .groupBy("component", "i", "j")
        .applyInArrow(_link(percent), f"a {id_type}, b {id_type}")
    )
    found = connected_components(links).withColumnRenamed("node", "linked")
    classes = nodes.drop("bands").join(found, F.col("node") == F.col("linked"), "left")
    classes = materialize(
        classes.select("d1", "d2", "n_shingles", F.coalesce("component", "node").alias("component")),
        new_run_dir(spark, "near-classes"),
    )
    return (
        prints.drop("bands")
        .join(classes, ["d1", "d2", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )
