"""Counts that describe the form of a text: words, symbols, letter case, repeated lines and phrases."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.llm import words

#: Characters counted one by one; every class is ASCII.
CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,;:?",
    "n_marks": b"!",
    "n_upper": bytes(range(65, 91)),
    "n_digits": b"0123456789",
}
COUNTS = ("n_words", "word_chars", *CHARACTERS, "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_top_word")


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys that belong to texts: which occur again in the same text, and which occurred there before."""
    keys = words.mix(keys ^ words.mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros((2, len(keys)), dtype=bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again, before


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def count_slice(w: words.Words) -> dict[str, np.ndarray]:
    """Every count of ``COUNTS`` for the texts of one slice."""
    data, bounds, first = w.data, w.offsets, w.first
    space = np.take(words._SPACE, data)
    n_words = np.diff(first)
    out = {"n_words": n_words, "word_chars": _per_text(~space & ((data & 0xC0) != 0x80), bounds)}
    for name, characters in CHARACTERS.items():
        table = np.zeros(256, dtype=bool)
        table[list(characters)] = True
        out[name] = _per_text(np.take(table, data), bounds)

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    line_words = np.searchsorted(w.starts, ends) - np.searchsorted(w.starts, starts)
    starts, ends = starts[line_words > 0], ends[line_words > 0]
    ends = ends - (data[ends - 1] == 10)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    _, before = _repeats(words.span_hashes(data, starts, ends), owner)
    out["n_lines"] = np.bincount(owner, minlength=len(w))
    out["n_dup_lines"] = np.bincount(owner[before], minlength=len(w))

    owner = np.repeat(np.arange(len(w)), n_words)
    triples = words.shingle_hashes(w.hashes, 3)
    whole = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, dtype=np.int64)
    again, before = _repeats(triples[whole], owner[whole])
    at = whole[again | before]
    covered = np.zeros(len(owner), dtype=bool)
    for step in range(3):
        covered[at + step] = True
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=len(w))

    distinct, top = np.zeros((2, len(w)), dtype=np.int64)
    for i in np.flatnonzero(n_words):
        h = np.sort(w.hashes[first[i] : first[i + 1]])
        runs = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1], [True])))
        distinct[i], top[i] = len(runs) - 1, np.diff(runs).max()
    out["n_distinct_words"], out["n_top_word"] = distinct, top
    return out


def with_statistics(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``docs`` and a struct ``_statistics`` with the counts of its ``text``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` words
    inside a three-word phrase that occurs at least twice, ``n_top_word``
    occurrences of the commonest word. Null texts count as empty.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in columns], F.col("text").alias("_text"))
    n = len(columns)
    names = docs.columns[:n]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, w in words.slices(batch.column(n)):
                counts = count_slice(w)
                stats = pa.StructArray.from_arrays([pa.array(counts[c].astype(np.int64)) for c in COUNTS], names=list(COUNTS))
                part = batch.slice(at, len(w))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(n)), stats], names=[*names, "_statistics"])

    fields = ", ".join(f"{c}: bigint" for c in COUNTS)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:n])
    return docs.mapInArrow(run, f"{kept}, _statistics struct<{fields}>")


def features() -> dict[str, Column]:
    """Ratios of the counts in ``_statistics``, comparable between short and long texts."""
    s = lambda name: F.col(f"_statistics.{name}").cast("double")
    per_word = lambda name: s(name) / F.greatest(s("n_words"), F.lit(1.0))
    per_char = lambda name: s(name) / F.greatest(s("word_chars"), F.lit(1.0))
    return {
        "word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stops_per_word": per_word("n_stops"),
        "marks_per_word": per_word("n_marks"),
        "upper_share": per_char("n_upper"),
        "digit_share": per_char("n_digits"),
        "duplicate_line_share": s("n_dup_lines") / F.greatest(s("n_lines"), F.lit(1.0)),
        "repeated_word_share": per_word("n_repeat_words"),
        "top_word_share": per_word("n_top_word"),
        "distinct_word_rate": F.ln(F.greatest(s("n_distinct_words"), F.lit(1.0))) / F.ln(F.greatest(s("n_words"), F.lit(2.0))),
        "log_words": F.ln(s("n_words") + 1),
    }
