"""Packing documents into fixed-length training sequences by large-item matching.

Only lengths matter to a packing, and there are at most ``capacity`` of them.
So lengths are counted on the cluster, the plan is made from the counts, and
each piece then looks up its place by its rank among pieces of its length. The
plan's size depends on the capacity alone, not on the number of documents.

A sequence holds at most two pieces longer than a third of it. Those are
matched greedily, the longest with the longest partner that fits; the others
go, longest first, where they leave the smallest gap.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphaera.llm import tokens
from sphaera.operators.ranking import rank_by_buckets
from sphaera.session import new_run_dir
from sphaera.tables import materialize

ROWS_PER_RANK_BUCKET = 50_000


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences for ``counts[length]`` pieces of each length: (how many, their pieces as {length: number}) groups."""
    left = {n: c for n, c in counts.items() if c > 0}
    if any(not 0 < n <= capacity for n in left):
        raise ValueError("lengths must be between 1 and the capacity")
    open_groups: dict[int, list[tuple[int, dict[int, int]]]] = {}
    gaps: list[int] = []

    def add(gap: int, number: int, pieces: dict[int, int]) -> None:
        if number:
            if gap not in open_groups:
                bisect.insort(gaps, gap)
                open_groups[gap] = []
            open_groups[gap].append((number, pieces))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        fits = bisect.bisect_right(large, capacity - a) - 1
        if fits < 0 or (large[fits] == a and left[a] == 1):
            fits -= 1 if fits >= 0 else 0
        if fits < 0:
            add(capacity - a, left.pop(a), {a: 1})
            large.pop()
            continue
        b = large[fits]
        number = left[a] // 2 if a == b else min(left[a], left[b])
        add(capacity - a - b, number, {a: 2} if a == b else {a: 1, b: 1})
        for n in (a, b):
            left[n] -= number
        for n in {a, b}:
            if not left[n]:
                del left[n]
                large.remove(n)

    for n in sorted(left, reverse=True):
        rest = left[n]
        while rest:
            at = bisect.bisect_left(gaps, n)
            if at < len(gaps):
                gap = gaps[at]
                number, pieces = open_groups[gap].pop()
                if not open_groups[gap]:
                    del open_groups[gap], gaps[at]
            else:
                gap, number, pieces = capacity, -(-rest // (capacity // n)), {}
            each = gap // n
            full, part = divmod(min(rest, number * each), each)
            add(gap - each * n, full, pieces | {n: each})
            add(gap - part * n, 1 if part else 0, pieces | {n: part})
            add(gap, number - full - (1 if part else 0), pieces)
            rest -= full * each + part
    return [group for gap in gaps for group in open_groups[gap]]


def _slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): later ranks take the next sequences."""
    taken: dict[int, int] = {}
    slots: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for number, pieces in plan:
        offset = 0
        for n, times in sorted(pieces.items(), reverse=True):
            for _ in range(times):
                slots.setdefault(n, []).append((taken.get(n, 0), sequence, offset))
                taken[n] = taken.get(n, 0) + number
                offset += n
        sequence += number
    return {n: np.array(rows, dtype=np.int64) for n, rows in slots.items()}


def _pieces(vocabulary: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(tokens.encode(vocabulary, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            owner, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Places every document's tokens in sequences of at most ``capacity`` tokens, using as few as it can.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document
    is the token ids of its whole text (null counts as empty) under the rank file
    ``vocabulary``, then ``end_id``. Longer documents are cut into pieces of
    ``capacity`` tokens, of which the first may be shorter.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as unsigned
    little-endian 32-bit integers), ``sequence_id`` and ``offset``. Every input row
    is packed, also when it repeats another or has no doc_id.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _pieces(vocabulary, end_id, capacity),
            f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long",
        ),
        new_run_dir(spark, "pieces"),
    )
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = _slots(plan_sequences(counts, capacity))
    buckets = 1 + sum(counts.values()) // ROWS_PER_RANK_BUCKET
    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    ranked = rank_by_buckets(pieces, ["length"], F.pmod(key, F.lit(buckets)), [key, "doc_id", "piece", "ids_crc32"])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.empty((2, len(frame)), dtype=np.int64)
            lengths, ranks = frame["length"].to_numpy(), frame["rank"].to_numpy()
            for n in np.unique(lengths):
                here = np.flatnonzero(lengths == n)
                slot = slots[int(n)][np.searchsorted(slots[int(n)][:, 0], ranks[here], side="right") - 1]
                sequence[here] = slot[:, 1] + ranks[here] - slot[:, 0]
                offset[here] = slot[:, 2]
            yield frame.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    return ranked.mapInPandas(place, f"{ranked.drop('rank').schema.simpleString()[7:-1]}, sequence_id: long, offset: long")
