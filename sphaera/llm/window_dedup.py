"""Near-duplicate passages by compact windows.

Under a hash function, the smallest shingle hash of a passage stands for it. In
the Cartesian tree of a text's hashes, each node is the smallest value of one
widest window; all passages inside the window that hold the node share that
signature, so one row stands for them all. Only nodes whose window is long
enough for a passage are kept.

All windows with equal signatures in different documents are joined where their
intervals, aligned at the node, leave room for a passage, and the passages there
are verified by their shared shingles. Near copies differ in few shingles, so of
some more shingles on one side of the node they share at least one; windows that
share none, as around a common phrase, are never paired. Equal windows count as
one. A window of a frequent signature is compared with more and more others only
while a longer span is possible, and the rarest shingles of a passage lead to them,
so the work hardly grows faster than the number of windows. Only signatures of more
windows than fit a task are compared block by block. Several hash functions are
used, since a near copy keeps the smallest hash of most, not of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphaera.llm import words
from sphaera.llm.passages import join_spans, shared_spans, window_minima
from sphaera.session import new_run_dir
from sphaera.tables import materialize

#: Signatures a text gets at every place; a passage at similarity 0.8 misses all with probability 0.2**3.
HASH_FUNCTIONS = 3
SHINGLE_WORDS = 5
#: Shingles may have moved by so many words, in either direction, between two aligned passages.
SHIFT = 3
#: Different windows of one signature that a block holds on average at most; two blocks are compared in one task.
BLOCK_WINDOWS = 20_000
#: Windows with an equal shingle that each window is compared with before others are sought by rare shingles.
PARTNERS = 64
_PAIRS = 1 << 18


def _fixed(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix of bytes as binary values."""
    n, width = rows.shape
    offsets = np.arange(n + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def as_rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long binary values as a matrix of bytes."""
    array = column.combine_chunks()
    return np.frombuffer(array.buffers()[2], dtype=np.uint8)[array.offset * width :][: len(array) * width].reshape(-1, width)


def _reach(values: np.ndarray, at: np.ndarray, most: int, step: int) -> np.ndarray:
    """How far the window of each node extends in direction ``step``: up to ``most`` values, none smaller than the node's."""
    if step < 0:
        return _reach(values[::-1], len(values) - 1 - at, most, 1)
    levels, size = [values], 1
    while 2 * size <= most:
        levels.append(np.minimum(levels[-1][:-size], levels[-1][size:]) if len(levels[-1]) > size else levels[-1][:0])
        size *= 2
    reach = np.zeros(len(at), dtype=np.int64)
    for least in reversed(levels):
        start = at + 1 + reach
        inside = (start < len(least)) & (reach + size <= most)
        clear = inside & (least[np.minimum(start, max(len(least) - 1, 0))] >= values[at]) if len(least) else inside & False
        reach += np.where(clear, size, 0)
        size //= 2
    return reach


def _around_words(passage: int) -> int:
    """Words of all passages that hold a node, rounded up to an even number."""
    return 2 * ((2 * passage + SHINGLE_WORDS - 1) // 2)


def _windows(passage: int, functions: int):
    """Texts to compact windows: signature, node position, reach to both sides in shingles, and the words around in 4 bits each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, w in words.slices(batch.column(1), lower=True):
                shingles = words.shingle_hashes(w.hashes, SHINGLE_WORDS)
                text = np.repeat(np.arange(len(w)), np.diff(w.first))
                last = w.first[1:][text] - SHINGLE_WORDS
                valid = (np.arange(len(text)) + passage - 1 <= last)[: len(shingles)]
                marks = np.pad((w.hashes >> np.uint64(60)).astype(np.uint8), (passage, passage + SHINGLE_WORDS + 1))
                for f in range(functions):
                    values = words.mix(shingles ^ np.uint64(f + 1)) | np.uint64(1)
                    at = window_minima(values, passage, valid)
                    low, high = w.first[:-1][text[at]], last[at]
                    left = np.minimum(_reach(values, at, passage - 1, -1), at - low)
                    right = np.minimum(_reach(values, at, passage - 1, 1), high - at)
                    around = marks[at[:, None] + 1 + np.arange(_around_words(passage))]
                    packed = np.column_stack((left, right, around[:, ::2] << 4 | around[:, 1::2])).astype(np.uint8)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(first + text[at])),
                            pa.array((at - low).astype(np.int32)),
                            pa.array(values[at].view(np.int64)),
                            _fixed(packed),
                        ],
                        names=["doc_id", "at", "key", "around"],
                    )

    return run


def _shingle_codes(around: np.ndarray) -> np.ndarray:
    """Packed words around each node to one number per shingle."""
    marks = np.empty((len(around), 2 * around.shape[1]), dtype=np.int32)
    marks[:, ::2], marks[:, 1::2] = around >> 4, around & 15
    n = marks.shape[1] - SHINGLE_WORDS + 1
    return sum(marks[:, k : k + n] << (4 * k) for k in range(SHINGLE_WORDS))


def _probes(passage: int, needed: int) -> list[int]:
    """Shingles around the node of which two near-duplicate passages share at least one.

    A passage holds half its length on one side of the node at least. Where more
    shingles lie there than may differ, that many and one are taken on each side.
    """
    half, differ = passage // 2, passage - needed
    if differ >= half:
        return [passage - 1]
    steps = [half - k * (half // (differ + 1)) for k in range(differ + 1)]
    return [passage - 1 + side * step for side in (-1, 1) for step in steps]


def _verified(around: np.ndarray, codes: np.ndarray, i: np.ndarray, j: np.ndarray, passage: int, needed: int):
    """Whether windows i hold near-duplicates of passages in windows j, and from where to where they start, seen from the node."""
    alike, first, last = np.zeros(len(i), dtype=bool), np.zeros(len(i), dtype=np.int64), np.zeros(len(i), dtype=np.int64)
    left = np.minimum(around[i, 0], around[j, 0]).astype(np.int64)
    right = np.minimum(around[i, 1], around[j, 1]).astype(np.int64)
    room = np.flatnonzero(left + right + 1 >= passage)
    offset = np.arange(passage) - (passage - 1)
    for part in np.array_split(room, len(room) // 4096 + 1):
        a, b = codes[i[part]], codes[j[part]]
        same = a == b
        for shift in range(1, SHIFT + 1):
            same[:, shift:] |= a[:, shift:] == b[:, :-shift]
            same[:, :-shift] |= a[:, :-shift] == b[:, shift:]
        total = np.pad(np.cumsum(same, axis=1, dtype=np.int16), ((0, 0), (1, 0)))
        shared = total[:, passage : 2 * passage] - total[:, :passage]
        inside = (-offset <= left[part, None]) & (offset + passage - 1 <= right[part, None])
        good = inside & (shared >= needed)
        alike[part] = good.any(axis=1)
        first[part] = offset[good.argmax(axis=1)]
        last[part] = offset[passage - 1 - good[:, ::-1].argmax(axis=1)]
    return alike, first, last


def _rare_shingles(group: np.ndarray, around: np.ndarray, codes: np.ndarray, reached: tuple, passage: int, needed: int):
    """Where else to look for near-duplicates that lengthen the spans ``reached`` so far.

    A shingle that no other window of the group holds nearby is shared with none,
    so few passages can have a near-duplicate at all. Of the rarest shingles of
    such a passage, one more than may differ, it shares at least one. Returns a
    function from windows to their first and last possible start and, as parts of
    the list of windows that comes second, the holders of these shingles.
    """
    width = codes.shape[1]
    names = (((group[:, None] * width + np.arange(width)) << 4 * SHINGLE_WORDS) | codes).ravel()
    order = np.argsort(names, kind="stable")
    names, holder = names[order], order // width
    starts = np.flatnonzero(np.diff(names, prepend=-1))
    names, ends = names[starts], np.append(starts[1:], len(holder))
    offset = np.arange(passage) - (passage - 1)

    def held(rows: np.ndarray, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sought = (group[rows] * width + there) << 4 * SHINGLE_WORDS | codes[rows, here]
        at = np.minimum(np.searchsorted(names, sought), len(names) - 1)
        return starts[at], np.where(names[at] == sought, ends[at], starts[at])

    def run(rows: np.ndarray):
        count = np.zeros((len(rows), width), dtype=np.int64)
        for here in range(width):
            for there in range(max(0, here - SHIFT), min(width, here + SHIFT + 1)):
                begin, end = held(rows, here, there)
                count[:, here] += end - begin - (codes[rows, here] == codes[rows, there])
        total = np.pad(np.cumsum(count > 0, axis=1), ((0, 0), (1, 0)))
        left, right = around[rows, 0].astype(np.int64), around[rows, 1].astype(np.int64)
        good = (-offset <= left[:, None]) & (offset + passage - 1 <= right[:, None])
        good &= total[:, passage : 2 * passage] - total[:, :passage] >= needed
        good &= (offset < reached[0][rows, None]) | (offset > reached[1][rows, None])
        rare, rank = np.zeros(count.shape, dtype=bool), count * width + np.arange(width)
        for k in range(passage):
            some = np.flatnonzero(good[:, k])
            least = np.argpartition(rank[some, k : k + passage], passage - needed, axis=1)[:, : passage - needed + 1]
            rare[some[:, None], k + least] = True
        row, here = np.nonzero(rare)
        row, here = np.repeat(row, 2 * SHIFT + 1), np.repeat(here, 2 * SHIFT + 1)
        there = here + np.tile(np.arange(-SHIFT, SHIFT + 1), len(here) // (2 * SHIFT + 1))
        inside = (there >= 0) & (there < width)
        row, here, there = row[inside], here[inside], there[inside]
        some = good.any(axis=1)
        first = np.where(some, offset[good.argmax(axis=1)], passage)
        last = np.where(some, offset[passage - 1 - good[:, ::-1].argmax(axis=1)], -passage)
        return first, last, row, *held(rows[row], here, there)

    return run, holder


def _near_spans(key: np.ndarray, around: np.ndarray, low: np.ndarray, high: np.ndarray, passage: int, needed: int) -> np.ndarray:
    """Passages of each window that have a near-duplicate in a window of the same key.

    Windows are distinct; ``low`` and ``high`` number the first and last document
    that holds each. Returns rows of window, first and last start seen from the
    node, and the first and last document with a near-duplicate. Together they
    reach as far as a comparison with all windows would; of many documents with
    a near-duplicate, some may not be seen.
    """
    by_document = np.argsort(low, kind="stable")
    key, around, low, high = key[by_document], around[by_document], low[by_document], high[by_document]
    n, codes, probes = len(key), _shingle_codes(around[:, 2:]), _probes(passage, needed)
    group = np.unique(key, return_inverse=True)[1].astype(np.int64)
    reached = np.full(n, passage), np.full(n, -passage)
    out = [np.zeros((0, 5), dtype=np.int64)]

    def compare(i: np.ndarray, j: np.ndarray) -> None:
        i, j = np.divmod(np.unique(i * n + j), n)
        several = np.minimum(low[i], low[j]) < np.maximum(high[i], high[j])
        i, j = i[several], j[several]
        alike, first, last = _verified(around, codes, i, j, passage, needed)
        i, j, first, last = i[alike], j[alike], first[alike], last[alike]
        if len(i):
            np.minimum.at(reached[0], i, first)
            np.maximum.at(reached[1], i, last)
            order = np.lexsort((last, first, i))
            found = np.column_stack((i, first, last))[order]
            new = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]).any(axis=1))))
            ends = np.minimum.reduceat(low[j][order], new), np.maximum.reduceat(high[j][order], new)
            out.append(np.column_stack((by_document[found[new, 0]], found[new, 1:], *ends)))

    def compare_some(window: np.ndarray, begin: np.ndarray, end: np.ndarray, partner: np.ndarray, most: int) -> None:
        """Each window, in ascending order, with up to ``most`` partners of each of its parts of the list."""
        count = np.minimum(end - begin, most)
        new = np.flatnonzero(np.diff(window, prepend=-1))
        part = np.cumsum(np.add.reduceat(count, new)) // _PAIRS if len(new) else new
        cuts = np.concatenate(([0], new[1:][np.diff(part) > 0], [len(window)]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            c = count[a:b]
            compare(np.repeat(window[a:b], c), partner[np.repeat(begin[a:b] - np.cumsum(c) + c, c) + np.arange(c.sum())])

    name = lambda k, at: (group * len(probes) + k) << 4 * SHINGLE_WORDS | codes[:, at]
    near = [(k, p + s) for k, p in enumerate(probes) for s in range(-SHIFT, SHIFT + 1) if 0 <= p + s < codes.shape[1]]
    names = np.column_stack([name(k, at) for k, at in near]).ravel()
    order = np.argsort(names, kind="stable")
    names, partner = names[order], order // len(near)
    sought = np.column_stack([name(k, at) for k, at in enumerate(probes)]).ravel()
    begin, end = np.searchsorted(names, sought), np.searchsorted(names, sought, side="right")
    shared = np.flatnonzero(low < high)
    compare(shared, shared)
    compare_some(np.repeat(np.arange(n), len(probes)), begin, end, partner, PARTNERS)

    unsettled = np.flatnonzero((end - begin > PARTNERS).reshape(n, -1).any(axis=1))
    if not len(unsettled):
        return np.concatenate(out)
    among = np.flatnonzero(np.isin(group, group[unsettled]))
    look, holder = _rare_shingles(group[among], around[among], codes[among], (reached[0][among], reached[1][among]), passage, needed)
    holder = among[holder]
    for rows in np.array_split(unsettled, len(unsettled) // 4096 + 1):
        first, last, row, begin, end = look(np.searchsorted(among, rows))
        most = PARTNERS
        while len(row):
            compare_some(rows[row], begin, end, holder, most)
            open_ = (first < reached[0][rows]) | (last > reached[1][rows])
            begin = begin + most
            more = (begin < end) & open_[row]
            row, begin, end, most = row[more], begin[more], end[more], min(2 * most, 16 * PARTNERS)
    return np.concatenate(out)


def _one_per_window(found: np.ndarray) -> np.ndarray:
    """Rows of :func:`_near_spans` joined per window, with the two smallest documents named; the same twice if there is one."""
    found = found[np.argsort(found[:, 0], kind="stable")]
    new = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    if not len(new):
        return found
    low = np.minimum.reduceat(found[:, 3], new)
    lowest = np.repeat(low, np.diff(np.append(new, len(found))))
    other = np.where(found[:, 3] != lowest, found[:, 3], found[:, 4])
    second = np.minimum.reduceat(np.where(other != lowest, other, np.iinfo(np.int64).max), new)
    second = np.where(second < np.iinfo(np.int64).max, second, low)
    return np.column_stack((found[new, 0], np.minimum.reduceat(found[:, 1], new), np.maximum.reduceat(found[:, 2], new), low, second))


def _between_blocks(rest: DataFrame, near_spans) -> DataFrame:
    """One span for each row of ``rest`` that has one, where signatures may fill many tasks.

    The windows of a signature are compared in one task if they fit a block, else every two blocks of them are.
    """
    id_type = rest.schema["doc_id"].dataType.simpleString()
    distinct = rest.groupBy("key", "around").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    distinct = materialize(distinct, new_run_dir(rest.sparkSession, "windows"))
    keys = distinct.groupBy("key").agg(
        F.min("low").alias("first"), F.max("high").alias("last"), F.ceil(F.count("*") / BLOCK_WINDOWS).cast("int").alias("blocks")
    )
    shared = distinct.join(keys.where("first < last"), "key").select("key", "around", "low", "high", "blocks")
    own = F.pmod(F.xxhash64("around"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    several = shared.where("blocks > 1").select("key", "around", "low", "high", own.alias("own"), other.alias("other"))
    blocks = shared.where("blocks = 1").select("key", "around", "low", "high", F.lit(0).alias("own"), F.lit(0).alias("other")).unionByName(several)

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        low, high = group["low"].to_numpy(), group["high"].to_numpy()
        _, at, number = np.unique(np.concatenate((low, high)), return_index=True, return_inverse=True)
        found = _one_per_window(near_spans(group["key"].to_numpy(), group["around"], number[: len(low)], number[len(low) :]))
        ids = pa.chunked_array([*group["low"].chunks, *group["high"].chunks])
        window = group.select(["key", "around"]).take(pa.array(found[:, 0]))
        columns = [pa.array(found[:, 1], pa.int32()), pa.array(found[:, 2], pa.int32()), ids.take(pa.array(at[found[:, 3]])), ids.take(pa.array(at[found[:, 4]]))]
        return pa.table([*window.columns, *columns], names=["key", "around", "first", "last", "low", "second"])

    tasks = int(rest.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work: not to be joined into one task
    found = (
        blocks.select("key", "around", "low", "high", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .repartition(tasks, "key", "i", "j")
        .groupBy("key", "i", "j")
        .applyInArrow(run, f"key long, around binary, first int, last int, low {id_type}, second {id_type}")
        .groupBy("key", "around")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("low").alias("low"), F.collect_set("second").alias("second"))
        .withColumn("others", F.slice(F.array_sort(F.array_union("low", "second")), 1, 2))
    )
    # All passages of a window hold its node, so each row has one span.
    other = F.array_min(F.array_remove("others", F.col("doc_id")))
    return rest.join(found, ["key", "around"]).select("doc_id", "at", "first", "last", other.alias("other_id")).where("other_id is not null")


def near_duplicate_passages(
    docs: DataFrame, least_words: int = 50, percent: int = 80, functions: int = HASH_FUNCTIONS
) -> DataFrame:
    """Word spans of each document that nearly stand in another document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    split at ASCII white space with A-Z folded. Two passages of ``least_words``
    words are near-duplicates when at least ``percent`` percent of the union of
    their five-word shingles is shared.

    Returns ``doc_id``, ``start`` and ``end`` (in words), ``n_words`` and
    ``other_id`` (a document with a near-duplicate); overlapping passages are
    joined. Documents without one have no row. Repetition within one document
    does not count, nor does a repeated row with the same doc_id; rows without a
    doc_id are left out. Null texts count as empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    passage = least_words - SHINGLE_WORDS + 1
    if not 2 <= passage <= 128:
        raise ValueError("passages of 6 to 132 words can be compared")
    needed = -(-percent * 2 * passage // (100 + percent))
    windows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _windows(passage, functions), f"doc_id {id_type}, at int, key long, around binary"
    )
    width = 2 + _around_words(passage) // 2

    def near_spans(key: np.ndarray, around: pa.ChunkedArray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return _near_spans(key, as_rows(around, width), low, high, passage, needed)

    def find(table: pa.Table, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        key, around = table["key"].to_numpy(), as_rows(table["around"], width)
        whole = np.column_stack((key.view(np.uint8).reshape(-1, 8), around)).view(f"V{8 + width}").ravel()
        _, window = np.unique(whole, return_inverse=True)
        order = np.lexsort((doc, window))
        starts = np.flatnonzero(np.diff(window[order], prepend=-1))
        ends = np.append(starts[1:], len(order))
        one = order[starts]
        found = _near_spans(key[one], around[one], doc[one], doc[order[ends - 1]], passage, needed)
        n = (ends - starts)[found[:, 0]]
        row = order[np.repeat(starts[found[:, 0]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        _, first, last, low, high = np.repeat(found, n, axis=0).T
        other = np.where(low != doc[row], low, high)
        real = np.flatnonzero(other != doc[row])
        real = real[np.argsort(row[real], kind="stable")]
        # All passages of a window hold its node, so they join into one span.
        new = np.flatnonzero(np.diff(row[real], prepend=-1))
        if not len(new):
            return row[:0], row[:0], row[:0], row[:0]
        first, last, other = (op.reduceat(x[real], new) for op, x in ((np.minimum, first), (np.maximum, last), (np.minimum, other)))
        row = row[real][new]
        at = table["at"].to_numpy()[row]
        return row, at + first, at + last + least_words, other

    spans, rest = shared_spans(windows, find)
    between = _between_blocks(rest, near_spans).selectExpr(
        "doc_id", "at + first as start", f"at + last + {least_words} as end", "other_id"
    )
    spans = join_spans(spans.unionByName(between))
    return spans.selectExpr("doc_id", "start", "end", "end - start as n_words", "other_id")
