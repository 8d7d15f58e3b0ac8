"""Shared steps of the passage searches: comparing rows of equal keys, and joining overlapping spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sphaera.session import new_run_dir
from sphaera.tables import materialize

Find = Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def sliding(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        x = op(x[:-size], x[size:])
        size *= 2
    return op(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def window_minima(values: np.ndarray, width: int, valid: np.ndarray) -> np.ndarray:
    """Positions that hold the smallest value of some run of ``width`` values that starts where ``valid``.

    A value that recurs within a run is taken about every half width, so periodic text
    does not select every position, and a run between two of them may have none.
    """
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    least = np.where(valid[: len(values) - width + 1], sliding(np.minimum, values, width), np.uint64(0))
    pad = np.zeros(width - 1, dtype=np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate((pad, least, pad)), width) == values)
    new = np.concatenate(([True], (values[at][1:] != values[at][:-1]) | (np.diff(at) >= width)))[: len(at)]
    start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0)) if len(at) else at
    cell = (at - at[start]) // max(1, width // 2)
    return at[new | np.concatenate(([True], cell[1:] != cell[:-1]))[: len(at)]]


def shared_spans(rows: DataFrame, find: Find) -> tuple[DataFrame, DataFrame]:
    """Spans that ``find`` sees shared between documents, and the rows that are still to be compared.

    ``rows`` has ``doc_id``, ``at``, ``key`` and binary columns. Only rows of equal
    ``key`` can share a span. ``find(table, doc)`` gets all rows of some keys, with
    their documents as numbers in order of doc_id, and returns the row, start and
    end of each span and the number of another document that holds it.

    Rows are partitioned by range over key and document, so a frequent key may fill
    many tasks. Keys that lie whole within one batch are searched there. Those that
    touch its border may go on elsewhere: their rows are returned second, for a
    search that spreads one key over tasks.
    """
    names = [f.name for f in rows.schema if f.name not in ("doc_id", "at")]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ["doc_id", "start", "end", "other_id", *names]
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            key = table["key"].to_numpy()
            border = (key == key[0]) | (key == key[-1])
            rest = table.filter(pa.array(border)).combine_chunks()
            n, kind = rest.num_rows, table.schema.field("doc_id").type
            columns = [rest["doc_id"], rest["at"], pa.nulls(n, pa.int32()), pa.nulls(n, kind), *[rest[c] for c in names]]
            yield from pa.table(columns, names=out).to_batches()

            _, first, doc = np.unique(table["doc_id"].to_numpy(), return_index=True, return_inverse=True)
            starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            several = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
            inner = np.flatnonzero(~border & np.repeat(several, np.diff(np.append(starts, len(key)))))
            if not len(inner):
                continue
            row, start, end, other = find(table.take(pa.array(inner)).combine_chunks(), doc[inner])
            ids, n = table["doc_id"], len(row)
            columns = [ids.take(pa.array(inner[row])), pa.array(start, pa.int32()), pa.array(end, pa.int32()), ids.take(pa.array(first[other]))]
            columns += [pa.nulls(n, table.schema.field(c).type) for c in names]
            yield from pa.table(columns, names=out).to_batches()

    found = materialize(
        rows.repartitionByRange("key", "doc_id", "at").sortWithinPartitions("key").mapInArrow(
            run, f"doc_id {id_type}, start int, end int, other_id {id_type}, {kinds}"
        ),
        new_run_dir(rows.sparkSession, "passages"),
    )
    spans = found.where("key is null").select("doc_id", "start", "end", "other_id")
    return spans, found.where("key is not null").select("doc_id", F.col("start").alias("at"), *names)


def join_spans(spans: DataFrame) -> DataFrame:
    """Overlapping or touching spans of each document joined: ``doc_id``, ``start``, ``end``, ``other_id`` (smallest)."""
    w = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.groupBy("doc_id", "start", "end").agg(F.min("other_id").alias("other_id"))
    marked = marked.withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    return (
        marked.withColumn("span", F.sum("new").over(w))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
        .drop("span")
    )
