"""Exact nearest vectors by inner product, with bounds from segment means and deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.session import new_run_dir
from sphaera.tables import materialize

SEGMENTS = (4, 16)
TILE_QUERIES, TILE_ROWS = 1024, 4096
MOST_CELL_ROWS, LEAST_CELL_ROWS, CELLS = 1 << 20, 4096, 64
_LONG = np.iinfo(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of longs as bytes, in the narrowest integer type that holds the batch's values."""
    for batch in batches:
        column = batch.column("vector")
        values = column.flatten().to_numpy(zero_copy_only=False)
        widest = max(-int(values.min()) - 1, int(values.max()), 0) if len(values) else 0
        width = next(w for w in (1, 2, 4, 8) if widest < 1 << (8 * w - 1))
        raw = values.astype(f"i{width}").tobytes()
        ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]) * width
        packed = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        widths = pa.array(np.full(len(batch), width, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "vec_id", "is_query", "size")), widths, packed], ["row", "vec_id", "is_query", "size", "width", "packed"])


def _unpacked(table: pa.Table) -> np.ndarray:
    """The integer vectors of a table of packed ones, all of the same length."""
    widths, packed = table["width"].to_numpy(), table["packed"].to_pylist()
    out = np.zeros((len(table), table["size"][0].as_py()), dtype=f"i{widths.max()}")
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        out[rows] = np.frombuffer(b"".join(packed[i] for i in rows), dtype=f"i{width}").reshape(len(rows), out.shape[1])
    return out


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, scaled so that inner products of summaries bound those of the vectors.

    Within a segment of n values the product is n * (mean * mean' + deviation * deviation' * correlation), and
    no correlation exceeds 1.
    """
    parts = [p for p in np.array_split(vectors.astype(np.float64), segments, axis=1) if p.shape[1]]
    return np.hstack([np.column_stack([p.mean(1), p.std(1)]) * np.sqrt(p.shape[1]) for p in parts] or [np.zeros((len(vectors), 0))])


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, in the fastest type that holds them; those beyond the range of a long are set to its ends."""
    if not queries.size or not rows.size:
        return np.zeros((len(queries), len(rows)), dtype=np.int64)
    most = int(np.abs(queries.astype(np.float64)).max()) * int(np.abs(rows.astype(np.float64)).max()) * queries.shape[1]
    for kind, limit in ((np.float32, 1 << 24), (np.float64, 1 << 53)):
        if most < limit:
            return (queries.astype(kind) @ rows.astype(kind).T).astype(np.int64)
    return np.clip(queries.astype(object) @ rows.astype(object).T, _LONG.min, _LONG.max).astype(np.int64)


def _best(query: np.ndarray, score: np.ndarray, at: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best hits of every query: highest score first, then smallest id."""
    order = np.lexsort((ids[at], -1 - score, query))
    query, score, at = query[order], score[order], at[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], score[rank < k], at[rank < k]


def _search_tile(queries: np.ndarray, numbers: np.ndarray, rows: np.ndarray, ids: np.ndarray, row_numbers: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` of all ``rows`` for a few queries, a block of rows at a time.

    Once a query has ``k`` hits, its worst one is the score to reach. Bounds from coarse segments drop rows that no
    query can use and queries that no row can serve, finer segments drop more, and the rest is computed in full.
    """
    found = (np.zeros(0, dtype=np.int64),) * 3
    floor = np.full(len(queries), -np.inf)
    sketches = [(_summary(queries, s), s) for s in SEGMENTS if s < queries.shape[1]]
    for start in range(0, len(rows), TILE_ROWS):
        block = rows[start : start + TILE_ROWS]
        q, r = np.arange(len(queries)), np.arange(len(block))
        for sketch, segments in sketches if np.isfinite(floor).any() else []:
            bound = sketch[q] @ _summary(block[r], segments).T
            reach = bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= floor[q][:, None]
            q, r = q[reach.any(1)], r[reach.any(0)]
        scores = _products(queries[q], block[r])
        own = numbers[q][:, None] == row_numbers[start + r][None, :]
        wanted = ~own & (scores >= floor[q][:, None])
        if len(r) > k:
            low = np.partition(np.where(own, _LONG.min, scores), len(r) - k, axis=1)[:, len(r) - k]
            wanted &= scores >= low[:, None]
        i, j = np.nonzero(wanted)
        found = _best(*(np.concatenate(x) for x in zip(found, (q[i], scores[i, j], start + r[j]))), ids, k)
        full = np.bincount(found[0], minlength=len(queries)) == k
        last = np.searchsorted(found[0], np.flatnonzero(full), side="right") - 1
        floor[full] = found[1][last]
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; components x become floor(``scale`` * x), kept within the range of a
    long. Queries are the rows where ``is_query`` holds; every other row of the same vector length is a candidate.
    Rows without id or vector, or with a null or non-finite component, take no part. Rows that repeat an id count
    separately. Ties go to the smaller id.

    Queries and candidates are cut into blocks of bounded size and every pair of blocks is one task, so no task or
    broadcast grows with the table. Each pair keeps its ``k`` best, and the best of those are the result.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.size("embedding").alias("size"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    packed = rows.mapInArrow(_packed, "row long, vec_id long, is_query boolean, size int, width int, packed binary")
    folder = new_run_dir(spark, "vectors")
    packed = materialize(packed, folder)
    n, n_queries = packed.agg(F.count("*"), F.count_if("is_query")).first()
    cells = max(-(-n // MOST_CELL_ROWS), min(CELLS, -(-n // LEAST_CELL_ROWS)), 1)
    blocks = max(-(-n_queries // MOST_CELL_ROWS), 1)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Every row in one block of its own kind, copied to each block of the other kind."""
        numbered = df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n_own)).cast("int"))
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(candidates):
            asked, ids = _unpacked(queries), candidates["vec_id"].to_numpy()
            numbers, row_numbers, held = queries["row"].to_numpy(), candidates["row"].to_numpy(), _unpacked(candidates)
            for start in range(0, len(asked), TILE_QUERIES):
                tile = slice(start, start + TILE_QUERIES)
                q, score, at = _search_tile(asked[tile], numbers[tile], held, ids, row_numbers, k)
                out.append(pa.table({"row": numbers[tile][q], "query_id": queries["vec_id"].to_numpy()[tile][q], "vec_id": ids[at], "score": score}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("row", "query_id", "vec_id", "score")})

    keys = ["size", "cell", "block"]
    queries = dealt(packed.where("is_query"), "block", blocks, "cell", cells)
    # Read anew: a table grouped with itself loses columns when only rows are counted.
    candidates = dealt(spark.read.parquet(folder), "cell", cells, "block", blocks)
    met = queries.groupBy(keys).cogroup(candidates.groupBy(keys))
    hits = met.applyInArrow(search, "row long, query_id long, vec_id long, score long")
    ranked = hits.selectExpr("*", "row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id) AS rank")
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
