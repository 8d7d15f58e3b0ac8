"""Prefix trie of conversations: which first turns they share, and how many tokens sharing them would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sphaera.session import new_run_dir
from sphaera.tables import materialize

DIGEST = 32
SHARD_TURNS = 200_000
_COUNTS = ("conv_id", "parent_conv_id", "depth", "size", "n_convs", "n_children", "n_leaves", "saved_tokens", "first_end")
_NODE = pa.schema({"edge": pa.bool_(), "key": pa.binary(), "up": pa.binary(), "ends": pa.string()} | dict.fromkeys(_COUNTS, pa.int64()))


class _SearchTree:
    """Ternary search tree over turn numbers: ``low`` and ``high`` lead to siblings, ``middle`` to the next turn."""

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.low, self.middle, self.high = [-1], [-1], [-1]

    def _add(self, turn: int, size: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.size, size), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        for links in (self.low, self.middle, self.high):
            links.append(-1)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes from the root down to the last of ``turns``; missing ones are added."""
        path = [0]
        for turn, size in zip(turns, sizes):
            links, at = self.middle, path[-1]
            while links[at] >= 0 and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if links[at] < 0:
                links[at] = self._add(turn, size, path[-1])
            path.append(links[at])
        return path


def _medians_first(n: int) -> Iterator[int]:
    """0..n-1 with the middle of every range before its halves, so that sorted keys make a balanced tree."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of one shard of conversations, which come sorted by path and id.

    Members of a node are neighbours in this order. So only the nodes on the paths of the first and the last
    conversation can have members in other shards; these edge nodes carry what their shard adds to them.
    """
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    ids, paths = table["conv_id"].to_pylist(), table["path"].to_pylist()
    sizes = table["sizes"].to_pylist()
    _, turns = np.unique(np.frombuffer(b"".join(paths), dtype=f"V{DIGEST}").view(f"S{DIGEST}") if any(paths) else np.zeros(0, "S1"), return_inverse=True)
    starts = np.cumsum([0, *map(len, sizes)])
    new = [i for i in range(len(ids)) if not i or paths[i] != paths[i - 1]]
    tree, ends, edges = _SearchTree(), {}, {}
    for g in _medians_first(len(new)):
        i, until = new[g], new[g + 1] if g + 1 < len(new) else len(ids)
        nodes = tree.insert(turns[starts[i] : starts[i + 1]].tolist(), sizes[i])
        ends[nodes[-1]] = ids[i:until]
        if g in (0, len(new) - 1):
            digest = hashlib.sha256()
            for d, node in enumerate(nodes):
                edges[node] = digest.digest()
                digest.update(paths[i][d * DIGEST : (d + 1) * DIGEST])
    n = len(tree.turn)
    members, children, leaves, saved, first = [0] * n, [0] * n, [0] * n, [0] * n, [None] * n
    for node, own in ends.items():
        members[node], first[node] = len(own), own[0]
    for node in range(n - 1, -1, -1):  # children were added after their parent
        up = tree.parent[node]
        if node not in edges:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * tree.size[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        if up >= 0:
            members[up] += members[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
    listed = {node: ",".join(map(str, own)) for node, own in ends.items()}
    nothing = hashlib.sha256().hexdigest()
    rows = {
        "edge": [node in edges for node in range(n)],
        "key": [edges.get(node) for node in range(n)],
        "up": [edges.get(up) for up in tree.parent],
        "conv_id": first,
        "parent_conv_id": [first[up] if up >= 0 else None for up in tree.parent],
        "depth": tree.depth,
        "size": tree.size,
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends": [listed.get(node) if node in edges else hashlib.sha256(listed[node].encode()).hexdigest() if node in listed else nothing for node in range(n)],
        "first_end": [ends[node][0] if node in ends else None for node in range(n)],
    }
    yield from pa.table(rows, schema=_NODE).to_batches(max_chunksize=10_000)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists of each key, comma-joined; rows come sorted by key, a key's lists in order."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for now, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if now == key:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                yield row()
            key, digest = now, hashlib.sha256(ends.encode())
    if digest:
        yield row()


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over every node and all below it.

    Every step adds what stands at the doubled distance below, so the steps grow with the logarithm of the depth.
    """
    spark, sums = nodes.sparkSession, nodes.select("key", F.col("up").alias("above"), "n_leaves", "saved_tokens")
    while True:
        sums = materialize(sums, new_run_dir(spark, "trie-sums"))
        pending = sums.where("above IS NOT NULL")
        if pending.isEmpty():
            return sums.drop("above")
        below = pending.groupBy(F.col("above").alias("key")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        steps = sums.select(F.col("key").alias("above"), F.col("above").alias("next"))
        sums = sums.join(below, "key", "left").join(steps, "above", "left").select(
            "key",
            F.col("next").alias("above"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        )


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations as a node of one trie.

    ``conversations`` has one row per conversation: ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text``. Null roles and texts count as empty, null turns as none; such a conversation ends at the root. Rows
    without ``conv_id`` take no part, and a table without conversations has no nodes. Further columns are ignored.

    Conversations are sorted by their turns and cut into shards of about ``shard_turns`` turns, however many are equal.
    Each shard builds a ternary search tree. Nodes with members in several shards are merged afterwards.

    Returns one row per node. ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` likewise its parent (null for the root). ``n_convs`` counts members, ``n_children`` children,
    ``n_leaves`` childless nodes at or below the node. ``saved_tokens`` sums, over the same nodes, the characters of a
    node's last text for every member but one. ``ends_sha256`` is the hash of the comma-joined ids, in ascending order,
    of the conversations that end at the node.
    """
    spark = conversations.sparkSession

    def digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0))).alias("sizes"),
    )
    paths = materialize(paths, new_run_dir(spark, "trie-paths"))
    n_turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(n_turns // shard_turns + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = materialize(shards.mapInArrow(_shard_nodes, from_arrow_schema(_NODE)), new_run_dir(spark, "trie-nodes"))

    edges = nodes.where("edge").groupBy("key", "up", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    edges = materialize(edges, new_run_dir(spark, "trie-edges"))
    below = edges.where("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("more"))
    edges = edges.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    edges = edges.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    edges = edges.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size"))
    edges = materialize(edges, new_run_dir(spark, "trie-edges"))

    lists = nodes.where("edge AND ends IS NOT NULL").select("key", "first_end", "ends")
    hashes = lists.repartition("key").sortWithinPartitions("key", "first_end").mapInArrow(_hashed_ends, "key binary, ends_sha256 string")
    parents = edges.select(F.col("key").alias("up"), F.col("conv_id").alias("parent"))
    merged = edges.drop("n_leaves", "saved_tokens").join(_subtree_sums(edges), "key").join(hashes, "key", "left").join(parents, "up", "left")
    inner = nodes.where("NOT edge")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return (
        merged.withColumns({"parent_conv_id": F.col("parent"), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))}).select(columns)
        .unionByName(inner.where("up IS NULL").withColumnRenamed("ends", "ends_sha256").select(columns))
        .unionByName(inner.join(parents, "up").withColumns({"parent_conv_id": F.col("parent"), "ends_sha256": F.col("ends")}).select(columns))
    )
