"""Vector search, conversation trie and spelling variants against plain versions. All vectors, turns and words are made up."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sphaera.llm import vector_search
from sphaera.llm.prefix_trie import conversation_trie
from sphaera.llm.spelling import spelling_variants
from sphaera.llm.vector_search import nearest_vectors


def _neighbours(rows, k, scale):
    """Every query against every other row, one pair at a time."""
    ok = [(i, v) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in ok]
    out = []
    for at, (query, q) in enumerate(whole):
        if query % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), i) for other, (i, v) in enumerate(whole) if other != at and len(v) == len(q)]
            out += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("tile", [7, 4096])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_search, "TILE_ROWS", tile)
    monkeypatch.setattr(vector_search, "LEAST_CELL_ROWS", 60)
    rng = np.random.default_rng(3)
    smooth = np.cumsum(rng.normal(size=(90, 24)), axis=1)
    vectors = [[float(np.float32(x)) for x in v] for v in np.vstack([smooth, rng.normal(size=(90, 24)), np.zeros((4, 24))])]
    rows = [(i, v, "x", i) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[10], None, 0) for i in range(30)]  # ties
    rows += [(15, vectors[3], None, 0), (15, vectors[3], None, 0), (None, vectors[1], None, 0)]
    rows += [(2000, None, None, 0), (2005, [None] * 24, None, 0), (2010, [float("nan")] * 24, None, 0), (2015, [float("inf")] * 24, None, 0)]
    rows += [(3000, [1.0, 2.0], None, 0), (3001, [3.0, -2.0], None, 0), (3005, [], None, 0), (4000, [1e6] * 24, None, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, packed string, `row` long").repartition(3)
    found = nearest_vectors(df, F.col("vec_id") % 5 == 0, k=6, scale=64)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == _neighbours(rows, 6, 64)
    assert found.count() == len(_neighbours(rows, 6, 64))
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_scores_beyond_a_long_stay_in_its_range(spark):
    df = spark.createDataFrame([(0, [1e15, 1e15]), (1, [1e15, 1e15]), (2, [-1e15, 0.0])], "vec_id long, embedding array<double>")
    rows = nearest_vectors(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]


def _trie(conversations):
    """Nodes by listing every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((t[0] or "", t[1] or "") for t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    out = []
    for path, convs in members.items():
        inner = {q[:-1] for q in members if q}
        children = [q for q in members if q and q[:-1] == path]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[path] if q)
        listed = ",".join(map(str, sorted(ends.get(path, []))))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), len(children), sum(q not in inner for q in below[path]), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("shard_turns", [15, 90, 10**6])
def test_trie_equals_listed_prefixes(spark, shard_turns):
    rng = random.Random(8)
    said = [("user", "hello"), ("bot", "hello"), ("user", "né"), (None, None), ("", ""), ("bot", "more words here")]
    rows = [(i, [rng.choice(said) for _ in range(rng.randint(0, 4))]) for i in range(60)]
    rows += [(i, [said[0], said[1], said[5]]) for i in range(100, 160)]  # a large group of equal conversations
    rows += [(200, None), (201, []), (202, [said[0]] * 40), (203, [said[0]] * 37), (-7, [said[2]])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x", 1) for r in [*rows, (None, [said[0]])]], "conv_id long, turns array<struct<role string, text string>>, path string, `key` int")
    nodes = conversation_trie(df, shard_turns)
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(tuple(-1 if v is None and i == 2 else v for i, v in enumerate(r)) for r in nodes.collect()) == _trie(rows)
    assert conversation_trie(df.limit(0), shard_turns).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = []
    for base in ["".join(rng.choice("abé") for _ in range(rng.randint(5, 12))) for _ in range(25)]:
        for n in (300, 25, 2, 2, 1):
            words += [base] * n
            at, char = rng.randrange(len(base)), rng.choice("abé")
            base = rng.choice([base[:at] + base[at + 1 :], base[:at] + char + base[at:], base[:at] + char + base[at + 1 :], char + base, base + char])
    words += ["aaaaaaaa"] * 20 + ["aaaaaaa"] * 2 + ["aaaaaaaaa"] * 20
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-m, v) for v, m in counts.items() if _one_edit(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in counts)
    df = spark.createDataFrame([(w, 1, "x") for w in [*words, None, ""]], "word string, n int, `rest` string").repartition(5)
    found = spelling_variants(df)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert spelling_variants(df.limit(0)).count() == 0
