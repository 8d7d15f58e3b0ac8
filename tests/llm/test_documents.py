"""Document operators against plain versions, on small texts built here. All texts, names and numbers are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import exact_dedup, near_dedup as drop_near_duplicates, quality_rules, run
from sphaera.llm import near_dedup, window_dedup
from sphaera.llm.exact_dedup import exact_duplicates
from sphaera.llm.mixing import mix_sources
from sphaera.llm.near_dedup import near_duplicates
from sphaera.llm.packing import pack_documents, plan_sequences
from sphaera.llm.quality_classifier import classify_quality
from sphaera.llm.quality_rules import apply_quality_rules
from sphaera.llm.queries import vocabulary_path
from sphaera.llm.suffix_dedup import repeated_passages
from sphaera.llm.tokens import encode
from sphaera.llm.window_dedup import near_duplicate_passages
from sphaera.session import new_run_dir
from sphaera.tables import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, `key` string, name string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Plain texts, copies with other spacing, near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    out: list[str | None] = [" ".join(_sentence(rng, rng.randint(60, 300))) for _ in range(40)]
    out += [out[0].replace(" ", "\n"), out[0], out[1] + " "]
    for i in range(6):
        words = out[2 + i % 2].split()
        for at in rng.sample(range(len(words)), 3):
            words[at] = "zz"
        out.append(" ".join(words))
    passage = " ".join(_sentence(rng, 70))
    out += [" ".join([*_sentence(rng, 40), passage, *_sentence(rng, 30)]) for _ in range(5)]
    return [*out, None, "", " ", "one", "one two", "One  two", "é ü x", "x" * 30_000, "ha " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents; the other columns hold nulls and clash with names that operators use."""
    rows = [(i, t, None, "a" if i % 3 else None, None, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def test_exact_duplicates_equal_grouping_by_text(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for size in (7, 16384):
        assert set(map(tuple, exact_duplicates(docs, size).collect())) == expected


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, k):
    sets = []
    for t in texts:
        w = _words(t, lower=True)
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    expected = {(i, len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert set(map(tuple, near_duplicates(docs, k, 80).collect())) == expected


def test_many_short_near_duplicates_fill_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 20)
    stem = " ".join(f"w{i}" for i in range(20))
    rows = [(i, f"{stem} end{i}") for i in range(200)] + [(i, f"other text {i}") for i in range(200, 210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, 2, 80).collect()}
    assert found == {i: 0 if i < 200 else i for i in range(210)}


def test_shared_passages_are_found_and_others_left_alone(docs, texts):
    runs = defaultdict(set)
    for i, t in enumerate(texts):
        w = _words(t)
        for at in range(len(w) - 49):
            runs[tuple(w[at : at + 50])].add(i)
    expected = set().union(*(ids for ids in runs.values() if len(ids) > 1))
    assert {r["doc_id"] for r in repeated_passages(docs).collect()} == expected
    near = {r["doc_id"] for r in near_duplicate_passages(docs).collect()}
    assert expected <= near <= expected | set(range(2, 4)) | set(range(43, 49))


def _shared_words(rows, least):
    """Plain version: words of each document in a run of ``least`` words that another document holds."""
    held = defaultdict(set)
    for i, text in rows:
        w = (text or "").split()
        for at in range(len(w) - least + 1):
            held[tuple(w[at : at + least])].add(i)
    out = set()
    for i, text in rows:
        w = (text or "").split()
        for at in range(len(w) - least + 1):
            if len(held[tuple(w[at : at + least])]) > 1:
                out |= {(i, k) for k in range(at, at + least)}
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz"])
def test_shared_passages_equal_a_plain_search(spark, letters):
    """Texts patched together from common pieces of any length; few letters make periodic text."""
    rng = random.Random(14)
    piece = lambda n: [rng.choice(letters) for _ in range(n)]
    pieces = [piece(rng.randint(1, 40)) for _ in range(40)] + [["a"] * 30]
    rows = [(i, " ".join(sum((rng.choice(pieces) if rng.random() < 0.8 else piece(9) for _ in range(rng.randint(0, 9))), []))) for i in range(300)]
    rows += [(300, None), (301, ""), rows[5], (302, rows[6][1])]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), least_words=20).collect()
    assert {(r["doc_id"], k) for r in found for k in range(r["start"], r["end"])} == _shared_words(rows, 20)
    assert all(r["other_id"] != r["doc_id"] and r["n_words"] == r["end"] - r["start"] for r in found)


def test_runs_one_word_too_short_are_not_shared(spark):
    rng = random.Random(15)
    rows = []
    for i in range(1000):
        run = _sentence(rng, 49)
        rows += [(2 * i + k, " ".join([*_sentence(rng, 20), f"x{i}-{k}", *run, f"y{i}-{k}", *_sentence(rng, 20)])) for k in range(2)]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_shared_passages_beside_common_phrases(spark):
    """Each passage stands in two documents only; the phrase that it ends in stands in all."""
    rng = random.Random(11)
    phrase, rows = _sentence(rng, 12), []
    for i in range(300):
        passage = [*_sentence(rng, 38), *phrase]
        rows += [(2 * i + k, " ".join([*_sentence(rng, 20), *passage, *_sentence(rng, 60)])) for k in range(2)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r["doc_id"], r["other_id"]) for r in found) == [(i, i ^ 1) for i in range(600)]
    assert all((r["start"], r["end"]) == (20, 70) for r in found)


def test_shared_passages_that_repeat_a_phrase(spark):
    """The phrase that selects positions may recur within and beside the passage, at any distance."""
    rng = random.Random(13)
    phrase, rows = _sentence(rng, 8), []
    for i in range(300):
        passage = [*_sentence(rng, rng.randint(0, 20)), *phrase, *_sentence(rng, rng.randint(1, 15)), *phrase]
        passage = [*passage, *_sentence(rng, max(0, 50 - len(passage)))]
        around = lambda: [*_sentence(rng, 15), *phrase, *_sentence(rng, rng.randint(1, 12))]
        rows += [(2 * i + k, " ".join([*around(), *passage, *around()])) for k in range(2)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"] for r in found} == set(range(600))


@pytest.mark.parametrize("block", [50, 1000])
def test_edited_passages_beside_common_phrases(spark, monkeypatch, block):
    """Pairs of passages with one edited word, all around a phrase that stands in every document."""
    monkeypatch.setattr(window_dedup, "BLOCK_WINDOWS", block)
    rng = random.Random(12)
    phrase, rows = _sentence(rng, 12), []
    for i in range(300):
        passage = [*_sentence(rng, 30), *phrase, *_sentence(rng, 30)]
        edited = [*passage[:8], "edited", *passage[9:]]
        rows += [(2 * i + k, " ".join([*_sentence(rng, 40), *p, *_sentence(rng, 40)])) for k, p in enumerate((passage, edited))]
    found = near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert all(r["other_id"] == r["doc_id"] ^ 1 for r in found)
    assert len({r["doc_id"] for r in found}) >= 0.99 * len(rows)


def test_a_window_has_one_span_for_all_its_near_copies(spark, monkeypatch):
    """40 copies of a text, each with another edited word, have about 500 windows and many more pairs of them."""
    written, join = [], window_dedup.join_spans
    monkeypatch.setattr(window_dedup, "join_spans", lambda spans: (written.append(spans.count()), join(spans))[1])
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(120)]
    rows = []
    for i in range(40):
        at = rng.randrange(120)
        rows.append((i, " ".join([*words[:at], f"edit{i}", *words[at + 1 :]])))
    assert near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).count() == 40
    assert written[0] < 1000


def _edited_windows(copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different windows of the most frequent signature among copies of a text with two edited words in a hundred, and their documents."""
    rng = random.Random(8)
    words = _sentence(rng, 200)
    texts = [" ".join(w if rng.random() > 0.02 else "".join(rng.choices("abcdefgh", k=5)) for w in words) for _ in range(copies)]
    batch = pa.record_batch({"doc_id": pa.array(range(copies)), "text": pa.array(texts)})
    table = pa.Table.from_batches(window_dedup._windows(46, 1)([batch]))
    key = Counter(table["key"].to_pylist()).most_common(1)[0][0]
    table = table.filter(pc.equal(table["key"], key))
    around, first = np.unique(window_dedup.as_rows(table["around"], 50), axis=0, return_index=True)
    return np.full(len(first), key), around, table["doc_id"].to_numpy()[first]


def test_comparisons_of_edited_copies_grow_with_their_number(monkeypatch):
    verified, pairs = window_dedup._verified, []
    monkeypatch.setattr(window_dedup, "_verified", lambda *a: (pairs.append(len(a[2])), verified(*a))[1])

    def compare(copies: int, partners: int) -> tuple[float, np.ndarray]:
        monkeypatch.setattr(window_dedup, "PARTNERS", partners)
        pairs.clear()
        key, around, doc = _edited_windows(copies)
        found = window_dedup._one_per_window(window_dedup._near_spans(key, around, doc, doc, 46, 41))
        return sum(pairs) / len(key), found[:, :3]

    few, _ = compare(500, 16)
    many, found = compare(2000, 16)
    assert many < 1.5 * few
    every, expected = compare(2000, 10**6)
    assert every > 5 * many
    np.testing.assert_array_equal(found, expected)


def test_windows_of_a_frequent_signature_have_one_span_each(spark):
    key, around, doc = _edited_windows(300)
    rows = [(int(d) + copy, 100, int(k), bytearray(a)) for k, a, d in zip(key, around, doc) for copy in (0, 1000)]
    compare, as_rows = window_dedup._near_spans, window_dedup.as_rows
    near = lambda key, around, low, high: compare(key, as_rows(around, 50), low, high, 46, 41)
    spans = window_dedup._between_blocks(spark.createDataFrame(rows, "doc_id long, at int, key long, around binary"), near).collect()
    assert sorted(r["doc_id"] for r in spans) == sorted(r[0] for r in rows)
    assert all(r["other_id"] != r["doc_id"] for r in spans)


def test_plans_hold_every_piece_once():
    rng = random.Random(3)
    for _ in range(100):
        capacity = rng.choice([10, 100, 1024])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 300)))
        plan, packed = plan_sequences(counts, capacity), Counter()
        for number, pieces in plan:
            assert sum(n * times for n, times in pieces.items()) <= capacity
            packed.update({n: number * times for n, times in pieces.items()})
        assert packed == counts


def test_packed_pieces_rebuild_every_document(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs, vocabulary_path(), capacity=128).collect()
    by_doc, places = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for place in places.values():
        place.sort()
        assert [a for a, _ in place] == [0, *np.cumsum([n for _, n in place])[:-1]] and sum(place[-1]) <= 128


def test_sources_meet_their_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"big": 1, None: 3})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(5000, rel=0.06) and counts[None] == pytest.approx(15_000, rel=0.06)
    copies = Counter(r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect())
    assert copies[7] / 2000 == pytest.approx(np.exp(-7.5) * 7.5**7 / 5040, rel=0.25)
    assert mix_sources(docs, {"other": 1}).count() == 0
    clashing = docs.selectExpr("*", "1 as _s", "2 as _steps", "3 as row", "4 as copies", "5 as doc", "6 as draw")
    assert mix_sources(clashing).select("_s", "_steps", "row", "copies", "doc", "draw").distinct().collect() == [(1, 2, 3, 4, 5, 6)]


def test_rare_sources_repeat_as_often_as_they_should(spark):
    """One row of a source that is to fill half of 200,000 rows; and rows that have no id or text to tell them apart."""
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 0, "rare").otherwise("common").alias("source"))
    n = {r["source"]: r["count"] for r in mix_sources(docs).groupBy("source").count().collect()}
    assert abs(n["rare"] - 100_000) < 2_000 and abs(n["common"] - 100_000) < 2_000
    plain = docs.where("doc_id < 2000").select(F.col("doc_id").alias("line"), F.when(F.col("doc_id") < 200, "a").otherwise("b").alias("source"))
    n = {r["source"]: r["count"] for r in mix_sources(plain).groupBy("source").count().collect()}
    assert abs(n["a"] - 1000) < 250 and abs(n["b"] - 1000) < 250


def test_added_tokens_are_single_ids():
    tokenizer = Tokenizer.from_file(os.path.splitext(vocabulary_path())[0] + ".json")
    for text in ("<|endoftext|>", "one <|endoftext|>two  <|endoftext|>", "<|endoftext|", "a <|endoftext|><|endoftext|> b"):
        assert encode(vocabulary_path(), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pipeline_keeps_one_of_each_group(spark, tmp_path):
    """Good documents, copies and near copies of some, and junk, through all stages; no working table stays behind."""
    rng = random.Random(6)
    good = [" ".join(w + "." * (i % 9 == 8) for i, w in enumerate(_sentence(rng, rng.randint(120, 400)))) for _ in range(300)]
    junk = [" ".join(w + "###" for w in _sentence(rng, rng.randint(80, 200))) for _ in range(150)]
    copies = [*good[:40], *(t.replace(" ", "  ", 1) for t in good[40:60]), *(t + " end" for t in good[60:90])]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(good + junk + copies)] + [(9000, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(450)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    before = set(os.listdir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "sphaera")))
    for stage in (quality_rules, exact_dedup, drop_near_duplicates):
        docs = materialize(stage(spark, docs, str(tmp_path)), new_run_dir(spark, "stage"))
    kept = {r["doc_id"] for r in docs.collect()}
    assert len(kept & set(range(300))) > 290 and not kept - set(range(300))
    made = set(os.listdir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "sphaera"))) - before
    assert not [name for name in made if name.startswith(("block", "exact", "component", "near"))]
    pieces = run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} <= kept and len({r["doc_id"] for r in pieces}) > 150
    fill = Counter()
    for r in pieces:
        fill[r["sequence_id"]] += r["length"]
    assert max(fill.values()) <= 1024


def test_quality_is_learned_from_labels(spark, docs):
    rng = random.Random(8)
    good = [" ".join(w + "." * (i % 9 == 8) for i, w in enumerate(_sentence(rng, rng.randint(80, 200)))) for _ in range(300)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in _sentence(rng, rng.randint(80, 200))) for _ in range(200)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = classify_quality(labelled.drop("quality"), labelled.drop("text")).collect()
    assert {r["doc_id"] for r in scores if r["held_out"]} == {i for i in range(500) if zlib.crc32(str(i).encode()) % 4 == 2}
    held = [r for r in scores if r["held_out"]]
    assert np.mean([r["predicted"] == (r["doc_id"] < 300) for r in held]) > 0.97
    judged = apply_quality_rules(labelled.drop("quality"), labelled.drop("text")).collect()
    assert np.mean([r["_kept"] == (r["doc_id"] < 300) for r in judged]) > 0.97
    nothing = labelled.where("false").drop("text")
    assert {r["score"] for r in classify_quality(docs, nothing).collect()} == {0.5}
    assert {r["_rule"] for r in apply_quality_rules(docs, nothing, docs.columns).collect()} == {0}


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    for result in (
        exact_duplicates(none), near_duplicates(none), repeated_passages(none), near_duplicate_passages(none), mix_sources(none),
        pack_documents(none, vocabulary_path()), classify_quality(none, labels), apply_quality_rules(none, labels),
    ):
        assert result.count() == 0


def test_rows_without_id_are_kept_apart(spark):
    rows = [(None, "a b c"), (None, "a b c"), (7, "a b c"), (None, "d e f"), (7, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect())
    assert exact == {(None, 7, 4, False): 2, (7, 7, 4, True): 2, (None, None, 1, True): 1}
    near = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs, 2).collect())
    assert near == {(None, 7, False): 2, (7, 7, True): 2, (None, None, True): 1}


def test_rows_that_repeat_an_id_are_dropped_one_by_one(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "its own text"), (3, "sent twice"), (3, "sent twice"), (None, "sent twice"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = Counter([(1, "a b c d e f"), (2, "its own text"), (3, "sent twice"), (None, "no id")])
    for stage in (exact_dedup, drop_near_duplicates):
        assert Counter(map(tuple, stage(spark, docs, "").collect())) == expected
