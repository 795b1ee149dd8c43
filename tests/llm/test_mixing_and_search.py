"""Source mixing, exact search and dialogue rendering against plain computations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cambio.llm import top_k
from cambio.llm.dialogues import perspectives
from cambio.llm.mixing import mixed_documents, source_mix
from cambio.llm.queries import nearest_by_inner_product
from cambio.llm.top_k import top_inner_products
from cambio.sources.tables import read_table


def _targets(sizes: dict) -> dict:
    """Shares by weight, the excess above three times a source's size shared out again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_sources, rest = {}, set(names), float(sum(sizes.values()))
    while open_sources:
        share = rest / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if share * weight[s] > 3 * sizes[s]}
        for s in full or open_sources:
            target[s] = 3.0 * sizes[s] if full else share * weight[s]
        rest -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    return target


def test_source_mix(spark):
    rng = random.Random(6)
    counts = {"b": 60, "a": 400, "é": 50, None: 80, "z": 3, "none": 5, "c": 900}
    rows = [(s, "w " * (0 if s == "none" else rng.randrange(1, 200))) for s, n in counts.items() for _ in range(n)]
    rows = [(i, text if i % 50 else None, source, "x") for i, (source, text) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mix = source_mix(docs).select("doc.*", "size", "source_size", F.col("target").alias("t"), "copies", "taken").toDF(
        "doc_id", "text", "source", "x", "size", "source_size", "target", "copies", "taken"
    )
    found = mix.collect()
    sizes = {s: sum(len((t or "").split()) for _, t, o, _ in rows if o == s) for s in counts}
    wanted = _targets(sizes)
    for source in counts:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(wanted[source])
        assert abs(sum(r.taken for r in own) - wanted[source]) <= 200
    assert all(r.copies <= 3 and r.taken == r.size * r.copies for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mix.collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def _brute(vectors: dict[int, np.ndarray], query: int) -> list[tuple[int, int]]:
    scores = sorted((-int(v @ vectors[query]), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:20]]


def test_top_inner_products(spark, medium):
    rows = read_table(spark, medium, "embeddings").collect()
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int) for r in rows}
    found = nearest_by_inner_product(spark, medium).orderBy("query_id", "rank").collect()
    expected = [(q, n + 1, i, s) for q in sorted(vectors) if q % 20 == 0 for n, (i, s) in enumerate(_brute(vectors, q))]
    assert [tuple(r) for r in found] == expected


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, []), (8, [-1.0, -1.0]), (None, [1.0, 1.0]), (9, [9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_inner_products(vectors, vectors.where("vec_id IN (0, 3)"), k=3, scale=1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 9, 9), (0, 2, 1, 5), (0, 3, 2, 3)]
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).collect() == []


def test_all_scores_below_zero(spark):
    vectors = spark.createDataFrame([(i, [1.0 if i % 20 == 0 else -float(i)]) for i in range(1, 61)], "vec_id long, embedding array<double>")
    found = top_inner_products(vectors.where("vec_id % 20 <> 0"), vectors.where("vec_id % 20 = 0"), k=4, scale=1).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(q, i, i, -i) for q in (20, 40, 60) for i in range(1, 5)]


def test_equal_vectors_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = [(i, [3.0, 4.0] if i % 3 else rng.integers(-5, 6, 2).astype(float).tolist()) for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=1).orderBy("query_id", "rank").collect()
    whole = {i: np.array(v).astype(int) for i, v in rows}
    assert [tuple(r) for r in found] == [(q, n + 1, i, s) for q in range(0, 200, 20) for n, (i, s) in enumerate(_brute(whole, q))]


def test_large_components_take_part(spark):
    """Scores stay exact beyond what floating point holds, and end at what a long holds."""
    rows = [(0, [1.0, 3.0]), (1, [1e7, 1.0]), (2, [5e6, 2.0**40 + 2**20]), (3, [1e13, 1e13]), (4, [-1e13, 0.0]), (20, [2.0**40, 1e13])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=3).collect()
    whole = {i: [int(64 * x) for x in v] for i, v in rows}
    for query in (0, 20):
        scores = sorted((-min(2**63 - 1, sum(a * b for a, b in zip(whole[query], v))), i) for i, v in whole.items() if i != query)
        assert [(-r.score, r.vec_id) for r in sorted(found) if r.query_id == query] == scores[:3]


def test_perspectives(spark):
    """The turns are made up for this test."""
    rows = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé 🎉"), (1, 3, "ann", None), (1, 3, "ann", None),
            (2, 0, None, "?"), (3, 0, "system", "alone"), (None, 300, "cy", "late"), (None, None, "cy", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.participant, r.part): r for r in perspectives(turns).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (2, "unknown", 0), (None, "cy", 0), (None, "cy", 1)}
    assert found[1, "bob", 0].text == "<|system|>\nBe brief.\n<|user|> ann\nHi\n<|assistant|>\nHé 🎉\n<|user|> ann\n\n"
    for r in found.values():
        learned = [m.content for m in r.messages if m.learn]
        assert [r.text[s.start : s.start + s.length] for s in r["mask"]] == learned
        assert all((m.role == "assistant") == m.learn for m in r.messages)


def test_long_dialogues_keep_their_scene_and_context(spark):
    """Made-up dialogues, rendered by hand; numbers and speakers are sparse on purpose."""
    rows = [(1, 0, "system", "Be brief."), (1, 9, "system", "Now be kind.")]
    rows += [(1, i, "ann" if i % 3 else "bob", f"line {i}") for i in range(1, 23) if i not in (9, 12, 13, 14, 15)]
    rows += [(2, i, "cy", "yes") for i in range(8)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("clash"))
    found = {(r.conv_id, r.participant, r.part): r for r in perspectives(turns, per_part=8, context=3).collect()}
    assert set(found) == {(1, who, part) for who in ("ann", "bob") for part in (0, 1, 2)} | {(2, "cy", 0)}
    for (conv, who, part), r in found.items():
        own = sorted(t for t in rows if t[0] == conv and t[1] // 8 == part)
        before = sorted(t for t in rows if t[0] == conv and part * 8 - 3 <= t[1] < part * 8)
        scene = [t for t in rows if t[:2] == (1, 0)] if part else []
        assert [m.content for m in r.messages] == [t[3] for t in scene + before + own]
        assert [r.text[s.start : s.start + s.length] for s in r["mask"]] == [t[3] for t in own if t[2] == who]


def test_turns_without_a_number_all_stay(spark):
    """The repeated answers are made up for this test."""
    turns = spark.createDataFrame([(1, None, "ann", "yes")] * 2 + [(1, 5, "ann", "no")] * 2, "conv_id long, turn long, role string, text string")
    assert [m.content for m in perspectives(turns).first().messages] == ["yes", "yes", "no"]
    assert perspectives(turns.limit(0)).count() == 0
