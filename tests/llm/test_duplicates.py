"""Near and exact duplicates against plain comparisons of all pairs, on texts made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cambio.llm.exact_duplicates import chunks, duplicate_groups, without_duplicates
from cambio.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from cambio.llm.partenum import signatures
from cambio.llm.repeated_passages import repeated_passages
from cambio.llm.shingles import shingle_hashes

SCHEMA = "doc_id long, text string, component_id string, size int"


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(n)]


def _rows(seed: int) -> list[tuple]:
    """Texts with near copies of many kinds, and odd ones."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two three", "É one two three four", "a b c d e"]
    for size in (6, 20, 60, 146, 700):
        base = _words(rng, size)
        for edits in (0, 0, 1, 1, 1, 2, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits if size > 20 else min(edits, 1)):
                copy[rng.randrange(len(copy))] = _words(rng, 1)[0]
            texts.append((" " if edits % 2 else "\n").join(copy))
    texts += [" ".join(_words(rng, rng.randrange(1, 300))) for _ in range(40)]
    rng.shuffle(texts)
    return [(i * 7 % 1009, text, "x", 1) for i, text in enumerate(texts)]


def _shingles(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def _groups(rows: list[tuple]) -> dict[int, int]:
    sets = {r[0]: _shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in rows:
        before = dict(group)
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


def test_near_duplicate_groups_equal_all_pairs(spark):
    for seed in (1, 2):
        rows = _rows(seed)
        found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
        assert {r.doc_id: r.component_id for r in found} == _groups(rows)
        assert {r.doc_id: r.n_shingles for r in found} == {r[0]: len(_shingles(r[1])) for r in rows}


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(8)
    for size in (*range(4, 80), 150, 640, 5000, 9000):
        for _ in range(5):
            features = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
            other = rng.integers(0, 1 << 64, size // 9, dtype=np.uint64)
            spread = rng.permutation(features)
            for near in (features[size // 5 :], features[: size - size // 5], spread[size // 5 :], [*spread[size // 9 :], *other]):
                near = np.unique(np.array(near, np.uint64))
                assert np.intersect1d(signatures(features, 0.8), signatures(near, 0.8)).size, size


def _link_counts(rows: list[tuple]) -> list[int]:
    sets = [_shingles(r[1]) for r in rows]
    return [sum(100 * len(a & b) >= 80 * len(a | b) > 0 for b in sets) - bool(a) for a in sets]


def test_every_link_counts(spark, monkeypatch):
    rows = _rows(6)
    for block in (1000, 3):
        monkeypatch.setattr("cambio.llm.near_duplicates.BLOCK", block)
        found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), count_links=True).collect()
        assert {r.doc_id: r.links for r in found} == dict(zip([r[0] for r in rows], _link_counts(rows)))


def test_other_text_under_the_doc_id_of_a_copy_is_linked(spark):
    rng = random.Random(9)
    base, other = _words(rng, 90), _words(rng, 90)
    rows = [(1, " ".join(base), "x", 1), (5, " ".join(base), "x", 1), (5, " ".join(other), "x", 1)]
    rows.append((7, " ".join([*other, "end"]), "x", 1))
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), count_links=True).collect()
    assert sorted((r.doc_id, r.component_id, r.links) for r in found) == [(1, 1, 1), (5, 1, 1), (5, 1, 1), (7, 1, 1)]


def test_large_group_of_near_copies_keeps_one(spark):
    rng = random.Random(3)
    base = _words(rng, 150)
    rows = []
    for i in range(400):
        copy = list(base)
        copy[i % 150] = f"edit{i}"
        rows.append((i, " ".join(copy), "x", 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in without_near_duplicates(docs).collect()] == [rows[0]]


def test_copies_that_miss_the_central_text_are_found(spark):
    rng = random.Random(0)
    base = _words(rng, 1000)
    rows = []
    for i in range(120):
        copy = list(base)
        for place in rng.sample(range(1000), rng.choice((11, 12, 13))):
            copy[place] = f"edit{i}"
        rows.append((i, " ".join(copy), "x", 1))
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups(rows)


def test_other_text_under_the_doc_id_of_a_near_copy_stays(spark):
    rng = random.Random(7)
    base = _words(rng, 100)
    rows = [(1, " ".join(base), "x", 1), (2, " ".join([*base, "end"]), "x", 1), (2, " ".join(_words(rng, 50)), "x", 1)]
    found = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [rows[0], rows[2]]


def test_long_texts_are_hashed_in_stretches():
    words = " ".join(f"w{i % 5003}" for i in range(400_000)).encode()
    assert len(words) > 2 << 20 and len(shingle_hashes(words)) == 5003


def test_exact_duplicates(spark):
    long = "".join(f"line {i}\n" for i in range(9000))
    rows = [(1, "a", "x", 1), (5, "a", "y", 2), (3, "a ", "x", 1), (4, None, "x", 1), (2, "", "x", 1), (7, long, "x", 1),
            (8, long, "x", 1), (9, long + ".", "x", 1), (9, "b", "x", 1), (9, "b", "x", 1), (None, "c", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for identifier in (F.xxhash64, lambda c: F.length(c).cast("long")):  # the second names many chunks alike
        found = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs, identifier).collect()}
        for doc_id, text, *_ in rows:
            same = [r[0] for r in rows if (r[1] or "") == (text or "")]
            keep = max((i for i in same if i is not None), default=None)
            digest = hashlib.sha256((text or "").encode()).hexdigest()
            assert found[doc_id, digest] == (keep, len(same), doc_id == keep)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "5", "8", "9", "9", "None"]


def test_each_text_stays_once_whatever_its_doc_id(spark):
    rows = [(1, "a", "x", 1), (2, "b", "x", 1), (2, "a", "x", 1), (3, "b", "x", 1), (3, "c", "x", 1)]
    rows += [(None, "a", "x", 1), (None, "d", "x", 1)]
    twice = spark.createDataFrame(rows + rows, SCHEMA).repartition(3)
    found = sorted((r.text, r.doc_id) for r in without_duplicates(twice).collect())
    assert found == [("a", 2), ("b", 3), ("c", 3), ("d", None)]


def test_chunks_join_to_the_text(spark):
    texts = ["", "x" * 50_000, "ab\n" * 20_000, "é\n\n" * 900, "short"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert all(r[0] == "".join(r[1]) for r in frame.select("text", chunks(F.col("text"))).collect())


def test_shared_passages_are_found_in_full(spark):
    rng = random.Random(4)
    passage = " ".join(_words(rng, 60))
    rows = [(i, " ".join([*_words(rng, 10 + 13 * i), passage, *_words(rng, 200 - 9 * i)]), "x", 1) for i in range(12)]
    rows += [(100 + i, " ".join(_words(rng, 300)), "x", 1) for i in range(12)] + [(200, None, "x", 1), (None, passage, "x", 1)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == {(i, 10 + 13 * i, 60) for i in range(12)}


def test_passage_before_a_very_common_footer_is_found(spark):
    rng = random.Random(5)
    footer = _words(rng, 40)
    pairs = [_words(rng, 12) for _ in range(10)]
    rows = [(i, " ".join([*_words(rng, 60), *pairs[i % 10], *footer]), "x", 1) for i in range(20)]
    rows += [(100 + i, " ".join([*_words(rng, 72), *footer]), "x", 1) for i in range(300)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(i, 60, 52, (i + 10) % 20) for i in range(20)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (near_duplicate_groups, duplicate_groups, repeated_passages, without_duplicates, without_near_duplicates):
        assert job(empty).collect() == []
