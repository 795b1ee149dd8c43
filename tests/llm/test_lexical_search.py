"""Ranked search against a plain computation over all documents."""

import math
import random
import re
from collections import Counter

import pytest

from cambio.llm import lexical_search
from cambio.llm.lexical_search import ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def _brute(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)]
    df = Counter(term for _, terms in held for term in terms)
    total, n = sum(terms.total() for _, terms in held), len(held)
    found = []
    for item_id, text in items:
        weights = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) for term in _terms(text)}
        scores = []
        for doc_id, terms in held:
            m = 50 + 50 * terms.total() * n // total
            score = sum(w * (10**9 * terms[t] // (1000 * terms[t] + 20 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block, most", [(4096, 100_000), (7, 12)], ids=["one block", "many blocks and passes"])
def test_equals_brute_force(spark, monkeypatch, block, most):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", most)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "É", "x_y", "A1", "a1", "ﬁ", "\x7f", "日本"]

    def text(longest: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(longest)))

    docs = [(i, text(40)) for i in range(300)] + [(300, "w50 " * 200_000), (301, None), (302, ""), (303, "-- !"), (304, "w3 w7"), (305, "w3 w7")]
    items = [(i, text(12)) for i in range(25)] + [(25, None), (26, "?"), (27, "absent"), (28, "w3 W3 w7")]
    made = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, query string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    assert sorted(map(tuple, ranked(made, asked, k=10).collect()), key=str) == _brute(docs, items, 10)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c"), (3, "d"), (4, "e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r["rank"], r.doc_id) for r in ranked(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1)]
    assert ranked(docs.limit(0), items).collect() == ranked(docs, items.limit(0)).collect() == []
