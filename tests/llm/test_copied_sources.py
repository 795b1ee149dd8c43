"""Pairs of copying sources against a comparison of all documents; the texts are made up."""

import random
import re
from itertools import combinations

from cambio.llm.copied_sources import copied_sources


def _phrases(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _brute(docs: list[tuple]) -> set[tuple]:
    known = {i: (_phrases(text), source) for i, text, source in docs if text is not None and source is not None and _phrases(text)}
    group = {i: i for i in known}
    for a, b in combinations(known, 2):
        left, right = known[a][0], known[b][0]
        if 5 * len(left & right) >= 4 * len(left | right):
            old, new = group[a], group[b]
            group = {i: new if g == old else g for i, g in group.items()}
    found = {}
    for g in set(group.values()):
        sources = [known[i][1] for i in known if group[i] == g]
        for pair in combinations(sorted(set(sources), key=str.encode), 2):
            n, a, b = found.get(pair, (0, 0, 0))
            found[pair] = (n + 1, a + sources.count(pair[0]), b + sources.count(pair[1]))
    return {(*pair, *counts) for pair, counts in found.items()}


def test_equals_comparison_of_all_documents(spark):
    rng = random.Random(8)
    docs = []
    for _ in range(12):
        words = [f"wört{rng.randrange(500)}" for _ in range(rng.choice([1, 2, 30, 80]))]
        for _ in range(rng.randrange(1, 7)):
            if len(words) > 20 and rng.random() < 0.6:
                words[rng.randrange(len(words))] = "changed"
            text = rng.choice([" ", ", ", "\n-- "]).join(w.upper() if rng.random() < 0.2 else w for w in words)
            docs.append((len(docs), text, rng.choice(["a", "B", "é", None])))
    docs += [(len(docs) + i, text, "a") for i, text in enumerate([None, "", "?!", "x"])]
    found = copied_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {tuple(r) for r in found.collect()} == _brute(docs) != set()
    assert copied_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
