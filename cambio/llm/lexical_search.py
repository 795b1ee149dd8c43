"""Ranked search by weighted words, over blocks of documents with joint bounds for pairs of terms.

An index holds, for every block of documents, the impacts of each search term
and for pairs of terms the greatest sum that any one document of the block
reaches.  A search adds up the bounds of the pairs that make up a query.  That
sum is lower than one of single terms, whose maxima lie in different
documents.  Blocks, pairs and documents that cannot reach the results found so
far are skipped; what remains is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.storage import bounded_batches, stored

#: Letters A to Z in lower case; ASCII characters other than letters and digits become spaces.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Documents, or (document, term) entries, from which a block is closed.
BLOCK_DOCS, BLOCK_ENTRIES = 4096, 1 << 20
#: Most distinct terms that the queries of one pass over the documents have.
PASS_TERMS = 100_000

_ENTRIES = "doc_id long, n long, terms array<int>, tf array<int>"
_BLOCKS = "doc_ids array<long>, terms array<int>, starts array<int>, places array<int>, impacts array<long>, bounds array<long>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all non-ASCII characters, A to Z in lower case."""
    return (text or "").encode(errors="replace").translate(_FOLDED).split()


class Queries(NamedTuple):
    """Some queries with numbered terms: which each has and, once weights are known, as which pairs."""

    numbers: list[int]
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]


def _passes(queries: DataFrame, most: int) -> Iterator[Queries]:
    """The queries in groups that have at most ``most`` distinct terms together, or of one longer query."""
    found = Queries([], {}, [])
    for row in queries.select("query", "text").toLocalIterator():
        own = dict.fromkeys(terms_of(row.text))
        if found.numbers and len(found.vocabulary) + sum(t not in found.vocabulary for t in own) > most:
            yield found
            found = Queries([], {}, [])
        if own:
            numbers = [found.vocabulary.setdefault(t, len(found.vocabulary)) for t in own]
            found.numbers.append(row["query"])
            found.terms.append(np.array(numbers, np.int64))
    if found.numbers:
        yield found


def _entries(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """How often every document has each of the known terms, and how many terms it has in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, tf = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                known = np.array([i for i in map(vocabulary.get, words) if i is not None], np.int32)
                own, times = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                tf.append(times.astype(np.int32))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                       pa.array(tf, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, _ENTRIES)


def _weights(entries: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of every term, the number of documents with terms, and the number of all their terms."""
    docs, total = entries.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(terms, np.int64)
    for row in entries.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row["term"]] = row["count"]
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in held.tolist()]), docs, total


def _paired(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The terms as rows of two, alike in weight; an odd last one is paired with itself."""
    ordered = terms[np.argsort(-weights[terms], kind="stable")]
    return np.concatenate((ordered, ordered[-1:] if len(ordered) % 2 else ordered[:0])).reshape(-1, 2)


class Block(NamedTuple):
    doc_ids: np.ndarray
    terms: np.ndarray  # sorted
    starts: np.ndarray  # where the entries of each term begin; one more at the end
    places: np.ndarray  # the document of each entry
    impacts: np.ndarray
    bounds: np.ndarray  # for every pair, the greatest sum of a document

    def add(self, term: int, scores: np.ndarray) -> None:
        at = np.searchsorted(self.terms, term)
        if at < len(self.terms) and self.terms[at] == term:
            own = slice(self.starts[at], self.starts[at + 1])
            scores[self.places[own]] += self.impacts[own]


def _blocks(entries: DataFrame, weights: np.ndarray, docs: int, total: int, pairs: np.ndarray) -> DataFrame:
    """The index: documents in blocks, their impacts by term and the joint bounds of the pairs."""

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        doc_ids, sizes, lists, times = (c.combine_chunks() for c in pa.Table.from_batches(parts).columns)
        terms, tf = lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        places = np.repeat(np.arange(len(doc_ids)), lists.value_lengths())
        norm = np.array([50 + 50 * n * docs // total for n in sizes.to_pylist()], np.int64)[places]
        impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
        order = np.argsort(terms, kind="stable")
        own, starts = np.unique(terms[order], return_index=True)
        found = Block(doc_ids.to_numpy(), own, np.append(starts, len(terms)), places[order], impacts[order], own)
        bounds = np.zeros(len(pairs), np.int64)
        scores = np.empty(len(doc_ids), np.int64)
        for i, pair in enumerate(pairs.tolist()):
            scores[:] = 0
            for term in set(pair):
                found.add(term, scores)
            bounds[i] = scores.max()
        return pa.RecordBatch.from_pydict({name: [v] for name, v in found._replace(bounds=bounds)._asdict().items()}, _SCHEMA)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows, size = [], 0, 0
        for batch in batches:
            parts.append(batch)
            rows += batch.num_rows
            size += len(batch.column("terms").flatten())
            if rows >= BLOCK_DOCS or size >= BLOCK_ENTRIES:
                yield block(parts)
                parts, rows, size = [], 0, 0
        if rows:
            yield block(parts)

    return entries.where("size(terms) > 0").mapInArrow(build, _BLOCKS)


_SCHEMA = pa.schema(
    [(name, pa.list_(pa.int64() if kind == "array<long>" else pa.int32())) for name, kind in map(str.split, _BLOCKS.split(", "))]
)


def best_in_block(block: Block, pairs: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that score at least ``least`` (above 0) for a query, and their scores.

    ``pairs`` holds the query's terms and ``bounds`` the joint bound of each pair.
    """
    order = np.argsort(-bounds, kind="stable")
    # What the pairs from here on can still add.  Documents that have terms of the last ones only are out.
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    needed = int(np.count_nonzero(rest[:-1] >= least))
    scores = np.zeros(len(block.doc_ids), np.int64)
    open_docs = None
    for step, pair in enumerate(pairs[order]):
        if step >= needed and open_docs is None:
            open_docs = scores > 0
        if open_docs is not None:
            open_docs &= scores + rest[step] >= least
            if not open_docs.any():
                break
        for term in dict.fromkeys(pair.tolist()):
            block.add(term, scores)
    found = scores >= max(least, 1)
    if open_docs is not None:
        found &= open_docs
    found = np.flatnonzero(found)
    return found, scores[found]


def _search(index: DataFrame, numbers: list[int], pairs: list[np.ndarray], k: int) -> DataFrame:
    """The ``k`` best documents of each query among the blocks that each task reads."""
    ends = np.cumsum([0, *map(len, pairs)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(pairs)
        for batch in batches:
            columns = [batch.column(name) for name in _SCHEMA.names]
            for i in range(batch.num_rows):
                block = Block(*(c[i].values.to_numpy(zero_copy_only=False) for c in columns))
                for q, own in enumerate(pairs):
                    docs, scores = best[q]
                    bounds = block.bounds[ends[q] : ends[q + 1]]
                    least = int(scores[-1]) if len(scores) == k else 1
                    if bounds.sum() < least:
                        continue
                    found, points = best_in_block(block, own, bounds, least)
                    if len(found):
                        docs, scores = np.append(docs, block.doc_ids[found]), np.append(scores, points)
                        order = np.lexsort((docs, -scores))[:k]
                        best[q] = docs[order], scores[order]
        for number, (docs, scores) in zip(numbers, best):
            if len(docs):
                yield pa.RecordBatch.from_pydict({"query": [number] * len(docs), "doc_id": docs, "score": scores})

    return index.mapInArrow(search, "query long, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``;
    others are ignored.  A document scores, over the query's distinct terms,
    the term's weight (higher for rarer ones) times a share that grows with
    its occurrences and falls with the document's length.  Equal scores rank
    by doc_id.  Texts that are missing or without terms match nothing.  Rows
    without a doc_id are no documents; repeated rows of either table are
    ranked as rows of their own.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    queries = stored(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "search-queries")
    docs = docs.where("doc_id IS NOT NULL")
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for some in _passes(queries, PASS_TERMS):
        entries = stored(_entries(docs, some.vocabulary), "search-entries")
        weights, held, total = _weights(entries, len(some.vocabulary))
        pairs = [_paired(terms, weights) for terms in some.terms]
        index = stored(_blocks(entries, weights, held, total, np.concatenate(pairs)), "search-index")
        found = found.union(_search(index, some.numbers, pairs, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
