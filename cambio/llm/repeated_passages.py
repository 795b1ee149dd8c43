"""Passages that several documents share, by a sparse suffix array.

A suffix of a document is the words from one position on.  Two documents share
a passage where suffixes of theirs begin with the same words, as many as a
passage must have.  Suffixes are grouped by the hash of these words, so every
one meets all others that begin alike, however many documents have them.

Few suffixes take part.  Positions are selected where the hash of the next
``GRAM`` words is the least among ``WINDOW`` neighbours.  The choice depends on
the words alone, so each stretch of ``GRAM + WINDOW - 1`` words has the same
selected position wherever it occurs; a passage with a selected position that
no other document has is not shared.  Overlapping matches join to whole
passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.shingles import mixed, word_hashes
from cambio.llm.storage import bounded_batches, stored

GRAM, WINDOW = 8, 24


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive words."""
    found = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        found = found * np.uint64(0xD6E8FEB86659FD93) + words[i : len(found) + i]
    return mixed(found)


def _selected(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the words that follow each position, and the position selected in every stretch of text."""
    grams = _rolled(words, GRAM)
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(axis=1)
    return grams, least + np.arange(len(least))


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The selected positions in a text, given the hashes of its words, and the hash of the words that follow each."""
    if len(words) < GRAM + WINDOW - 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams, chosen = _selected(words)
    places = np.unique(chosen)
    return places, grams[places]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(minimisers(word_hashes(t))[1]) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        keys = pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, keys)], ["doc_id", "keys"])


def _starts(least: int):
    """The positions at which a passage of ``least`` words may be shared, and the hash of its words.

    Every stretch of such a passage has a selected position, whose key must be among the document's shared ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, places, hashes = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                words = word_hashes(text)
                if len(words) < least:
                    docs.append(0)
                    continue
                grams, chosen = _selected(words)
                known = np.isin(grams, np.asarray(batch.column("keys")[row].values).view(np.uint64))[chosen]
                stretches = least - GRAM - WINDOW + 2
                missing = np.concatenate(([0], np.cumsum(~known)))
                at = np.flatnonzero(missing[stretches:] == missing[:-stretches])
                docs.append(len(at))
                places.append(at)
                hashes.append(_rolled(words, least)[at])
            columns = [
                pa.array(np.repeat(batch.column("doc_id").to_numpy(), docs)),
                pa.array(np.concatenate(places).astype(np.int32)),
                pa.array(np.concatenate(hashes).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "words"])

    return run


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """The passages of at least ``least`` words that a document shares with another.

    ``docs`` needs ``doc_id`` and ``text``; others are ignored.  Returns one
    row per document and passage: ``doc_id``, ``first_word`` (from 0),
    ``n_words`` and ``other_id``, a document that has a part of it too.
    Passages that overlap or touch in a document count as one.  Missing and
    short texts share nothing; rows without doc_id take no part, and rows that
    repeat a doc_id count as one document.  ``least`` must be 31 or more.
    """
    if least < GRAM + WINDOW - 1:
        raise ValueError(f"passages must have at least {GRAM + WINDOW - 1} words")
    bounded_batches(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = stored(docs.mapInArrow(_marks, "doc_id long, keys array<long>"), "suffix-marks")
    marks = marks.select("doc_id", F.explode("keys").alias("key"))
    keys = marks.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    keys = stored(keys.select("key"), "shared-keys")  # on its own, so that Spark can split the rows of a common key
    shared = marks.join(keys, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    starts = docs.join(shared, "doc_id").select("doc_id", "text", "keys")
    starts = stored(starts.mapInArrow(_starts(least), "doc_id long, first int, words long"), "suffix-starts")
    common = starts.groupBy("words").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    common = stored(common, "shared-starts")  # on its own, for the same reason
    other = F.when(F.col("low") == F.col("doc_id"), F.col("high")).otherwise(F.col("low"))
    spans = starts.join(common, "words").select("doc_id", "first", (F.col("first") + least).alias("last"), other.alias("other_id"))

    earlier = Window.partitionBy("doc_id").orderBy("first", "last", "other_id").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("first", "last", "other_id")
    apart = F.coalesce(F.col("first") > F.max("last").over(earlier), F.lit(True))
    return (
        spans.select("doc_id", "first", "last", "other_id")
        .distinct()
        .withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(upto))
        .groupBy("doc_id", "passage")
        .agg(F.min("first").alias("first_word"), F.max("last").alias("end"), F.min("other_id").alias("other_id"))
        .select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "other_id")
    )
