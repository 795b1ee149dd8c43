"""Quality scores from supervised subword embeddings.

Every hashed word, word pair and character n-gram has a learned vector.  A
document is the average of its vectors, and a softmax layer turns the average
into the probability of good quality.  Vectors and layer are trained by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.grams import gram_slots
from cambio.llm.shingles import mixed, word_hashes
from cambio.llm.storage import bounded_batches, cut

SLOTS = 1 << 15
LENGTHS = (2, 3, 4)
#: Slot that all pairs of equal neighbouring words share, beside the slot of the pair itself.
_EQUAL = SLOTS


def features(text: str | None) -> np.ndarray:
    """How often each slot occurs among a text's features, as shares that sum to 1 (0 without text)."""
    data = (text or "").encode(errors="replace")
    counts = np.zeros(SLOTS + 1, np.float32)
    for slots in gram_slots(np.frombuffer(data, np.uint8), LENGTHS, SLOTS):
        counts[:SLOTS] += np.bincount(slots, minlength=SLOTS)
    words = word_hashes(data)
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    for hashes in (words, pairs):
        counts[:SLOTS] += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    counts[_EQUAL] = np.count_nonzero(words[1:] == words[:-1])
    return counts / max(1.0, float(counts.sum()))


class QualityModel(NamedTuple):
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def train(
    slots: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, size: int = 12, epochs: int = 12,
    rate: float = 2.0, seed: int = 5,
) -> QualityModel:
    """Stochastic gradient descent over documents given by their slots and the slots' shares."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / size, (SLOTS + 1, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(labels)
    for step, at in enumerate(i for _ in range(epochs) for i in rng.permutation(len(labels))):
        pace = rate * (1 - step / steps)
        mean = shares[at] @ vectors[slots[at]]
        logits = mean @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[at]] -= 1
        back = layer @ error
        layer -= pace * np.outer(mean, error)
        bias -= 0.1 * pace * error
        weight = shares[at] / max(float(shares[at] @ shares[at]) ** 0.5, 1e-9)
        vectors[slots[at]] -= pace * np.outer(weight, back)
    return QualityModel(vectors, layer, bias)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel:
    """Learns from the ``text`` of ``docs`` and the ``quality`` (0 or 1) of ``labels``, joined by ``doc_id``.

    The sample is at most ``most`` labelled documents, those with the smallest
    hashes of doc_id, each with its whole text.  Labels other than 0 and 1
    teach nothing.
    """
    bounded_batches(docs.sparkSession)
    marked = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    marked = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = cut(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text) for text in batch.column("text").to_pylist()]
            slots = [np.flatnonzero(r).astype(np.int32) for r in rows]
            columns = [
                batch.column("doc_id"),
                batch.column("quality"),
                pa.array(slots, pa.list_(pa.int32())),
                pa.array([r[s] for r, s in zip(rows, slots)], pa.list_(pa.float32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "slots", "shares"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    schema = "doc_id long, quality int, slots array<int>, shares array<float>"
    rows = sample.mapInArrow(shares, schema).toArrow().sort_by("doc_id")
    return train(
        [np.asarray(r.values) for r in rows.column("slots")],
        [np.asarray(r.values) for r in rows.column("shares")],
        rows.column("quality").to_numpy(),
    )


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is of good quality.

    Missing and empty texts have no features and get the score of the bias alone.
    """
    bounded_batches(docs.sparkSession)
    # With two classes only the difference of the logits counts: one number per slot.
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.vectors @ (model.layer[:, 1] - model.layer[:, 0]), float(model.bias[1] - model.bias[0]))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value
        for batch in batches:
            logits = np.array([float(features(t) @ table) for t in batch.column("text").to_pylist()]) + bias
            score = 1 / (1 + np.exp(-np.clip(logits, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
