"""Language identification with a string kernel.

Two texts are as similar as the share of letter n-grams that occur in both:
the blended-spectrum presence kernel, the cosine of their n-gram sets.
Landmark texts span a Nystrom feature space, in which ridge regression learns
one language against the rest.  The kernel is linear in the n-gram set, so
landmarks and weights multiply out to one table of n-grams by languages, and a
batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambio.llm.grams import gram_slots
from cambio.llm.storage import bounded_batches, cut

SLOTS = 1 << 16
LENGTHS = (1, 2, 3, 4)
UNKNOWN = "und"
#: Bytes of UTF-8 text other than letters count as spaces.
_LETTERS = np.array([b if b > 127 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def presence(text: str) -> np.ndarray:
    """The slots of all n-grams that occur in a text."""
    seen = np.zeros(SLOTS, bool)
    for slots in gram_slots(_LETTERS[np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8)], LENGTHS, SLOTS):
        seen[slots] = True
    return np.flatnonzero(seen)


class LanguageModel(NamedTuple):
    languages: list[str]
    table: np.ndarray  # n-gram slots by languages

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row of scores per text, near 1 for its language and near 0 for others."""
        found = [np.empty((0, len(self.languages)))]
        for start in range(0, len(texts), 64):  # few at a time, for their many n-grams
            sets = [presence(text) for text in texts[start : start + 64]]
            sizes = np.array([len(s) for s in sets])
            sums = np.add.reduceat(self.table[np.concatenate(sets)], np.cumsum(sizes) - sizes, axis=0)
            found.append(np.clip(sums / np.sqrt(sizes)[:, None], 0, 1))
        return np.concatenate(found)


def fit(sets: list[np.ndarray], languages: list[str], landmarks: int = 256, ridge: float = 1e-4) -> LanguageModel:
    """Kernel ridge regression of language indicators on the n-gram sets of texts."""
    names = sorted(set(languages))
    goal = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    base = np.zeros((min(landmarks, len(sets)), SLOTS), np.float32)
    for row, at in enumerate(np.linspace(0, len(sets) - 1, len(base)).astype(int)):
        base[row, sets[at]] = 1 / np.sqrt(len(sets[at]))
    kernel = np.stack([base[:, s].sum(axis=1) / np.sqrt(len(s)) for s in sets]).astype(np.float64)
    among = (base @ base.T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    weights = np.linalg.solve(features.T @ features + ridge * len(sets) * np.eye(kept.sum()), features.T @ goal)
    return LanguageModel(names, (base.T @ (whiten @ weights)).astype(np.float32))


#: Languages that are learned: those with the most documents.
MOST_LANGUAGES = 200


def learn_languages(docs: DataFrame, per_language: int = 300) -> LanguageModel:
    """Learns from the columns ``doc_id``, ``text`` and ``lang`` of labelled documents.

    The sample has at most ``per_language`` documents of each of the
    ``MOST_LANGUAGES`` most frequent languages, those with the smallest hashes
    of doc_id, each with its whole text.  Rows without text, letters or
    language teach nothing.
    """
    bounded_batches(docs.sparkSession)
    labelled = docs.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("doc_id", "lang")
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    # Hashes spread evenly over 2**64 numbers.  Three times the documents needed lie below the limit, and only these are ranked.
    share = F.least(F.lit(1.0), (3 * per_language + 100) / F.col("count"))
    near = labelled.withColumn("hash", F.xxhash64("doc_id")).join(F.broadcast(frequent), "lang")
    near = near.where((share == 1) | (F.col("hash") < (share - 0.5) * 2.0**64))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = cut(chosen.select("doc_id", "lang", "place"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [presence(text or "").astype(np.int32) for text in batch.column("text").to_pylist()]
            found = pa.array(found, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), found], ["lang", "place", "found"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "place", "text")
    rows = sample.mapInArrow(sets, "lang string, place int, found array<int>").toArrow()
    rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
    if not rows.num_rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    return fit([np.asarray(r.values) for r in rows.column("found")], rows.column("lang").to_pylist())


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``, from its whole ``text``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.  The row itself is carried along as the
    struct ``doc``.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("doc").field("text").to_pylist()
            known = [i for i, t in enumerate(texts) if model.languages and has_letter(t)]
            names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                scores = model.scores([texts[i] for i in known])
                best[known] = scores.max(axis=1)
                for i, at in zip(known, scores.argmax(axis=1)):
                    names[i] = model.languages[at]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(names), pa.array(best)], ["doc", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields]).add("lang_pred", "string").add("score", "double"))
