"""Exact token counts of documents of any length.

A huge document is encoded in overlapping chunks, with the offset of every
token.  Neighbouring chunks are joined at a position inside their overlap at
which both have a token end before white space and another begin after it:
the tokenizer never joins what white space parts, so the tokens on either side
are those of the whole text.  If an overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.storage import bounded_batches
from cambio.llm.tokens import WORD_VOCABULARY, tokenizer, word_encoder


def _stable_starts(encoding, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text where a token begins after dropped white space, and how many tokens precede each."""
    offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2) + start
    after_gap = np.flatnonzero(offsets[1:, 0] > offsets[:-1, 1]) + 1
    return offsets[after_gap, 0], after_gap


def spliced_count(text: str, encode, chunk: int = 1 << 15, overlap: int = 256) -> int:
    """The number of tokens of ``text``, never encoding much more than ``chunk`` characters at a time.

    ``encode`` gives an encoding with ``offsets``; the tokenizer must drop white space.
    """
    total, start, end = 0, 0, chunk
    left = encode(text[:end])
    skipped = 0  # tokens of the current chunk that an earlier one has counted
    while end < len(text):
        width = overlap
        while True:
            right_start = max(start, end - width)
            right_end = min(len(text), right_start + max(chunk, 2 * width))
            right = encode(text[right_start:right_end])
            left_places, left_before = _stable_starts(left, start)
            right_places, right_before = _stable_starts(right, right_start)
            _, at_left, at_right = np.intersect1d(left_places, right_places, return_indices=True)
            usable = np.flatnonzero(left_before[at_left] >= skipped)
            if len(usable):
                at = usable[len(usable) // 2]
                total += int(left_before[at_left[at]]) - skipped
                left, start, end, skipped = right, right_start, right_end, int(right_before[at_right[at]])
                break
            if right_start == start:  # the overlap is the whole chunk: take a longer one instead
                end = min(len(text), end + chunk + width)
                left = encode(text[start:end])
                if end == len(text):
                    break
            width *= 4
    return total + len(left.ids) - skipped


def token_counts(
    docs: DataFrame, vocabulary: str = WORD_VOCABULARY, limit: int = 2048, huge: int = 1 << 15
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    ``docs`` needs ``doc_id`` and ``text``; others are ignored.  Missing text
    counts as empty and has no tokens.  No begin or end tokens are added, and
    nothing is cut off.  Texts of more than ``huge`` characters are encoded in
    overlapping chunks.
    """
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        encode = partial(tokenizer(vocabulary).encode, add_special_tokens=False)
        for batch in batches:
            counts = [
                len(encoder.ids(text)) // 4 if len(text or "") <= huge else spliced_count(text, encode, huge)
                for text in batch.column("text").to_pylist()
            ]
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    counts = sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
