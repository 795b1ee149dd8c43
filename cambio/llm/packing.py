"""Packing of tokenized documents into training sequences of fixed capacity."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.patterns import pack
from cambio.llm.storage import bounded_batches, stored
from cambio.llm.tokens import WORD_VOCABULARY, word_encoder

#: Pieces that are packed together in one task.
BLOCK = 25_000

#: Texts that are encoded at once; more share more words, but take more memory.
TEXTS = 500


def _pieces(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            pa.default_memory_pool().release_unused()  # what earlier batches and stages left in this worker
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.batch_ids(batch.column("text"))):
                ids = ids.as_py() + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _packed(capacity: int):
    def run(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        sequence, offset = pack(block["length"].to_numpy(), capacity)
        sequence = pa.array((key[0].as_py() << 32) + sequence)
        return block.drop_columns(["row", "block"]).append_column("sequence_id", sequence).append_column("offset", pa.array(offset))

    return run


def packed_sequences(
    docs: DataFrame, vocabulary: str = WORD_VOCABULARY, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Where each document's tokens lie in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; others are ignored.  A document is
    its token ids and ``end_id``; a missing or empty text is ``end_id`` alone.
    Only documents longer than a sequence are cut, into full pieces and a
    rest.  Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed each on their own.

    The pieces are dealt evenly into blocks of about ``BLOCK``, each packed in
    one task; a block leaves at most a few sequences part empty.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = docs.mapInArrow(_pieces(vocabulary, capacity, end_id), schema)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    blocks = max(1, round(pieces.count() / BLOCK))
    return (
        pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
        .groupBy("block")
        .applyInArrow(_packed(capacity), f"{schema}, sequence_id long, offset long")
    )
