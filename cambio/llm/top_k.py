"""Exact search for the largest inner products.

Vectors are rounded to whole numbers, sorted by length and stored in blocks.
A block of queries meets the blocks of candidates from the longest down.  A
rotation, by the singular vectors of a sample, moves most of the length into
the first coordinates; their partial product plus the product of the
remaining lengths bounds a score from above (Cauchy-Schwarz), and only pairs
whose bound reaches the query's k-th best score so far are computed in full,
in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.storage import bounded_batches, broadcast_if_small, stored

#: Vectors in a stored block, candidates tried at once, and rotated coordinates that are tried first.
BLOCK, STEP, HEAD = 8192, 1024, 16
#: Rounded components must be below this to be whole numbers exactly.
LARGEST = 1 << 53
#: The result's column holds scores up to this; larger ones are given as this.
HIGHEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``whole`` (every component times ``scale``, rounded down) and ``length``.

    Vectors that are missing, empty or hold a missing, infinite or NaN
    component or have no vec_id are left out, and so are those with components beyond ``LARGEST``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    length = F.sqrt(F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole")).withColumn("length", length)


def _blocks(width: int):
    """Packs the vectors of a partition, in order, into rows of up to ``BLOCK``; short ones are filled with zeros."""

    def packed(ids: list, rows: list) -> pa.RecordBatch:
        table = np.zeros((len(rows), width), np.int64)
        for at, row in enumerate(rows):
            table[at, : len(row)] = row
        top = float(np.sqrt((table[0].astype(float) ** 2).sum()))
        columns = [[np.array(ids, np.int64).tobytes()], [table.tobytes()], [top]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["ids", "vectors", "top"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            for vec_id, whole in zip(batch.column("vec_id").to_pylist(), batch.column("whole")):
                ids.append(vec_id)
                rows.append(np.asarray(whole.values))
                if len(ids) == BLOCK:
                    yield packed(ids, rows)
                    ids, rows = [], []
        if ids:
            yield packed(ids, rows)

    return run


class _Side:
    """One stored block: whole numbers, and the rotated head with the length of the rest."""

    def __init__(self, ids: bytes, vectors: bytes, rotation: np.ndarray) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.whole = np.frombuffer(vectors, np.int64).reshape(len(self.ids), -1).astype(np.float64)
        turned = self.whole @ rotation
        self.head = turned[:, :HEAD]
        self.rest = np.sqrt((turned[:, HEAD:] ** 2).sum(axis=1))
        self.length = np.sqrt((self.whole**2).sum(axis=1))


def best_matches(
    queries: _Side, candidates: _Side, floor: np.ndarray, last: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the scores and ids of its best ``k`` candidates, best first.

    Only those count that reach the score ``floor``, and at that score have no
    greater id than ``last``.
    """
    floor = floor.copy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(floor)
    for start in range(0, len(candidates.ids), STEP):
        part = slice(start, start + STEP)
        live = np.flatnonzero(queries.length * candidates.length[start] * (1 + 1e-9) + 1e-6 >= floor)
        if not len(live):
            break  # candidates only get shorter
        bound = queries.head[live] @ candidates.head[part].T + np.outer(queries.rest[live], candidates.rest[part])
        slack = 1e-6 + 1e-9 * queries.length[live, None] * candidates.length[start]
        reach = bound + slack >= floor[live, None]
        largest = queries.length[live].max() * candidates.length[start]
        # In floating point, 64-bit or unlimited whole numbers, whichever is exact for these lengths.
        whole = candidates.whole[part]
        if largest >= 2**52:
            whole = whole.astype(np.int64)
        if largest >= 2**62:
            whole = whole.astype(object)
        for at, query in enumerate(live):
            tried = np.flatnonzero(reach[at])
            asked = queries.whole[query]
            if whole.dtype == object:
                scores = np.array([max(-HIGHEST, min(HIGHEST, s)) for s in whole[tried] @ asked.astype(np.int64).astype(object)], np.int64)
            else:
                scores = (whole[tried] @ asked.astype(whole.dtype)).astype(np.int64)
            good = (scores > floor[query]) | ((scores >= floor[query]) & (candidates.ids[part][tried] <= last[query]))
            good &= candidates.ids[part][tried] != queries.ids[query]
            if good.any():
                scores = np.concatenate([found[query][0], scores[good]])
                ids = np.concatenate([found[query][1], candidates.ids[part][tried][good]])
                order = np.lexsort((ids, -scores))[:k]
                found[query] = scores[order], ids[order]
                if len(order) == k and scores[order[-1]] > floor[query]:
                    floor[query], last[query] = scores[order[-1]], HIGHEST
    return found


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the largest inner products with each query.

    Both tables need ``vec_id`` and ``embedding``; others are ignored.  Scores
    are those of the components times ``scale``, rounded down.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go
    by the smaller vec_id, and a query does not find its own vec_id.  Vectors
    that :func:`whole_vectors` leaves out take no part; shorter vectors count
    as filled up with zeros.  Rows that repeat a vec_id are candidates each.
    """
    spark = vectors.sparkSession
    bounded_batches(spark)
    table = stored(whole_vectors(vectors, scale), "whole-vectors")
    asked = stored(whole_vectors(queries, scale), "query-vectors")
    width = max(t.agg(F.max(F.size("whole"))).first()[0] or 1 for t in (table, asked))

    # Any rotation gives right results; that of a sample is as good as that of all vectors.
    sample = table.orderBy(F.xxhash64("vec_id")).limit(5000).select("whole").toArrow().column("whole")
    spread = np.zeros((width, width))
    for row in sample:
        values = np.zeros(width)
        values[: len(row)] = np.asarray(row.values)
        spread += np.outer(values, values)
    rotation = np.linalg.svd(spread)[0]

    def blocks(rows: DataFrame) -> DataFrame:
        order = [F.col("length").desc(), F.col("vec_id")]
        parts = max(1, round(rows.count() / BLOCK))
        ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        packed = ranged.mapInArrow(_blocks(width), "ids binary, vectors binary, top double")
        return packed.withColumn("block", F.monotonically_increasing_id())

    stored_blocks = stored(blocks(table), "vector-blocks")
    first = stored_blocks.orderBy(F.col("top").desc(), "block").limit(1).collect()
    if not first:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best score of each query within the block of the longest vectors, and the vec_id that has it."""
        longest = _Side(first[0]["ids"], first[0]["vectors"], rotation)
        for batch in batches:
            out, lasts, least = [], [], []
            for ids, values in zip(batch.column("ids").to_pylist(), batch.column("vectors").to_pylist()):
                side = _Side(ids, values, rotation)
                best = best_matches(side, longest, np.full(len(side.ids), -np.inf), np.full(len(side.ids), HIGHEST), k)
                reached = np.array([s[-1] if len(s) == k else -np.inf for s, _ in best], float)
                out.append(reached.tobytes())
                # Floors above 2**53 are rounded, so that scores equal to them may still be better.
                last = [i[-1] if len(i) == k and abs(int(s[-1])) < LARGEST else HIGHEST for s, i in best]
                lasts.append(np.array(last, np.int64).tobytes())
                least.append(float(reached.min()))
            columns = [*batch.columns, pa.array(out, pa.binary()), pa.array(lasts, pa.binary()), pa.array(least, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "floors", "lasts", "least"])

    schema = "ids binary, vectors binary, top double, block long, floors binary, lasts binary, least double"
    asked_blocks = stored(blocks(asked).mapInArrow(floors, schema), "query-blocks")

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                side = _Side(row["ids"], row["vectors"], rotation)
                others = _Side(row["other_ids"], row["other_vectors"], rotation)
                best = best_matches(side, others, np.frombuffer(row["floors"]), np.frombuffer(row["lasts"], np.int64).copy(), k)
                columns = [
                    np.repeat(side.ids, [len(s) for s, _ in best]),
                    np.concatenate([i for _, i in best]),
                    np.concatenate([s for s, _ in best]),
                ]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    # A block of queries meets the blocks whose longest vector can reach the lowest of its floors.
    tops = broadcast_if_small(stored_blocks.select("block", F.col("top").alias("other_top")))
    others = stored_blocks.select("block", F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))
    within_reach = F.col("top") * F.col("other_top") * (1 + 1e-9) + 1e-6 >= F.col("least")
    meetings = asked_blocks.drop("block").join(tops, within_reach).drop("top", "other_top", "least").join(others, "block")
    scores = meetings.mapInArrow(matches, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        scores.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
