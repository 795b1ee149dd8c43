"""Mixing sources: documents repeated or left out so that each source gets its share of the words.

A source's target comes from its weight, but no source is used more than
``limit`` times over.  The repetition rate of a source is its target divided
by its size.  Every document is taken floor(rate) times, and once more with a
probability equal to the fraction that is left.

These draws are seeded by a hash of the doc_id.  Independent draws would leave
a source of a few dozen uneven documents far from its target, so the draws of
a source are balanced: from the largest documents to the smallest, each size
class takes what keeps the sum near the fraction of all words so far.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.storage import broadcast_if_small, cut
from cambio.llm.words import word_count

#: Draws fall into this many equal ranges; a class's extra copies are those below one edge.
RANGES = 1024


def cycled_weights(place: Column) -> Column:
    """Weights 5, 2 and 1 in turn, for sources numbered from 0."""
    return F.element_at(F.array(*map(F.lit, (5, 2, 1))), (place % 3 + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column] = cycled_weights, limit: int = 3) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    The targets share out the sum of all sizes by weight.  ``weight`` gets the
    source's place in code-point order, NULL last.  Targets end at ``limit``
    times the source's size; what is above is shared out again among the rest,
    until none is above.  That is the level at which the capped amounts add up
    to the sum: with sources ordered by how soon they are full, the greatest
    of the levels that result from filling the first ones.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("weight", weight(F.row_number().over(ordered) - 1))
        .withColumn("cap", F.col("source_size") * limit)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _edges(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The edge of each size class of a source below which a draw earns the extra copy."""

    def run(source: pd.DataFrame) -> pd.DataFrame:
        owed, out = 0.0, []
        for size_class, ranges in source.sort_values(["size_class", "range"], ascending=[False, True]).groupby(
            "size_class", sort=False
        ):
            fraction = float(source["fraction"].iloc[0])
            if not ranges["words"].any():  # nothing to balance
                out.append((source["source"].iloc[0], size_class, round(fraction * RANGES)))
                continue
            owed += fraction * float(ranges["words"].sum())
            sums = ranges["words"].cumsum()
            below = int((sums <= owed).sum())
            edge = RANGES if below == len(ranges) else int(ranges["range"].iloc[below])
            taken = float(sums.iloc[below - 1]) if below else 0.0
            if below < len(ranges):  # the range in which the fraction is reached counts in proportion
                chance = zlib.crc32(repr((seed, source["source"].iloc[0], size_class)).encode()) / 2**32
                if chance * float(ranges["words"].iloc[below]) < owed - taken:
                    edge, taken = edge + 1, float(sums.iloc[below])
            owed -= taken
            out.append((source["source"].iloc[0], size_class, edge))
        return pd.DataFrame(out, columns=["source", "size_class", "edge"])

    return run


def source_mix(
    docs: DataFrame, weight: Callable[[Column], Column] = cycled_weights, limit: int = 3, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Returns the rows of ``docs`` as the struct ``doc`` with ``size`` (words),
    ``source_size``, ``target`` (of the source), ``copies`` and ``taken`` (size
    times copies).  ``docs`` needs ``doc_id``, ``text`` and ``source``; NULL is
    a source of its own.  Documents without words are taken floor(rate) times
    or once more like others, and take no words.  Rows that repeat a doc_id
    are drawn alike.  Reruns give the same mix.
    """
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
    )
    sized = sized.withColumn("size_class", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)).withColumn(
        "range", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(RANGES)).cast("int")
    )
    ranges = cut(sized.groupBy("source", "size_class", "range").agg(F.sum("size").alias("words")))
    targets = cut(source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weight, limit))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    edges = (
        ranges.join(rates, ranges["source"].eqNullSafe(rates["source"]))
        .select(ranges["source"], "size_class", "range", "words", "fraction")
        .groupBy("source")
        .applyInPandas(_edges(seed), "source string, size_class int, edge int")
    )
    plan = cut(
        edges.join(rates, edges["source"].eqNullSafe(rates["source"])).select(
            edges["source"].alias("of"), F.col("size_class").alias("class"), "edge", "whole", "source_size", "target"
        )
    )
    known = F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("class"))
    copies = F.col("whole") + F.when(F.col("range") < F.col("edge"), 1).otherwise(0)
    return (
        sized.join(broadcast_if_small(plan), known)
        .withColumn("copies", copies.cast("long"))
        .select("doc", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`source_mix` takes it."""
    mix = source_mix(docs, **options)
    return mix.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
