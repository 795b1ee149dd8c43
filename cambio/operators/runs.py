"""Runs of rows that follow each other, found part by part so that no key's whole history is one task's work.

Each row starts as a run of its own.  Runs are joined within short periods
first; what is left, a few runs per key and period, is then joined over all of
time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def joined_runs(
    runs: DataFrame,
    key: list[str],
    follows: Callable[[Column, Column], Column],
    totals: list[str],
    added: dict[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Runs of the same ``key`` joined where one follows the one before.

    A run has the structs ``first`` and ``last``, which sort by time, and
    numbers in ``totals``, which add up.  ``follows`` takes the ``last`` of the
    run before and the ``first`` of this one.  ``added`` names totals that also
    grow by what a joint between two runs adds.
    """
    order = Window.partitionBy(*key).orderBy("first")
    before, first = F.col("_before"), F.col("first")
    linked = F.coalesce(follows(before, first), F.lit(False))
    marked = runs.withColumn("_before", F.lag("last").over(order)).withColumn("_linked", linked)
    for total, extra in (added or {}).items():
        marked = marked.withColumn(total, F.col(total) + F.when(F.col("_linked"), extra(before, first)).otherwise(0))
    marked = marked.withColumn("_run", F.count_if(~F.col("_linked")).over(order))
    sums = [F.sum(total).alias(total) for total in totals]
    return marked.groupBy(*key, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums).drop("_run")
