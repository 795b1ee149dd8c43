"""Exact per-group selection by rank without sorting any whole group in one task.

Quantile summaries, which merge across tasks in bounded memory, place a
narrow value window around the wanted rank of every group.  Rows below the
window are counted or taken without ranking, and only the rows inside it are
ranked.  A group whose wanted rank falls outside its window is settled by an
exact rank of that group alone, so the answer never depends on the summary's
error bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
# Three times the summary's relative rank error on each side of the target.
HALF_WIDTH = 3.0 / ACCURACY


def _on(keys: list[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def _renamed(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") if c in keys else F.col(c) for c in df.columns])


def smallest_per_group(
    rows: DataFrame,
    keys: list[str],
    value: str,
    tie: str,
    fraction: float,
    k: Column,
    accuracy: int = ACCURACY,
    half_width: float = HALF_WIDTH,
) -> DataFrame:
    """The ``k`` rows with the smallest (``value``, ``tie``) of each group, with ``k`` near ``fraction`` of it.

    ``k`` is an expression over the group size ``_n``; the window is placed
    around the ``fraction`` quantile of ``value``.  ``rows`` should be
    materialised, since it is read in several passes.
    """
    sized = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, fraction - half_width), min(1.0, fraction + half_width)], accuracy).alias("_q"),
    )
    plan = sized.select(*keys, "_n", k.alias("_k"), F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    p = _renamed(plan, keys, "_p_")
    placed = rows.join(p, _on(keys, "_p_")).drop(*[f"_p_{c}" for c in keys])
    counts = placed.groupBy(*keys).agg(
        F.count(F.when(F.col(value) < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")), 1)).alias("_inside"),
        F.first("_k").alias("_k"),
    )
    ok = counts.where((F.col("_below") <= F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_inside")))
    c = _renamed(ok.select(*keys, "_below"), keys, "_c_")
    covered = placed.join(c, _on(keys, "_c_"), "inner").drop(*[f"_c_{x}" for x in keys])
    sure = covered.where(F.col(value) < F.col("_lo"))
    window = covered.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(value, tie))
    picked = window.withColumn("_r", rank).where(F.col("_r") <= F.col("_k") - F.col("_below")).drop("_r")
    missed = _renamed(counts.join(_renamed(ok.select(*keys), keys, "_o_"), _on(keys, "_o_"), "left_anti").select(*keys), keys, "_m_")
    rest = placed.join(missed, _on(keys, "_m_"), "left_semi")
    exact = rest.withColumn("_r", rank).where(F.col("_r") <= F.col("_k")).drop("_r")
    out_cols = rows.columns
    return sure.select(*out_cols).unionByName(picked.select(*out_cols)).unionByName(exact.select(*out_cols))


def _middle_rank(ranked: DataFrame, keys: list[str], value: str, rank: str) -> DataFrame:
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    return (
        ranked.where((F.col(rank) == lo) | (F.col(rank) == hi))
        .groupBy(*keys)
        .agg(
            F.avg(value).alias("median"),
            F.first("_n").alias("ticks"),
            F.count(F.lit(1)).alias("_found"),
            F.first(F.when(lo == hi, 1).otherwise(2)).alias("_needed"),
        )
    )


def exact_median(
    rows: DataFrame,
    keys: list[str],
    value: str,
    accuracy: int = ACCURACY,
    half_width: float = HALF_WIDTH,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two for an even count), with the count.

    Rows below each group's window are only counted; the rows inside it are
    ranked.  ``rows`` should be materialised, since it is read in several passes.
    """
    rows = rows.select(*keys, value).where(F.col(value).isNotNull())
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [0.5 - half_width, 0.5 + half_width], accuracy).alias("_q"),
    ).select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    b = _renamed(bounds, keys, "_b_")
    placed = rows.join(b, _on(keys, "_b_")).drop(*[f"_b_{k}" for k in keys])
    below = placed.groupBy(*keys).agg(F.count(F.when(F.col(value) < F.col("_lo"), 1)).alias("_below"))
    inside = placed.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(value))
    ranked = (
        inside.withColumn("_r", rank)
        .join(_renamed(below, keys, "_b_"), _on(keys, "_b_"))
        .withColumn("_rank", F.col("_r") + F.col("_below"))
    )
    middle = _middle_rank(ranked, keys, value, "_rank")
    found = middle.where(F.col("_found") == F.col("_needed")).select(
        *keys, "median", F.col("ticks").cast("long").alias("ticks")
    )
    # A group whose middle ranks fell outside its window is settled by
    # ranking that group alone.
    missed = bounds.join(_renamed(found.select(*keys), keys, "_f_"), _on(keys, "_f_"), "left_anti").select(*keys)
    rest = rows.join(_renamed(missed, keys, "_m_"), _on(keys, "_m_"), "left_semi")
    w = Window.partitionBy(*keys)
    sorted_rest = rest.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_r", F.row_number().over(w.orderBy(value)))
    exact = _middle_rank(sorted_rest, keys, value, "_r").select(*keys, "median", F.col("ticks").cast("long").alias("ticks"))
    return found.unionByName(exact)
