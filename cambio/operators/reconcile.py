"""Reconciliation of a parsed daily batch with a published table, keyed by transaction id.

Both functions group by ``id``.  Ids are transaction ids, so a group holds the
few versions of one transaction; no account-level key is ever grouped here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _widened(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("long").alias(c) if c == "id" else F.col(c) for c in columns])


def merge_by_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upserts ``source`` rows into ``target`` by ``id``.

    ``source`` carries ``file_name`` and ``line_no`` besides the table's
    columns.  Source rows without id or timestamp are not merged.  Each id
    present in the source takes its row with the greatest (file_name,
    line_no); other ids keep one target row, preferring a status other than
    'pending'.  Target rows without id stay as they are.  Applying the same
    batch twice gives the same table.
    """
    columns = target.columns
    values = [c for c in columns if c != "id"]
    src = source.where(F.col("id").isNotNull() & F.col("event_timestamp").isNotNull())
    src_best = src.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max_by(F.struct(*values), F.struct("file_name", "line_no")).alias("_row")
    )
    not_pending = F.coalesce(F.col("tx_status") != "pending", F.lit(True))
    tgt_best = (
        target.where(F.col("id").isNotNull())
        .groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.max_by(F.struct(*values), F.struct(not_pending, *values)).alias("_row"))
        .join(src_best.select("id"), "id", "left_anti")
    )
    keyed = src_best.unionByName(tgt_best).select("id", *[F.col(f"_row.{c}").alias(c) for c in values])
    unkeyed = _widened(target.where(F.col("id").isNull()), columns)
    return keyed.select(*columns).unionByName(unkeyed)


def diff_against_published(batch: DataFrame, published: DataFrame) -> DataFrame:
    """Classifies batch rows as new, the same as a published version, or a changed correction.

    ``batch`` carries ``file_name`` and ``line_no``.  For a changed row,
    ``changed_columns`` lists, in schema order, the columns in which it differs
    from every published row of its id.
    """
    values = [c for c in published.columns if c != "id"]
    rows = batch.where(F.col("id").isNotNull()).dropDuplicates(["file_name", "line_no"])
    # Only published versions of the batch's ids matter.  The semi join keeps
    # the rest of the published table out of the shuffle; Spark broadcasts the
    # id list when its measured size is small.
    batch_ids = rows.select(F.col("id").cast("long").alias("id")).distinct()
    relevant = published.withColumn("id", F.col("id").cast("long")).join(batch_ids, "id", "left_semi")
    pub = relevant.select(
        F.col("id").cast("long").alias("_pid"), *[F.col(c).alias(f"_p_{c}") for c in values]
    )
    joined = rows.join(pub, F.col("id").cast("long") == F.col("_pid"), "left")
    same_col = {c: F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in values}
    all_same = F.lit(True)
    for c in values:
        all_same = all_same & same_col[c]
    per_line = joined.groupBy("file_name", "line_no", "id").agg(
        F.count("_pid").alias("_matches"),
        F.max(F.when(F.col("_pid").isNotNull(), all_same)).alias("_same"),
        *[F.min(F.when(F.col("_pid").isNotNull(), ~same_col[c])).alias(f"_d_{c}") for c in values],
    )
    state = (
        F.when(F.col("_matches") == 0, "new").when(F.col("_same"), "same").otherwise("changed")
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in values]), lambda x: x.isNotNull()
    )
    return per_line.select(
        "file_name",
        "line_no",
        "id",
        state.alias("state"),
        F.when(state == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
