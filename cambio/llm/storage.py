"""Intermediate tables in the shared folder, and joins that broadcast only what is small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.session import checkpoint_root, scratch_folder

#: Rows that a broadcast table may have; with at most a hundred bytes a row it stays below 20 MB.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder, and read from there.

    Every executor can reach the files, so a lost executor costs no earlier work.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def cut(df: DataFrame) -> DataFrame:
    """A small table with its lineage cut by a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has at most ``BROADCAST_ROWS``.

    A larger one is left to Spark, which then shuffles both sides of the join.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs``, in all their columns, whose doc_id is not in ``dropped``."""
    dropped = broadcast_if_small(cut(dropped.select(F.col("doc_id").alias("dropped_id")).distinct()))
    return docs.join(dropped, docs["doc_id"] == F.col("dropped_id"), "left_anti")


def bounded_batches(spark: SparkSession) -> None:
    """Lets Spark hand Python batches of at most 8 MB of rows (or one longer row)."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
