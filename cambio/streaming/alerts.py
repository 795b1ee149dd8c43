"""Alerts for books that have gone quiet, raised while the silence lasts.

Frames may land in any order, so the moments at which a book's frames landed
are kept, in folders by hour.  A micro-batch looks again only at the hours it
adds to and at those in which silences have just grown long enough.  What
changes is written as notices: an alert is raised, or withdrawn because a frame
turned up after all.  An hour of a book is one task's work, however busy the
book is or however long its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambio.functions.timeparts import MICROS_PER_HOUR, whole_units
from cambio.plans.publish import has_files
from cambio.sources.feed import decode

SILENCE_SECONDS = 30
_LANDED = "book string, landed long, hour long, batch long"
_NOTICES = "book string, landed long, raised boolean, batch long"


def _hour(micros: Column) -> Column:
    return whole_units(micros, MICROS_PER_HOUR)


def silences(landed: DataFrame, clock: int, silence: int) -> DataFrame:
    """The moments ``landed`` of each ``book`` that no other follows within ``silence``, once ``clock`` has passed that time.

    All are in microseconds.
    """
    # A moment also counts at the end of the hour before, where it can end a silence.
    spread = landed.distinct().withColumn("hour", F.explode(F.array_distinct(F.array(_hour(F.col("landed")), _hour(F.col("landed") - silence)))))
    following = F.lead("landed").over(Window.partitionBy("book", "hour").orderBy("landed"))
    found = spread.withColumn("following", following).where(_hour(F.col("landed")) == F.col("hour"))
    quiet = F.col("following").isNull() | (F.col("following") - F.col("landed") > silence)
    return found.where(quiet & (F.col("landed") + silence <= clock)).select("book", "landed")


def _standing(notices: DataFrame) -> DataFrame:
    """The alerts whose last notice raised them."""
    last = notices.groupBy("book", "landed").agg(F.max_by("raised", "batch").alias("raised"))
    return last.where("raised").select("book", "landed")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if has_files(spark, path) else spark.createDataFrame([], schema)


def start_silence_alerts(
    frames: DataFrame, base: str, checkpoint: str, trigger: str | None = "10 seconds", silence_seconds: int = SILENCE_SECONDS
) -> StreamingQuery:
    """Watches landed frames ``(received_at, value)`` for books without a new frame for ``silence_seconds``.

    The landing times of all rows are the clock, so an alert comes as soon as
    anything lands late enough.  Notices are Parquet files in
    ``<base>/notices/batch=<n>``; a repeated micro-batch replaces its own.
    :func:`standing_alerts` gives the alerts that stand.  A silence to watch
    for lasts an hour at most.
    """
    silence = silence_seconds * 1_000_000
    if not 0 < silence <= MICROS_PER_HOUR:
        raise ValueError("silence_seconds must be above 0 and at most 3600")

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = decode(batch.select("received_at", "value")).withColumn("landed", F.unix_micros("received_at"))
        rows = rows.select(F.when(F.col("type") == "orders", F.col("book")).alias("book"), "landed").distinct().persist()
        try:
            newest = rows.agg(F.max("landed")).first()[0]
            if newest is None:
                return
            # Rows without a book only move the clock; one is enough.
            clock_row = spark.createDataFrame([(None, newest)], "book string, landed long")
            added = rows.where("book IS NOT NULL").unionByName(clock_row).withColumn("hour", _hour(F.col("landed")))
            added.hint("rebalance").write.mode("overwrite").parquet(f"{base}/landed/batch={batch_id}")
        finally:
            rows.unpersist()
        landed = _table(spark, f"{base}/landed", _LANDED)
        before = landed.where(F.col("batch") < batch_id).agg(F.max("landed")).first()[0]
        clock = max(newest, before or newest)
        hours = {r.hour for r in landed.where(F.col("batch") == batch_id).select("hour").distinct().collect()}
        # A first moment of an hour can end a silence of the hour before, and silences up to the old clock may now be due.
        hours |= {h - 1 for h in hours} | {(t - d) // MICROS_PER_HOUR for t in [before or newest] for d in (0, silence)}
        near = landed.where(F.col("hour").isin([*hours | {h + 1 for h in hours}]) & F.col("book").isNotNull())
        now = silences(near.select("book", "landed"), clock, silence).where(_hour(F.col("landed")).isin([*hours]))
        earlier = _table(spark, f"{base}/notices", _NOTICES).where(F.col("batch") < batch_id)
        stood = _standing(earlier.where(_hour(F.col("landed")).isin([*hours])))
        changes = now.exceptAll(stood).withColumn("raised", F.lit(True)).unionByName(
            stood.exceptAll(now).withColumn("raised", F.lit(False))
        )
        changes.hint("rebalance").write.mode("overwrite").parquet(f"{base}/notices/batch={batch_id}")

    writer = frames.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def standing_alerts(spark: SparkSession, base: str, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """The alerts that stand: ``book``, ``last_received`` and ``alert_at``, when the silence had lasted long enough."""
    notices = _table(spark, f"{base}/notices", _NOTICES)
    return _standing(notices).select(
        "book",
        F.timestamp_micros("landed").alias("last_received"),
        F.timestamp_micros(F.col("landed") + silence_seconds * 1_000_000).alias("alert_at"),
    )


FEED_SILENCE_ALERTS_SQL = """
WITH f AS (
  SELECT DISTINCT json_extract_string(value, '$.book') AS book, received_at FROM book_messages
  WHERE coalesce(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value ELSE '{}' END) = 'OBJECT'
    AND json_type(CASE WHEN json_valid(value) THEN value ELSE '{}' END, '$.type') = 'VARCHAR'
    AND json_type(CASE WHEN json_valid(value) THEN value ELSE '{}' END, '$.book') = 'VARCHAR'
    AND json_extract_string(value, '$.type') = 'orders'),
n AS (SELECT *, lead(received_at) OVER (PARTITION BY book ORDER BY received_at) AS following FROM f)
SELECT book, received_at AS last_received, received_at + INTERVAL 30 SECOND AS alert_at FROM n
WHERE (following IS NULL OR following > received_at + INTERVAL 30 SECOND)
  AND received_at + INTERVAL 30 SECOND <= (SELECT max(received_at) FROM book_messages)
"""
