"""Monitoring of the landed feed: decoding, delivery latency, re-sends and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from cambio.functions.timeparts import millis_to_instant, utc_hour
from cambio.operators.spreads import FRAMES_SQL, SPREADS_SQL_PREFIX, gives_spread
from cambio.sources.feed import decode, one_per_seq

LATE_AFTER_SECONDS = 60


def decode_messages(frames: DataFrame) -> DataFrame:
    """Top-level fields of every distinct frame, with NULLs where the text does not hold them."""
    d = decode(frames.select("seq", "received_at", "value"), level=VariantType())

    def count(array: str):
        return F.when(F.col(f"payload.{array}").isNotNull(), F.size(F.col(f"payload.{array}")).cast("int"))

    return d.select(
        "seq",
        "received_at",
        "valid_json",
        "type",
        "book",
        "sent",
        count("bids").alias("n_bids"),
        count("asks").alias("n_asks"),
    ).distinct()


def _with_sent_at(frames: DataFrame) -> DataFrame:
    """The decoded frames of a book whose ``sent`` is an instant, given as ``sent_at``."""
    return (
        decode(frames.select("seq", "received_at", "value"))
        .withColumn("sent_at", millis_to_instant("sent"))
        .where(F.col("book").isNotNull() & F.col("sent_at").isNotNull())
    )


def late_messages(frames: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Frames that landed more than ``late_after_seconds`` after they were sent."""
    d = _with_sent_at(frames).where(F.col("type").isNotNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return (
        d.where(delay_us > F.lit(late_after_seconds * 1_000_000))
        .select(
            "seq",
            "type",
            "book",
            "sent_at",
            "received_at",
            (delay_us / F.lit(1e6)).alias("delay_seconds"),
            (utc_hour("sent_at") != utc_hour("received_at")).alias("crosses_hour"),
        )
        .distinct()
    )


def message_latency_stats(frames: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Frame count, mean and maximum delivery latency, and late frames, per book and UTC hour of sending."""
    d = (
        _with_sent_at(frames)
        .select(
            "seq",
            "book",
            utc_hour("sent_at").alias("hour"),
            ((F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1000.0)).alias("latency_ms"),
        )
        .distinct()
    )
    return d.groupBy("book", "hour").agg(
        F.count(F.lit(1)).alias("frames"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.count(F.when(F.col("latency_ms") > late_after_seconds * 1000.0, 1)).alias("late_frames"),
    )


def _spread_frames_by_text(frames: DataFrame) -> DataFrame:
    """Distinct spread-giving frames keyed by a SHA-256 digest of their exact text.

    Grouping on the 32-byte digest instead of the text keeps large frames out
    of the shuffle.
    """
    d = decode(frames.select("seq", "value"))
    return d.where(gives_spread("v")).select("seq", F.sha2(F.col("value"), 256).alias("digest")).distinct()


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Orders frames re-sent under two or more offsets with byte-identical text."""
    return (
        _spread_frames_by_text(frames)
        .groupBy("digest")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .drop("digest")
    )


def dedupe_messages(frames: DataFrame) -> DataFrame:
    """The landed feed without replayed offsets and without re-sent copies of spread-giving frames.

    Of each group of byte-identical spread-giving frames only the least seq is
    kept; every other distinct frame (keep-alives, broken JSON, NULL values)
    stays as landed.
    """
    first = F.min("seq").over(Window.partitionBy("digest"))  # only digests and offsets move
    again = _spread_frames_by_text(frames).withColumn("first", first).where("seq <> first").select("seq")
    return one_per_seq(frames.select("seq", "received_at", "value").join(again, "seq", "left_anti"))


def book_activity_by_hour(frames: DataFrame) -> DataFrame:
    """Distinct frames per book, message type and UTC landing hour, NULL groups included."""
    d = decode(frames.select("seq", "received_at", "value"))
    return (
        d.select("seq", "book", "type", utc_hour("received_at").alias("hour"))
        .distinct()
        .groupBy("book", "type", "hour")
        .agg(F.count(F.lit(1)).alias("frames"))
    )


# DuckDB statements of the same questions over a ``book_messages`` view. ------------------

DECODE_MESSAGES_SQL = "WITH " + FRAMES_SQL + """
SELECT seq, received_at, valid_json, type, book, sent, n_bids, n_asks FROM m
"""

LATE_MESSAGES_SQL = "WITH " + FRAMES_SQL + """
SELECT seq, type, book, epoch_ms(sent) AS sent_at, received_at,
       (epoch_us(received_at) - sent * 1000) / 1e6 AS delay_seconds,
       floor(sent * 1000 / 3600e6) <> floor(epoch_us(received_at) / 3600e6) AS crosses_hour
FROM m
WHERE type IS NOT NULL AND book IS NOT NULL AND sent IS NOT NULL
  AND epoch_us(received_at) - sent * 1000 > 60000000
"""

MESSAGE_LATENCY_STATS_SQL = "WITH " + FRAMES_SQL + """,
l AS (SELECT book, date_trunc('hour', epoch_ms(sent)) AS hour, (epoch_us(received_at) - sent * 1000) / 1000.0 AS latency_ms
      FROM m WHERE book IS NOT NULL AND sent IS NOT NULL)
SELECT book, hour, count(*) AS frames, avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms,
       count(*) FILTER (WHERE latency_ms > 60000) AS late_frames
FROM l GROUP BY 1, 2
"""

DUPLICATE_FRAMES_SQL = SPREADS_SQL_PREFIX + """
t AS (SELECT s.seq, m.value FROM spreads_v s JOIN m USING (seq))
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies
FROM t GROUP BY value HAVING count(*) >= 2
"""

DEDUPE_MESSAGES_SQL = SPREADS_SQL_PREFIX + """
t AS (SELECT m.seq, m.value FROM spreads_v s JOIN m USING (seq)),
dropped AS (SELECT seq FROM t WHERE seq > (SELECT min(seq) FROM t t2 WHERE t2.value = t.value))
SELECT seq, received_at, value FROM m WHERE seq NOT IN (SELECT seq FROM dropped)
"""

BOOK_ACTIVITY_BY_HOUR_SQL = "WITH " + FRAMES_SQL + """
SELECT book, type, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, count(*) AS frames
FROM m GROUP BY 1, 2, 3
"""
