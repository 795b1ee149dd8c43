"""Alerts and screening end the same however their input is split, ordered or interrupted."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from cambio.sources.tables import read_table
from cambio.streaming import alerts, screening
from tests.frames import FRAME_SCHEMA, orders
from tests.oracle import bag, duckdb_rows

FRAMES_AT = dt.datetime(2023, 10, 15, 9, 59, 0, tzinfo=dt.timezone.utc)


def _landings(df, folder: str, parts: int):
    """The table in as many files, its rows spread over them at random; one after another is given."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64("*"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/{i}")
        yield df.sparkSession.readStream.schema(df.schema).parquet(f"{folder}/*")


def test_silence_alerts_of_split_and_restarted_input(spark, scratch, medium):
    base = os.path.join(scratch, f"silence-{uuid.uuid4().hex[:8]}")
    for frames in _landings(read_table(spark, medium, "book_messages"), f"{base}/in", 3):
        alerts.start_silence_alerts(frames, base, f"{base}/ck", trigger=None).awaitTermination()
    assert bag(alerts.standing_alerts(spark, base).collect()) == bag(duckdb_rows(medium, alerts.FEED_SILENCE_ALERTS_SQL))


def test_an_alert_comes_with_other_rows_and_goes_with_a_late_frame(spark, scratch):
    """Landing times are seconds after 09:59; the frames are made up."""
    base = os.path.join(scratch, f"silence-{uuid.uuid4().hex[:8]}")

    def land(name: str, *frames: tuple[int, str | None]) -> set:
        rows = [(i, FRAMES_AT + dt.timedelta(seconds=at), value) for i, (at, value) in enumerate(frames)]
        spark.createDataFrame(rows, FRAME_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{name}")
        stream = spark.readStream.schema(FRAME_SCHEMA).parquet(f"{base}/in/*")
        alerts.start_silence_alerts(stream, base, f"{base}/ck", trigger=None).awaitTermination()
        found = alerts.standing_alerts(spark, base).select("book", F.unix_seconds("last_received").alias("at"))
        return {(r.book, r["at"] - int(FRAMES_AT.timestamp())) for r in found.collect()}

    a, b = orders(book="a"), orders(book="b")
    assert land("1", (0, a), (50, b), (29, b)) == {("a", 0)}
    assert land("2", (79, '{"type":"ka"}')) == {("a", 0)}
    assert land("3", (80, None)) == {("a", 0), ("b", 50)}
    assert land("4", (80, b), (30, a)) == {("a", 30)}  # the first is just in time, across the hour
    assert land("5", (4000, a)) == {("a", 30), ("b", 80)}
    notices = spark.read.parquet(f"{base}/notices").where("book = 'b'").orderBy("batch", "landed").collect()
    assert [(r.batch, r.raised) for r in notices] == [(2, True), (3, False), (4, True)]


def test_screening_of_split_and_restarted_input(spark, scratch, medium):
    base = os.path.join(scratch, f"screening-{uuid.uuid4().hex[:8]}")
    names = ("withdrawals", "deposits", "user_events")
    for tables in zip(*[_landings(read_table(spark, medium, name), f"{base}/in/{name}", 3) for name in names]):
        screening.start_withdrawal_screening(*tables, base, f"{base}/ck", trigger=None).awaitTermination()
    assert bag(screening.screened_withdrawals(spark, base).collect()) == bag(duckdb_rows(medium, screening.WITHDRAWAL_SCREENING_SQL))
