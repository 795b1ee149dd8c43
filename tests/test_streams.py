"""Streaming jobs equal their batch counterparts and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import uuid

from pyspark.sql import functions as F

from cambio.operators import spreads as sp, timeseries as ts
from cambio.plans import feed
from cambio.sources.tables import read_table
from tests.frames import FRAME_SCHEMA, level, orders, rows


def _fresh(scratch: str, name: str) -> str:
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _land(df, folder: str, parts: int) -> None:
    """Writes a table as ``parts`` separate Parquet landings, one micro-batch each."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64("*"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/landing-{i}")


def _stream(spark, folder: str, schema, files_per_trigger: int = 1):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def _frame(seq: int, received: str, sent: int, book: str = "btc_mxn") -> tuple:
    """A frame made up for the tests."""
    at = dt.datetime.fromisoformat(received).replace(tzinfo=dt.timezone.utc)
    return seq, at, orders(book=book, sent=sent, bids=[level(90.0)], asks=[level(100.0)])


def test_text_that_is_not_one_json_object_gives_no_row(spark):
    good = orders(bids=[level(90.0)], asks=[level(100.0)])
    values = [good, good.replace('"', "'"), good + " x", good + good, good + "," + good, f"[{good}]", f" {good}\n"]
    frames = spark.createDataFrame(rows(values), FRAME_SCHEMA)
    assert sorted(r.seq for r in sp.spread_rows(frames).collect()) == [0, 6]
