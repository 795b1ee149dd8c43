"""What customers do in one sitting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.ids import normalized
from cambio.functions.timeparts import utc_day
from cambio.operators.runs import joined_runs

KINDS = ("events", "deposits", "withdrawals")
SESSION_GAP_MINUTES = 30


def user_sessions(
    user_events: DataFrame, deposits: DataFrame, withdrawals: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """One row per session: a user's rows of all three tables, each less than ``gap_minutes`` after the one before.

    Rows without user or instant are left out.  Repeated loads and later
    statuses of a row count once.
    """
    parts = [
        df.select(F.lit(kind).alias("kind"), F.col("id").cast("long").alias("id"), normalized("user_id").alias("user_id"), "event_timestamp")
        for kind, df in zip(KINDS, (user_events, deposits, withdrawals))
    ]
    rows = reduce(DataFrame.unionByName, parts).where("user_id IS NOT NULL AND event_timestamp IS NOT NULL").distinct()
    counts = [(F.col("kind") == kind).cast("long").alias(kind) for kind in KINDS]
    instant = F.struct(F.unix_micros("event_timestamp").alias("us"))
    sessions = rows.select(
        "user_id", utc_day("event_timestamp").alias("day"), instant.alias("first"), instant.alias("last"), *counts
    )

    def follows(before, first):
        return first["us"] - before["us"] < gap_minutes * 60_000_000

    for key in (["user_id", "day"], ["user_id"]):  # sessions run on over midnight
        sessions = joined_runs(sessions, key, follows, list(KINDS))
    start, end = (F.timestamp_micros(f"{side}.us").alias(f"session_{name}") for side, name in (("first", "start"), ("last", "end")))
    return sessions.select("user_id", start, end, *KINDS)


USER_SESSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT 'e' AS kind, id::BIGINT AS id, lower(trim(user_id)) AS user_id, event_timestamp AS t FROM user_events
  UNION ALL SELECT DISTINCT 'd', id::BIGINT, lower(trim(user_id)), event_timestamp FROM deposits
  UNION ALL SELECT DISTINCT 'w', id::BIGINT, lower(trim(user_id)), event_timestamp FROM withdrawals),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) < INTERVAL 30 MINUTE, false) AS goes_on
      FROM r WHERE user_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) FILTER (WHERE kind = 'e') AS events,
       count(*) FILTER (WHERE kind = 'd') AS deposits, count(*) FILTER (WHERE kind = 'w') AS withdrawals
FROM s GROUP BY user_id, session
"""
