"""Screening of withdrawals against what their accounts have just done, as rows of all kinds arrive.

Withdrawals, deposits and account events arrive in any order.  All rows are
kept; a micro-batch screens its new withdrawals and screens again the earlier
ones that a late deposit or event belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambio.functions.ids import normalized
from cambio.functions.timeparts import MICROS_PER_DAY, whole_units
from cambio.plans.publish import has_files
from cambio.sources.tables import DECIMAL_AMOUNT

#: Events that change how an account is protected.
SECURITY_CHANGES = ("password_reset", "api_key_created", "device_added")
WITHDRAWAL = ["id", "event_timestamp", "user_id", "currency", "amount"]
_ROWS = "kind string, id long, event_timestamp timestamp, user_id string, currency string, amount decimal(38,18), state string, day long"
_SCREENED = "id long, event_timestamp timestamp, user_id string, currency string, amount decimal(38,18), recent_deposits decimal(38,18), security_changes long"


def _arrivals(df: DataFrame, kind: str, state: str) -> DataFrame:
    """Rows of one table in the form that all three share."""

    def column(name: str, absent: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(absent)

    return df.select(
        F.lit(kind).alias("kind"),
        F.col("id").cast("long").alias("id"),
        F.col("event_timestamp").cast("timestamp").alias("event_timestamp"),
        normalized("user_id").alias("user_id"),
        normalized(column("currency", "string")).alias("currency"),
        column("amount", "decimal(38,18)").cast(DECIMAL_AMOUNT).alias("amount"),
        normalized(state).alias("state"),
    )


def _day(instant: str) -> Column:
    return whole_units(F.unix_micros(instant), MICROS_PER_DAY)


def _sum_of_last_day(points: DataFrame, entries: DataFrame, key: list[str], total: str) -> DataFrame:
    """For every row of ``points`` the sum of ``value`` of the entries with its ``key`` in the 24 hours up to its instant.

    Entries are added up in order within a day and the one after it; a sum is
    the difference between two places in that order.  So an entry is read
    twice, however many points have it in their time.
    """
    columns = points.columns
    us = F.unix_micros("event_timestamp")
    both = F.array(F.struct((us - MICROS_PER_DAY).alias("us"), F.lit(0).alias("place")), F.struct(us.alias("us"), F.lit(2).alias("place")))
    asked = points.select(*key, _day("event_timestamp").alias("day"), F.struct(*columns).alias("point"), F.inline(both))
    days = F.explode(F.array(_day("event_timestamp"), _day("event_timestamp") + 1)).alias("day")
    given = entries.select(*key, days, us.alias("us"), F.lit(1).alias("place"), "value")
    order = Window.partitionBy(*key, "day").orderBy("us", "place").rowsBetween(Window.unboundedPreceding, 0)
    placed = asked.unionByName(given, allowMissingColumns=True).withColumn("value", F.sum("value").over(order)).where("point IS NOT NULL")
    value = F.coalesce("value", F.lit(0).cast(entries.schema["value"].dataType))
    sums = placed.groupBy("point").agg(F.sum(F.when(F.col("place") == 0, -value).otherwise(value)).alias(total))
    return sums.select("point.*", total)


def screened(rows: DataFrame) -> DataFrame:
    """Each distinct withdrawal with the completed deposits and security changes of the 24 hours before it.

    ``rows`` holds the arrivals of all three kinds.
    """
    withdrawals = rows.where("kind = 'withdrawal'").select(*WITHDRAWAL).distinct()
    entries = rows.where("kind <> 'withdrawal'").distinct()
    deposits = entries.where("kind = 'deposit' AND state = 'complete'").withColumn("value", F.col("amount"))
    changes = entries.where((F.col("kind") == "event") & F.col("state").isin(*SECURITY_CHANGES)).withColumn("value", F.lit(1).cast("long"))
    found = _sum_of_last_day(withdrawals, deposits, ["user_id", "currency"], "recent_deposits")
    found = _sum_of_last_day(found, changes, ["user_id"], "security_changes")
    return found.withColumn("recent_deposits", F.col("recent_deposits").cast(DECIMAL_AMOUNT))


def start_withdrawal_screening(
    withdrawals: DataFrame, deposits: DataFrame, user_events: DataFrame, base: str, checkpoint: str, trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Screens a stream of withdrawals against streams of deposits and account events.

    Rows without id, account, instant or, for money, currency are ignored.
    Results are Parquet files in ``<base>/screened/batch=<n>``, where a repeated
    micro-batch replaces its own; :func:`screened_withdrawals` gives the
    current one of every withdrawal.
    """
    arrivals = (
        _arrivals(withdrawals, "withdrawal", "tx_status")
        .unionByName(_arrivals(deposits, "deposit", "tx_status"))
        .unionByName(_arrivals(user_events, "event", "event_name"))
        .where("id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL AND (kind = 'event' OR currency IS NOT NULL)")
    )

    def screen(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = f"{base}/arrived/batch={batch_id}"
        batch.withColumn("day", _day("event_timestamp")).hint("rebalance").write.mode("overwrite").parquet(new)
        arrived = spark.read.schema(f"{_ROWS}, batch long").parquet(f"{base}/arrived").drop("batch")
        # Days of an account on which withdrawals are new or may have something new in the 24 hours before them.
        added = spark.read.schema(_ROWS).parquet(new)
        later = F.when(F.col("kind") == "withdrawal", F.array("day")).otherwise(F.array(F.col("day"), F.col("day") + 1))
        touched = added.select("user_id", F.explode(later).alias("day")).distinct()
        again = arrived.where("kind = 'withdrawal'").join(touched, ["user_id", "day"], "left_semi")
        needed = again.select("user_id", F.explode(F.array(F.col("day"), F.col("day") - 1)).alias("day")).distinct()
        entries = arrived.where("kind <> 'withdrawal'").join(needed, ["user_id", "day"], "left_semi")
        result = screened(again.unionByName(entries).drop("day"))
        result.hint("rebalance").write.mode("overwrite").parquet(f"{base}/screened/batch={batch_id}")

    writer = arrivals.writeStream.foreachBatch(screen).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def screened_withdrawals(spark: SparkSession, base: str) -> DataFrame:
    """The current result of every withdrawal that has arrived."""
    if not has_files(spark, f"{base}/screened"):
        return spark.createDataFrame([], _SCREENED)
    results = spark.read.schema(f"{_SCREENED}, batch long").parquet(f"{base}/screened")
    latest = F.max_by(F.struct("recent_deposits", "security_changes"), "batch").alias("latest")
    return results.groupBy(*WITHDRAWAL).agg(latest).select(*WITHDRAWAL, "latest.*")


WITHDRAWAL_SCREENING_SQL = """
WITH w AS (SELECT DISTINCT id::BIGINT AS id, event_timestamp, lower(trim(user_id)) AS user_id, lower(trim(currency)) AS currency, amount
           FROM withdrawals WHERE id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL AND currency IS NOT NULL),
d AS (SELECT DISTINCT id, event_timestamp AS t, lower(trim(user_id)) AS u, lower(trim(currency)) AS c, amount AS a
      FROM deposits WHERE id IS NOT NULL AND lower(trim(tx_status)) = 'complete'),
e AS (SELECT DISTINCT id, event_timestamp AS t, lower(trim(user_id)) AS u, lower(trim(event_name)) AS n FROM user_events
      WHERE id IS NOT NULL AND lower(trim(event_name)) IN ('password_reset', 'api_key_created', 'device_added'))
SELECT w.*,
  coalesce((SELECT sum(a) FROM d WHERE u = user_id AND c = currency AND t <= event_timestamp AND t >= event_timestamp - INTERVAL 24 HOUR), 0)
    ::DECIMAL(38,18) AS recent_deposits,
  (SELECT count(*) FROM e WHERE u = user_id AND t <= event_timestamp AND t >= event_timestamp - INTERVAL 24 HOUR) AS security_changes
FROM w
"""
