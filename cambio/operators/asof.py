"""As-of joins: rows with the latest earlier event of another series.

No window runs over a whole series.  Rows and events meet within short periods
of time; rows before a period's first event take the last event of an earlier
period from a table with one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.timeparts import seconds_between, whole_units
from cambio.operators.spreads import FRAMES_SQL, TOP_SQL
from cambio.operators.timeseries import materialized

MICROS_PER_MINUTE = 60_000_000
#: The market that others are compared with.
LEADING_BOOK = "btc_mxn"


def with_latest_before(
    rows: DataFrame, events: DataFrame, ts: str, order: list[str], out: str, period_micros: int = MICROS_PER_MINUTE
) -> DataFrame:
    """Every row of ``rows`` with the latest of ``events`` before its ``ts``, as the struct ``out``.

    Events at the same instant as a row are not before it.  Of events at one
    instant the one greatest in ``order`` counts.  ``out`` is NULL for rows
    without an earlier event and for rows without a time; events without a
    time are ignored.  Both inputs are read twice, so they should be stored.
    """
    event = F.struct(ts, *order, *[c for c in events.columns if c not in (ts, *order)])
    told = rows.select(F.struct("*").alias("_row"), F.col(ts).alias("_ts"))
    said = events.where(F.col(ts).isNotNull()).select(event.alias("_event"), F.col(ts).alias("_ts"))
    series = told.unionByName(said, allowMissingColumns=True)
    series = series.withColumn("_period", whole_units(F.unix_micros("_ts"), period_micros))

    # At one instant rows come first (their event is NULL), then events in their order.
    within = Window.partitionBy("_period").orderBy("_ts", F.col("_event").asc_nulls_first())
    earlier = Window.orderBy("_link").rowsBetween(Window.unboundedPreceding, -1)
    links = (
        series.groupBy(F.col("_period").alias("_link"))
        .agg(F.max("_event").alias("_latest"))
        .select("_link", F.last("_latest", ignorenulls=True).over(earlier).alias("_before"))
    )
    return (
        series.withColumn("_seen", F.last("_event", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_row").isNotNull())
        .join(links, F.col("_period") == F.col("_link"), "left")
        .select("_row.*", F.coalesce("_seen", "_before").alias(out))
    )


def quote_asof_other_book(quotes: DataFrame, other: str = LEADING_BOOK) -> DataFrame:
    """The quotes of all books but ``other``, each with the latest earlier quote of ``other``.

    This is what a trader in one market could know of the leading one at that
    moment, and how old it was.
    """
    stored = materialized(quotes.select("seq", "orderbook_timestamp", "book", "mid"))
    same = F.col("book").eqNullSafe(F.lit(other))
    events = stored.where(same).drop("book")
    found = with_latest_before(stored.where(~same), events, "orderbook_timestamp", ["seq"], "other")
    return found.select(
        "seq",
        "book",
        "orderbook_timestamp",
        "mid",
        F.col("other.seq").alias("other_seq"),
        F.col("other.mid").alias("other_mid"),
        seconds_between("orderbook_timestamp", "other.orderbook_timestamp").alias("other_age_seconds"),
    )


QUOTE_ASOF_OTHER_BOOK_SQL = "WITH " + FRAMES_SQL + "," + TOP_SQL + """,
o AS (
  SELECT * FROM top WHERE book = 'btc_mxn' AND orderbook_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY orderbook_timestamp ORDER BY seq DESC) = 1)
SELECT t.seq, t.book, t.orderbook_timestamp, t.mid, o.seq AS other_seq, o.mid AS other_mid,
       (epoch_us(t.orderbook_timestamp) - epoch_us(o.orderbook_timestamp)) / 1e6 AS other_age_seconds
FROM (SELECT * FROM top WHERE book IS DISTINCT FROM 'btc_mxn') t
ASOF LEFT JOIN o ON t.orderbook_timestamp > o.orderbook_timestamp
"""
