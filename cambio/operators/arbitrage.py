"""Trades round three connected books that return more than they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.timeparts import utc_hour
from cambio.operators.timeseries import MID_PRICE_PER_SECOND_SQL

_TRIANGLE = ["direct_book", "first_book", "second_book", "direction"]


def cross_book_arbitrage(per_second: DataFrame) -> DataFrame:
    """Unbroken runs of seconds in which a round trip gains, before fees.

    ``per_second`` has each book's ``best_bid`` and ``best_ask`` for every
    second.  Books ``a_b``, ``b_c`` and ``a_c`` form a triangle: ``sell_via``
    sells a through b and buys it back for c, ``buy_via`` the other way round.
    The books meet on the second and a currency, so the work spreads over time.
    Runs are found hour by hour and then joined across hours.
    """
    quotes = per_second.where((F.col("best_bid") > 0) & (F.col("best_ask") > 0) & F.col("book").rlike("^[^_]*_[^_]*$"))
    base, quote = F.substring_index("book", "_", 1), F.substring_index("book", "_", -1)

    def leg(name: str, of: str, to: str) -> DataFrame:
        return quotes.select("second", base.alias(of), quote.alias(to), F.col("book").alias(f"{name}_book"),
                             F.col("best_bid").alias(f"{name}_bid"), F.col("best_ask").alias(f"{name}_ask"))

    legs = leg("first", "a", "b").join(leg("second", "b", "c"), ["second", "b"]).join(leg("direct", "a", "c"), ["second", "a", "c"])
    sell = F.col("first_bid") * F.col("second_bid") / F.col("direct_ask") - 1
    buy = F.col("direct_bid") / (F.col("first_ask") * F.col("second_ask")) - 1
    ways = F.array(*(F.struct(F.lit(n).alias("direction"), g.alias("gain")) for n, g in (("sell_via", sell), ("buy_via", buy))))
    gains = (
        legs.where("a <> b AND b <> c AND a <> c")
        .select("second", "direct_book", "first_book", "second_book", F.inline(ways))
        .where("gain > 0")
        .withColumn("at", F.unix_seconds("second"))
    )
    within = Window.partitionBy(*_TRIANGLE, utc_hour("second")).orderBy("at")
    runs = (
        gains.withColumn("run", F.col("at") - F.row_number().over(within))
        .groupBy(*_TRIANGLE, utc_hour("second").alias("hour"), "run")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.max("gain").alias("best"))
    )
    ordered = Window.partitionBy(*_TRIANGLE).orderBy("start")
    apart = F.coalesce(F.col("start") != F.lag("end").over(ordered) + 1, F.lit(True))
    return (
        runs.withColumn("apart", apart.cast("int"))
        .withColumn("period", F.sum("apart").over(ordered))
        .groupBy(*_TRIANGLE, "period")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("best").alias("best_gain"))
        .select(*_TRIANGLE, F.timestamp_seconds("start").alias("start_second"),
                (F.col("end") - F.col("start") + 1).alias("seconds"), "best_gain")
    )


CROSS_BOOK_ARBITRAGE_SQL = f"""
WITH q AS (
  SELECT *, split_part(book, '_', 1) AS base, split_part(book, '_', 2) AS quote FROM ({MID_PRICE_PER_SECOND_SQL})
  WHERE best_bid > 0 AND best_ask > 0 AND length(book) - length(replace(book, '_', '')) = 1),
t AS (
  SELECT d.second, d.book AS direct_book, f.book AS first_book, s.book AS second_book,
         f.best_bid * s.best_bid / d.best_ask - 1 AS sell, d.best_bid / (f.best_ask * s.best_ask) - 1 AS buy
  FROM q f JOIN q s ON f.second = s.second AND f.quote = s.base
  JOIN q d ON d.second = f.second AND d.base = f.base AND d.quote = s.quote
  WHERE f.base <> f.quote AND s.base <> s.quote AND d.base <> d.quote),
g AS (
  SELECT second, direct_book, first_book, second_book, 'sell_via' AS direction, sell AS gain FROM t WHERE sell > 0
  UNION ALL SELECT second, direct_book, first_book, second_book, 'buy_via', buy FROM t WHERE buy > 0),
r AS (
  SELECT *, epoch(second)::BIGINT - row_number() OVER (
    PARTITION BY direct_book, first_book, second_book, direction ORDER BY second) AS run FROM g)
SELECT direct_book, first_book, second_book, direction, min(second) AS start_second, count(*) AS seconds, max(gain) AS best_gain
FROM r GROUP BY direct_book, first_book, second_book, direction, run
"""
