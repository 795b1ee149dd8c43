"""Which markets move first: lagged correlations between the price moves of books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.timeparts import truncate_to
from cambio.operators.asof import MICROS_PER_MINUTE
from cambio.operators.spreads import FRAMES_SQL, TOP_SQL
from cambio.operators.timeseries import materialized


def minute_moves(quotes: DataFrame) -> DataFrame:
    """The logarithmic change of each book's mid from its previous quoted minute to each quoted minute.

    A minute's mid is that of its last quote with a positive one.  Minutes
    without a quote have no row, nor has a book's first.
    """
    closing = F.max_by("mid", F.struct("orderbook_timestamp", "seq")).alias("mid")
    minutes = (
        quotes.where("mid > 0 AND book IS NOT NULL AND orderbook_timestamp IS NOT NULL")
        .groupBy("book", truncate_to("orderbook_timestamp", MICROS_PER_MINUTE).alias("minute"))
        .agg(closing)
    )
    # One row per book and minute is left, so a book's window grows with time and not with its quotes.
    before = F.lag("mid").over(Window.partitionBy("book").orderBy("minute"))
    return minutes.select("book", "minute", F.log(F.col("mid") / before).alias("move")).where("move IS NOT NULL")


def book_lead_lag(quotes: DataFrame, most: int = 5) -> DataFrame:
    """How the moves of each two books go together when one is ``lag_minutes`` later than the other.

    One row per pair (``book`` before ``other_book`` in order of names) and
    lag from ``-most`` to ``most`` with common minutes.  ``correlation`` is the
    sum of the products of moves over the root of the product of both books'
    sums of squares, so minutes without a quote count as no move; it is NULL
    for a book that never moved, and rounded to 12 decimals, because the last
    digits of a sum depend on the order in which tasks finish.  A high value at a positive lag says that
    ``other_book`` follows ``book``.
    """
    moves = materialized(minute_moves(quotes))
    sizes = moves.groupBy("book").agg(F.sum(F.col("move") * F.col("move")).alias("size"))
    lags = F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag_minutes")
    minute = F.unix_seconds("minute")
    one = moves.select("book", "move", minute.alias("at"), lags).withColumn("at", F.col("at") + 60 * F.col("lag_minutes"))
    two = moves.select(F.col("book").alias("other_book"), F.col("move").alias("other_move"), minute.alias("at"))
    sums = (
        one.join(two, "at")
        .where("book < other_book")
        .groupBy("book", "other_book", "lag_minutes")
        .agg(F.count(F.lit(1)).alias("minutes"), F.sum(F.col("move") * F.col("other_move")).alias("product"))
    )
    other_sizes = sizes.select(F.col("book").alias("other_book"), F.col("size").alias("other_size"))
    scale = F.sqrt("size") * F.sqrt("other_size")
    return sums.join(sizes, "book").join(other_sizes, "other_book").select(
        "book", "other_book", "lag_minutes", "minutes", F.round(F.try_divide("product", scale), 12).alias("correlation")
    )


BOOK_LEAD_LAG_SQL = "WITH " + FRAMES_SQL + "," + TOP_SQL + """,
l AS (
  SELECT book, date_trunc('minute', orderbook_timestamp) AS minute, mid FROM top
  WHERE mid > 0 AND book IS NOT NULL AND orderbook_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book, minute ORDER BY orderbook_timestamp DESC, seq DESC) = 1),
c0 AS (SELECT book, minute, ln(mid / lag(mid) OVER (PARTITION BY book ORDER BY minute)) AS move FROM l),
c AS (SELECT * FROM c0 WHERE move IS NOT NULL),
n AS (SELECT book, sqrt(sum(move * move)) AS size FROM c GROUP BY book)
SELECT a.book, b.book AS other_book, g.i AS lag_minutes, count(*) AS minutes,
       round(sum(a.move * b.move) / nullif(any_value(na.size) * any_value(nb.size), 0), 12) AS correlation
FROM c a CROSS JOIN range(-5, 6) g(i)
JOIN c b ON b.minute = a.minute + to_minutes(g.i) AND a.book < b.book
JOIN n na ON na.book = a.book JOIN n nb ON nb.book = b.book
GROUP BY 1, 2, 3
"""
