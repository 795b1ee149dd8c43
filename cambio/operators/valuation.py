"""What customers hold, valued at the order-book feed's latest prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.operators.ledger_daily import USER_NET_POSITION_SQL
from cambio.operators.spreads import FRAMES_SQL, TOP_SQL


def latest_prices(top: DataFrame, quote: str = "mxn") -> DataFrame:
    """Each currency's price in ``quote``: the latest mid of its book; that of ``quote`` itself is 1.

    One row per book of the exchange, so every join with it is small.
    """
    latest = top.where(F.col("book").endswith(f"_{quote}") & (F.col("book") != f"{quote}_{quote}"))
    latest = latest.groupBy("book").agg(F.max_by("mid", F.struct("orderbook_timestamp", "seq")).alias("price"))
    books = latest.select(F.expr(f"left(book, length(book) - {len(quote) + 1})").alias("currency"), "price")
    own = top.sparkSession.createDataFrame([(quote, 1.0)], "currency string, price double")
    return books.union(own)


def customer_value(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per user the value of all priced holdings, debts included, and the currencies without a price."""
    priced = holdings.join(prices, "currency", "left")
    return priced.groupBy("user_id").agg(
        F.sum(F.col("net").cast("double") * F.col("price")).alias("value_mxn"),
        F.array_sort(F.collect_set(F.when(F.col("price").isNull(), F.col("currency")))).alias("unpriced"),
    )


CUSTOMER_VALUE_SQL = f"""
WITH held AS ({USER_NET_POSITION_SQL}),
quotes AS (WITH {FRAMES_SQL}, {TOP_SQL} SELECT * FROM top),
prices AS (SELECT book, arg_max(mid, (orderbook_timestamp, seq)) AS price FROM quotes GROUP BY book),
valued AS (
  SELECT user_id, currency, net::DOUBLE AS net, CASE WHEN currency = 'mxn' THEN 1 ELSE price END AS price
  FROM held LEFT JOIN prices ON book = currency || '_mxn')
SELECT user_id, sum(net * price) AS value_mxn,
       coalesce(list_sort(list(currency) FILTER (WHERE price IS NULL)), []) AS unpriced
FROM valued GROUP BY user_id
"""
