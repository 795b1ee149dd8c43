"""The life of every order in a book, from successive snapshots of the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from cambio.operators.runs import joined_runs
from cambio.operators.spreads import FRAMES_SQL
from cambio.operators.timeseries import materialized
from cambio.sources.feed import decode, number_value, string_value

#: Frames of a book are ordered in periods of 2**22 milliseconds of sending, about 70 minutes.
PERIOD_BITS = 22


def _snapshots(frames: DataFrame) -> DataFrame:
    """Each frame of a book with the listed orders, bids before asks."""

    def listed(side: str, array: str):
        def order(level):
            order_id, amount = (F.try_variant_get(level, f"$.{key}", "variant") for key in ("o", "a"))
            return F.struct(string_value(order_id).alias("id"), F.lit(side).alias("side"), number_value(amount).alias("amount"))

        return F.transform(F.col(f"payload.{array}"), order)

    decoded = decode(frames.select("seq", "value"), level=VariantType()).where("type = 'orders' AND book IS NOT NULL")
    sides = decoded.where("sent IS NOT NULL AND payload.bids IS NOT NULL AND payload.asks IS NOT NULL")
    orders = F.filter(F.concat(listed("bid", "bids"), listed("ask", "asks")), lambda order: order["id"].isNotNull())
    return sides.select("book", F.shiftright("sent", PERIOD_BITS).alias("period"), "sent", "seq", orders.alias("orders"))


def _with_next_frame(snapshots: DataFrame) -> DataFrame:
    """One row per frame, with ``next``, the sending and offset of the book's next frame."""
    place = ["book", "period"]
    order = Window.partitionBy(*place).orderBy("sent", "seq")
    snapshots = materialized(snapshots)
    frame = F.struct("sent", "seq")
    # The last frame of a period is followed by the first of the book's next period that has any.
    firsts = snapshots.groupBy(*place).agg(F.min(frame).alias("opening"))
    firsts = firsts.withColumn("opening", F.lead("opening").over(Window.partitionBy("book").orderBy("period")))
    once = snapshots.withColumn("before", F.lag("seq").over(order)).where("before IS NULL OR before <> seq")
    following = once.withColumn("next", F.lead(frame).over(order))
    return following.join(firsts, place).withColumn("next", F.coalesce("next", "opening"))


def order_lifecycle(frames: DataFrame) -> DataFrame:
    """One row for every unbroken stay of an order in its book.

    ``frames`` are landed snapshots ``(seq, value)``.  A stay lasts as long as
    each frame of the book lists the order; an order that comes back has
    another one.  ``gone_sent`` is the sending of the first frame without it,
    and ``changes`` counts the frames in which its amount differed from the
    frame before.
    """
    listed = _with_next_frame(_snapshots(frames)).select("book", "period", "sent", "seq", "next", F.posexplode("orders"))
    place = ["book", "order_id", "period"]
    listed = listed.withColumn("order_id", F.col("col.id"))
    again = F.lag("seq").over(Window.partitionBy(*place).orderBy("sent", "seq", "pos"))
    listed = listed.withColumn("again", again).where("again IS NULL OR again <> seq")  # the first listing in a frame
    runs = listed.select(
        *place,
        F.struct("sent", "seq", "col.side", "col.amount").alias("first"),
        F.struct("sent", "seq", "col.amount", "next").alias("last"),
        F.lit(0).cast("long").alias("changes"),
    )

    def follows(before, first):
        return before["next"]["seq"] == first["seq"]

    def changed(before, first):
        return (~before["amount"].eqNullSafe(first["amount"])).cast("long")

    for key in (place, place[:2]):
        runs = joined_runs(runs, key, follows, ["changes"], {"changes": changed})
    return runs.select(
        "book",
        "order_id",
        F.col("first.seq").alias("first_seq"),
        "first.side",
        F.col("first.sent").alias("first_sent"),
        F.col("last.sent").alias("last_sent"),
        F.col("last.next.sent").alias("gone_sent"),
        F.col("first.amount").alias("first_amount"),
        F.col("last.amount").alias("last_amount"),
        "changes",
    )


ORDER_LIFECYCLE_SQL = "WITH " + FRAMES_SQL.replace("book_messages", "book_snapshots") + """,
b AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY sent, seq) AS n,
             lead(sent) OVER (PARTITION BY book ORDER BY sent, seq) AS next_sent
      FROM m WHERE type = 'orders' AND book IS NOT NULL AND sent IS NOT NULL AND n_bids IS NOT NULL AND n_asks IS NOT NULL),
l AS (SELECT b.*, 'bid' AS side, i, json_extract(jv, '$.payload.bids[' || i || ']') AS v FROM b, range(0, n_bids) t(i)
      UNION ALL
      SELECT b.*, 'ask', 1000000 + i, json_extract(jv, '$.payload.asks[' || i || ']') FROM b, range(0, n_asks) t(i)),
o AS (SELECT DISTINCT ON (seq, order_id) book, n, seq, sent, next_sent, side, json_extract_string(v, '$.o') AS order_id,
             CASE WHEN json_type(v, '$.a') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract(v, '$.a')::DOUBLE END AS amount
      FROM l WHERE json_type(v, '$.o') = 'VARCHAR' ORDER BY seq, order_id, i),
r AS (SELECT *, n - row_number() OVER (PARTITION BY book, order_id ORDER BY n) AS run,
             lag(n) OVER w = n - 1 AND lag(amount) OVER w IS DISTINCT FROM amount AS changed
      FROM o WINDOW w AS (PARTITION BY book, order_id ORDER BY n))
SELECT book, order_id, arg_min(seq, n) AS first_seq, arg_min(side, n) AS side, arg_min(sent, n) AS first_sent,
       arg_max(sent, n) AS last_sent, first(next_sent ORDER BY n DESC) AS gone_sent, first(amount ORDER BY n) AS first_amount,
       first(amount ORDER BY n DESC) AS last_amount, count(*) FILTER (WHERE changed) AS changes
FROM r GROUP BY book, order_id, run
"""
