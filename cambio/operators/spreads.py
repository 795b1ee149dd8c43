"""Per-frame order-book computations: spreads, rejects, levels, depth and true best quotes.

All functions take landed frames ``(seq, received_at, value)``.  Frames are
decoded first and de-duplicated by ``seq`` afterwards, so the shuffle carries
the compact result rows rather than the raw JSON text.  The same functions
serve batch reads and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambio.functions.timeparts import millis_to_instant
from cambio.sources.feed import LEVEL, LEVEL_NUMBERS, decode, one_per_seq, string_value

SPREAD_COLUMNS = ["seq", "orderbook_timestamp", "book", "ask", "bid", "spread"]


def _first(side: str, field: str) -> Column:
    return F.get(F.col(f"payload.{side}"), 0).getField(field)


def _sides_ready(field: str) -> Column:
    """Both sides are non-empty arrays whose first levels carry a JSON number in ``field``."""
    return (
        (F.size(F.col("payload.bids")) > 0)
        & (F.size(F.col("payload.asks")) > 0)
        & _first("bids", field).isNotNull()
        & _first("asks", field).isNotNull()
    )


def _orders() -> Column:
    return F.coalesce((F.col("type") == "orders") & millis_to_instant("sent").isNotNull(), F.lit(False))


def percent_spread(ask: Column, bid: Column) -> Column:
    """``(ask - bid) * 100 / ask`` in double precision, in that order; NULL for a zero ask."""
    return F.try_divide((ask - bid) * F.lit(100.0), ask)


def gives_spread(field: str = "v") -> Column:
    """True for a decoded frame from which a spread on ``field`` can be computed."""
    return _orders() & F.coalesce(_sides_ready(field) & (_first("asks", field) != 0), F.lit(False))


def spreads_from_decoded(decoded: DataFrame, field: str = "v") -> DataFrame:
    """Spread rows of already decoded frames, one per frame that yields one."""
    ask, bid = _first("asks", field), _first("bids", field)
    return decoded.where(gives_spread(field)).select(
        "seq",
        millis_to_instant("sent").alias("orderbook_timestamp"),
        "book",
        ask.alias("ask"),
        bid.alias("bid"),
        percent_spread(ask, bid).alias("spread"),
    )


def spread_rows(frames: DataFrame, field: str = "v", dedupe: bool = True) -> DataFrame:
    """One percentage spread per distinct orders frame, from the index-0 levels.

    ``field`` is the level field the spread is computed on: ``v`` (value) by
    default, or ``r`` (rate).  A frame yields a row exactly when it is a JSON
    object with type "orders", an integer ``sent``, non-empty bids and asks
    whose first levels hold a JSON number in ``field``, and a non-zero first ask.
    ``dedupe`` collapses rows sharing a seq; streams de-duplicate upstream.
    """
    rows = spreads_from_decoded(decode(frames.select("seq", "value")), field)
    return one_per_seq(rows) if dedupe else rows


def spread_on_rate(frames: DataFrame) -> DataFrame:
    """The per-frame spread on level rate ``r``, the price-based reading of the spread."""
    return spread_rows(frames, "r").select(
        "seq",
        "orderbook_timestamp",
        "book",
        F.col("ask").alias("ask_rate"),
        F.col("bid").alias("bid_rate"),
        "spread",
    )


def spreads_for_books(spreads: DataFrame, books: list[str]) -> DataFrame:
    """Spread rows of the listed books only, compared exactly."""
    return spreads.where(F.col("book").isin(list(books)))


def reject_reason() -> Column:
    """Why a decoded frame gives no spread row; NULL when it gives one or is silently ignored."""
    ignored = F.col("valid_json") & F.col("type").isNotNull() & (F.col("type") != "orders")
    return (
        F.when(gives_spread("v"), F.lit(None))
        .when(ignored, F.lit(None))
        .when(F.col("value").isNull(), "null value")
        .when(F.trim(F.col("value")) == "", "empty value")
        .when(~F.col("valid_json"), "not a JSON object")
        .when(F.col("type").isNull(), "no string type")
        .when(F.col("sent").isNull(), "orders frame without integer sent")
        .when(millis_to_instant("sent").isNull(), "sent is no instant of the years 1 to 9999")
        .when(F.col("payload").isNull(), "orders frame without payload object")
        .when(F.col("payload.bids").isNull(), "no bids array")
        .when(F.col("payload.asks").isNull(), "no asks array")
        .when(F.size("payload.bids") == 0, "empty bids")
        .when(F.size("payload.asks") == 0, "empty asks")
        .when(_first("bids", "v").isNull(), "first bid v is not a number")
        .when(_first("asks", "v").isNull(), "first ask v is not a number")
        .when(_first("asks", "v") == 0, "first ask v is zero")
        .otherwise("no spread")
    )


def rejects_from_decoded(decoded: DataFrame) -> DataFrame:
    """Decoded frames that are broken or are orders frames without a spread, with the reason."""
    return decoded.select("seq", "received_at", "value", reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def spread_rejects(frames: DataFrame) -> DataFrame:
    """Distinct frames that are broken or are orders frames without a computable spread."""
    return one_per_seq(rejects_from_decoded(decode(frames.select("seq", "received_at", "value"))))


def _orders_with_payload(frames: DataFrame, level: StructType = LEVEL_NUMBERS) -> DataFrame:
    decoded = decode(frames.select("seq", "value"), level=level)
    return decoded.where(
        F.coalesce(F.col("type") == "orders", F.lit(False)) & F.col("payload").isNotNull()
    ).select("seq", "book", "sent", "payload")


def book_levels_flat(frames: DataFrame) -> DataFrame:
    """Every price level of every distinct orders frame, one row per level and side.

    Both sides are tagged and concatenated into one array per frame and
    exploded once, so each frame is decoded a single time.
    """
    orders = _orders_with_payload(frames, LEVEL)

    def tagged(side: str, array: str) -> Column:
        arr = F.coalesce(F.col(f"payload.{array}"), F.array())
        return F.transform(
            arr, lambda level, i: F.struct(F.lit(side).alias("side"), i.alias("position"), level.alias("l"))
        )

    levels = orders.select("seq", "book", "sent", F.explode(F.concat(tagged("bid", "bids"), tagged("ask", "asks"))).alias("e"))
    return levels.select(
        "seq",
        "book",
        "sent",
        F.col("e.side").alias("side"),
        F.col("e.position").cast("int").alias("position"),
        string_value(F.col("e.l.o")).alias("o"),
        *[F.col(f"e.l.{f}").alias(f) for f in ("r", "a", "v", "t", "d")],
        string_value(F.col("e.l.s")).alias("s"),
    ).distinct()


def _side_sum(array: str, field: str) -> Column:
    arr = F.coalesce(F.col(f"payload.{array}"), F.array())
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.getField(field), F.lit(0.0)))


def book_depth_per_message(frames: DataFrame) -> DataFrame:
    """Level counts, total amount and value per side, and the amount imbalance, per orders frame.

    Computed from the level arrays with higher-order functions, so the
    levels are never exploded into rows or shuffled.
    """
    orders = _orders_with_payload(frames)

    def n(array: str) -> Column:
        return F.coalesce(F.size(F.col(f"payload.{array}")), F.lit(0)).cast("int")

    out = orders.select(
        "seq",
        "book",
        "sent",
        F.greatest(n("bids"), F.lit(0)).alias("bid_levels"),
        F.greatest(n("asks"), F.lit(0)).alias("ask_levels"),
        _side_sum("bids", "a").alias("bid_amount"),
        _side_sum("asks", "a").alias("ask_amount"),
        _side_sum("bids", "v").alias("bid_value"),
        _side_sum("asks", "v").alias("ask_value"),
    ).where((F.col("bid_levels") + F.col("ask_levels")) > 0)
    imbalance = F.try_divide(
        F.col("bid_amount") - F.col("ask_amount"), F.col("bid_amount") + F.col("ask_amount")
    )
    return out.withColumn("imbalance", imbalance).distinct()


def frame_depth_and_spread(frames: DataFrame, field: str = "v") -> DataFrame:
    """The spread on ``field`` of every distinct frame that gives one, with the total amount on each side."""
    decoded = decode(frames.select("seq", "value"))
    sides = [_side_sum("bids", "a").alias("bid_amount"), _side_sum("asks", "a").alias("ask_amount")]
    return one_per_seq(
        decoded.where(gives_spread(field)).select(
            "seq",
            "book",
            millis_to_instant("sent").alias("orderbook_timestamp"),
            percent_spread(_first("asks", field), _first("bids", field)).alias("spread"),
            *sides,
        )
    )


def top_of_book_by_rate(frames: DataFrame) -> DataFrame:
    """True best bid (highest rate) and ask (lowest rate) per orders frame, with mid and spread in bp."""
    decoded = decode(frames.select("seq", "value")).where(_orders())

    def rates(array: str) -> Column:
        arr = F.coalesce(F.col(f"payload.{array}"), F.array())
        return F.transform(F.filter(arr, lambda x: x.getField("r").isNotNull()), lambda x: x.getField("r"))

    best = decoded.select(
        "seq",
        millis_to_instant("sent").alias("orderbook_timestamp"),
        "book",
        F.array_max(rates("bids")).alias("best_bid"),
        F.array_min(rates("asks")).alias("best_ask"),
        _first("bids", "r").alias("bid0"),
        _first("asks", "r").alias("ask0"),
    ).where(F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull())
    mid = (F.col("best_bid") + F.col("best_ask")) / F.lit(2.0)
    return (
        best.withColumn("mid", mid)
        .withColumn(
            "spread_bps",
            F.when(F.col("mid") != 0, (F.col("best_ask") - F.col("best_bid")) / F.col("mid") * F.lit(10000.0)),
        )
        .withColumn(
            "first_is_best",
            F.coalesce((F.col("bid0") == F.col("best_bid")) & (F.col("ask0") == F.col("best_ask")), F.lit(False)),
        )
        .select("seq", "orderbook_timestamp", "book", "best_bid", "best_ask", "mid", "spread_bps", "first_is_best")
        .distinct()
    )


def crossed_book_messages(top: DataFrame) -> DataFrame:
    """Frames whose best bid rate is at or above the best ask rate; ``locked`` when equal."""
    return top.where(F.col("best_bid") >= F.col("best_ask")).select(
        "seq",
        "orderbook_timestamp",
        "book",
        "best_bid",
        "best_ask",
        (F.col("best_bid") == F.col("best_ask")).alias("locked"),
    )


# DuckDB statements of the same questions over a ``book_messages`` view. ------------------

_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

FRAMES_SQL = """
f AS (SELECT DISTINCT seq, received_at, value FROM book_messages),
j0 AS (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value ELSE '{}' END AS jv FROM f),
j AS (SELECT *, coalesce(json_valid(value), false) AND json_type(jv) = 'OBJECT' AS valid_json FROM j0),
m AS (
  SELECT seq, received_at, value, jv, valid_json,
    CASE WHEN valid_json AND json_type(jv, '$.type') = 'VARCHAR' THEN json_extract_string(jv, '$.type') END AS type,
    CASE WHEN valid_json AND json_type(jv, '$.book') = 'VARCHAR' THEN json_extract_string(jv, '$.book') END AS book,
    CASE WHEN valid_json AND json_type(jv, '$.sent') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(jv, '$.sent') AS BIGINT) END AS sent,
    CASE WHEN valid_json AND json_type(jv, '$.payload') = 'OBJECT' AND json_type(jv, '$.payload.bids') = 'ARRAY'
         THEN CAST(json_array_length(jv, '$.payload.bids') AS INTEGER) END AS n_bids,
    CASE WHEN valid_json AND json_type(jv, '$.payload') = 'OBJECT' AND json_type(jv, '$.payload.asks') = 'ARRAY'
         THEN CAST(json_array_length(jv, '$.payload.asks') AS INTEGER) END AS n_asks
  FROM j)"""


def _spread_cte(field: str) -> str:
    return f"""
sp_{field} AS (
  SELECT seq, received_at, value, jv, epoch_ms(sent) AS orderbook_timestamp, book,
         CAST(json_extract(jv, '$.payload.asks[0].{field}') AS DOUBLE) AS ask,
         CAST(json_extract(jv, '$.payload.bids[0].{field}') AS DOUBLE) AS bid
  FROM m
  WHERE type = 'orders' AND sent IS NOT NULL AND n_bids > 0 AND n_asks > 0
    AND json_type(jv, '$.payload.bids[0].{field}') IN {_NUMBER}
    AND json_type(jv, '$.payload.asks[0].{field}') IN {_NUMBER}),
spreads_{field} AS (
  SELECT seq, orderbook_timestamp, book, ask, bid, (ask - bid) * 100 / ask AS spread
  FROM sp_{field} WHERE ask <> 0)"""


SPREADS_SQL_PREFIX = "WITH " + FRAMES_SQL + "," + _spread_cte("v") + ","

SPREAD_ROWS_SQL = SPREADS_SQL_PREFIX + """
x AS (SELECT 1) SELECT * FROM spreads_v
"""

SPREADS_FOR_BOOKS_SQL = SPREADS_SQL_PREFIX + """
x AS (SELECT 1) SELECT * FROM spreads_v WHERE book IN ('btc_mxn')
"""

SPREAD_ON_RATE_SQL = "WITH " + FRAMES_SQL + "," + _spread_cte("r") + """
SELECT seq, orderbook_timestamp, book, ask AS ask_rate, bid AS bid_rate, spread FROM spreads_r
"""

SPREAD_REJECTS_KEYS_SQL = SPREADS_SQL_PREFIX + """
x AS (SELECT 1)
SELECT seq, received_at, value FROM m
WHERE seq NOT IN (SELECT seq FROM spreads_v)
  AND NOT (valid_json AND type IS NOT NULL AND type <> 'orders')
"""

_LEVELS_SQL = """
o AS (SELECT * FROM m WHERE type = 'orders' AND valid_json AND json_type(jv, '$.payload') = 'OBJECT'),
lv AS (
  SELECT seq, book, sent, 'bid' AS side, i AS position, json_extract(jv, '$.payload.bids[' || i || ']') AS l
  FROM o, range(0, coalesce(n_bids, 0)) t(i)
  UNION ALL
  SELECT seq, book, sent, 'ask', i, json_extract(jv, '$.payload.asks[' || i || ']')
  FROM o, range(0, coalesce(n_asks, 0)) t(i)),
levels AS (
  SELECT seq, book, sent, side, CAST(position AS INTEGER) AS position,
    CASE WHEN json_type(l, '$.o') = 'VARCHAR' THEN json_extract_string(l, '$.o') END AS o,
    CASE WHEN json_type(l, '$.r') IN """ + _NUMBER + """ THEN CAST(json_extract(l, '$.r') AS DOUBLE) END AS r,
    CASE WHEN json_type(l, '$.a') IN """ + _NUMBER + """ THEN CAST(json_extract(l, '$.a') AS DOUBLE) END AS a,
    CASE WHEN json_type(l, '$.v') IN """ + _NUMBER + """ THEN CAST(json_extract(l, '$.v') AS DOUBLE) END AS v,
    CASE WHEN json_type(l, '$.t') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(l, '$.t') AS INTEGER) END AS t,
    CASE WHEN json_type(l, '$.d') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(l, '$.d') AS BIGINT) END AS d,
    CASE WHEN json_type(l, '$.s') = 'VARCHAR' THEN json_extract_string(l, '$.s') END AS s
  FROM lv)"""

BOOK_LEVELS_FLAT_SQL = "WITH " + FRAMES_SQL + "," + _LEVELS_SQL + """
SELECT * FROM levels
"""

BOOK_DEPTH_PER_MESSAGE_SQL = "WITH " + FRAMES_SQL + "," + _LEVELS_SQL + """,
g AS (
  SELECT seq, any_value(book) AS book, any_value(sent) AS sent,
    CAST(count(*) FILTER (WHERE side = 'bid') AS INTEGER) AS bid_levels,
    CAST(count(*) FILTER (WHERE side = 'ask') AS INTEGER) AS ask_levels,
    coalesce(sum(a) FILTER (WHERE side = 'bid'), 0) AS bid_amount,
    coalesce(sum(a) FILTER (WHERE side = 'ask'), 0) AS ask_amount,
    coalesce(sum(v) FILTER (WHERE side = 'bid'), 0) AS bid_value,
    coalesce(sum(v) FILTER (WHERE side = 'ask'), 0) AS ask_value
  FROM levels GROUP BY seq)
SELECT *, CASE WHEN bid_amount + ask_amount <> 0
               THEN (bid_amount - ask_amount) / (bid_amount + ask_amount) END AS imbalance
FROM g
"""

TOP_SQL = """
q AS (SELECT * FROM m WHERE type = 'orders' AND sent IS NOT NULL),
lq AS (
  SELECT seq, 'bid' AS side, i,
    CASE WHEN json_type(jv, '$.payload.bids[' || i || '].r') IN """ + _NUMBER + """
         THEN CAST(json_extract(jv, '$.payload.bids[' || i || '].r') AS DOUBLE) END AS r
  FROM q, range(0, coalesce(n_bids, 0)) t(i)
  UNION ALL
  SELECT seq, 'ask', i,
    CASE WHEN json_type(jv, '$.payload.asks[' || i || '].r') IN """ + _NUMBER + """
         THEN CAST(json_extract(jv, '$.payload.asks[' || i || '].r') AS DOUBLE) END
  FROM q, range(0, coalesce(n_asks, 0)) t(i)),
b AS (
  SELECT seq, max(r) FILTER (WHERE side = 'bid') AS best_bid, min(r) FILTER (WHERE side = 'ask') AS best_ask,
         any_value(r) FILTER (WHERE side = 'bid' AND i = 0) AS bid0, any_value(r) FILTER (WHERE side = 'ask' AND i = 0) AS ask0
  FROM lq GROUP BY seq),
top AS (
  SELECT q.seq, epoch_ms(q.sent) AS orderbook_timestamp, q.book, best_bid, best_ask,
         (best_bid + best_ask) / 2 AS mid,
         CASE WHEN (best_bid + best_ask) / 2 <> 0 THEN (best_ask - best_bid) / ((best_bid + best_ask) / 2) * 10000 END AS spread_bps,
         coalesce(bid0 = best_bid AND ask0 = best_ask, false) AS first_is_best
  FROM q JOIN b USING (seq) WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL)"""

TOP_OF_BOOK_BY_RATE_SQL = "WITH " + FRAMES_SQL + "," + TOP_SQL + """
SELECT * FROM top
"""

CROSSED_BOOK_MESSAGES_SQL = "WITH " + FRAMES_SQL + "," + TOP_SQL + """
SELECT seq, orderbook_timestamp, book, best_bid, best_ask, best_bid = best_ask AS locked
FROM top WHERE best_bid >= best_ask
"""
