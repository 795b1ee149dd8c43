"""Order-book questions answered over the landed frames of a folder.

Each function takes a session and the folder holding ``book_messages.parquet``
(rows ``seq, received_at, value``) and returns the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambio.operators import arbitrage, asof, lead_lag, models, valuation
from cambio.operators import feed_health as health
from cambio.operators import order_lifecycle as orders
from cambio.operators import spreads as sp
from cambio.operators import timeseries as ts
from cambio.operators.ledger_daily import user_net_position
from cambio.sources.tables import read_table

DEFAULT_BOOKS = ("btc_mxn",)


def frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_messages")


def spread_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The per-frame spread series, the batch form of the spread job's rows."""
    return sp.spread_rows(frames(spark, folder))


def spreads_for_books(spark: SparkSession, folder: str, books=DEFAULT_BOOKS) -> DataFrame:
    return sp.spreads_for_books(spread_rows(spark, folder), list(books))


def spread_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return sp.spread_rejects(frames(spark, folder))


def spread_on_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sp.spread_on_rate(frames(spark, folder))


def book_levels_flat(spark: SparkSession, folder: str) -> DataFrame:
    return sp.book_levels_flat(frames(spark, folder))


def book_depth_per_message(spark: SparkSession, folder: str) -> DataFrame:
    return sp.book_depth_per_message(frames(spark, folder))


def top_of_book_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sp.top_of_book_by_rate(frames(spark, folder))


def crossed_book_messages(spark: SparkSession, folder: str) -> DataFrame:
    return sp.crossed_book_messages(top_of_book_by_rate(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return health.decode_messages(frames(spark, folder))


def late_messages(spark: SparkSession, folder: str, late_after_seconds: int = 60) -> DataFrame:
    return health.late_messages(frames(spark, folder), late_after_seconds)


def message_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return health.message_latency_stats(frames(spark, folder))


def duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    return health.duplicate_frames(frames(spark, folder))


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    return health.dedupe_messages(frames(spark, folder))


def book_activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return health.book_activity_by_hour(frames(spark, folder))


def latest_spread_per_second(spark: SparkSession, folder: str) -> DataFrame:
    return ts.latest_spread_per_second(spread_rows(spark, folder))


def fill_spread_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ts.fill_spread_gaps(latest_spread_per_second(spark, folder))


def spread_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return ts.spread_minute_bars(spread_rows(spark, folder))


def spread_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ts.spread_hourly_stats(spread_rows(spark, folder))


def spread_daily_median(spark: SparkSession, folder: str) -> DataFrame:
    return ts.spread_daily_median(spread_rows(spark, folder))


def approx_spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ts.approx_spread_quantiles(spread_rows(spark, folder))


def mid_price_per_second(spark: SparkSession, folder: str) -> DataFrame:
    return ts.mid_price_per_second(top_of_book_by_rate(spark, folder))


def quote_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return ts.quote_staleness(fill_spread_gaps(spark, folder))


def feed_gap_report(spark: SparkSession, folder: str, min_gap_seconds: float = 30) -> DataFrame:
    return ts.feed_gap_report(spread_rows(spark, folder), min_gap_seconds)


def spread_sample_per_book(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return ts.spread_sample_per_book(spread_rows(spark, folder), fraction, seed)


def cross_book_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which trading round three connected books gains, before fees."""
    return arbitrage.cross_book_arbitrage(mid_price_per_second(spark, folder))


def quote_asof_other_book(spark: SparkSession, folder: str, other: str = asof.LEADING_BOOK) -> DataFrame:
    """Each quote with the latest earlier quote of the leading book."""
    return asof.quote_asof_other_book(top_of_book_by_rate(spark, folder), other)


def book_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Which books move first: correlations of their price moves at lags of up to five minutes."""
    return lead_lag.book_lead_lag(top_of_book_by_rate(spark, folder))


def customer_value_in_mxn(spark: SparkSession, folder: str) -> DataFrame:
    """What the exchange owes each customer, in pesos at the feed's latest prices."""
    holdings = user_net_position(read_table(spark, folder, "deposits"), read_table(spark, folder, "withdrawals"))
    return valuation.customer_value(holdings, valuation.latest_prices(top_of_book_by_rate(spark, folder)))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """When each order appeared in its book, how often its amount changed and when it vanished."""
    return orders.order_lifecycle(read_table(spark, folder, "book_snapshots"))


def spread_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.spread_regime_clusters(frames(spark, folder))


def spread_forecast_next_minute(spark: SparkSession, folder: str) -> DataFrame:
    return models.spread_forecast_next_minute(frames(spark, folder))
