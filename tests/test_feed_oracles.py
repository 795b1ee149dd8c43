"""Order-book queries agree with the same questions asked of DuckDB's JSON functions."""

from __future__ import annotations

import pytest

from cambio.operators import order_lifecycle
from cambio.operators import arbitrage, asof, lead_lag, valuation
from cambio.operators import feed_health as health
from cambio.operators import spreads as sp
from cambio.operators import timeseries as ts
from cambio.plans import feed
from tests.oracle import assert_same_rows

CASES = [
    (feed.spread_rows, sp.SPREAD_ROWS_SQL),
    (feed.spreads_for_books, sp.SPREADS_FOR_BOOKS_SQL),
    (feed.spread_on_rate, sp.SPREAD_ON_RATE_SQL),
    (feed.book_levels_flat, sp.BOOK_LEVELS_FLAT_SQL),
    (feed.book_depth_per_message, sp.BOOK_DEPTH_PER_MESSAGE_SQL),
    (feed.top_of_book_by_rate, sp.TOP_OF_BOOK_BY_RATE_SQL),
    (feed.crossed_book_messages, sp.CROSSED_BOOK_MESSAGES_SQL),
    (feed.decode_messages, health.DECODE_MESSAGES_SQL),
    (feed.late_messages, health.LATE_MESSAGES_SQL),
    (feed.message_latency_stats, health.MESSAGE_LATENCY_STATS_SQL),
    (feed.duplicate_frames, health.DUPLICATE_FRAMES_SQL),
    (feed.dedupe_messages, health.DEDUPE_MESSAGES_SQL),
    (feed.book_activity_by_hour, health.BOOK_ACTIVITY_BY_HOUR_SQL),
    (feed.latest_spread_per_second, ts.LATEST_SPREAD_PER_SECOND_SQL),
    (feed.fill_spread_gaps, ts.FILL_SPREAD_GAPS_SQL),
    (feed.quote_staleness, ts.QUOTE_STALENESS_SQL),
    (feed.spread_minute_bars, ts.SPREAD_MINUTE_BARS_SQL),
    (feed.spread_hourly_stats, ts.SPREAD_HOURLY_STATS_SQL),
    (feed.spread_daily_median, ts.SPREAD_DAILY_MEDIAN_SQL),
    (feed.feed_gap_report, ts.FEED_GAP_REPORT_SQL),
    (feed.mid_price_per_second, ts.MID_PRICE_PER_SECOND_SQL),
    (feed.order_lifecycle, order_lifecycle.ORDER_LIFECYCLE_SQL),
    (feed.cross_book_arbitrage, arbitrage.CROSS_BOOK_ARBITRAGE_SQL),
    (feed.quote_asof_other_book, asof.QUOTE_ASOF_OTHER_BOOK_SQL),
    (feed.book_lead_lag, lead_lag.BOOK_LEAD_LAG_SQL),
    (feed.customer_value_in_mxn, valuation.CUSTOMER_VALUE_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, medium, query, sql):
    assert_same_rows(query(spark, medium), medium, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_duckdb(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_rejects_cover_every_frame_without_a_spread(spark, medium):
    """Every distinct seq is a spread row, a reject, or a valid non-orders frame."""
    assert_same_rows(
        feed.spread_rejects(spark, medium).select("seq", "received_at", "value"), medium, sp.SPREAD_REJECTS_KEYS_SQL
    )
