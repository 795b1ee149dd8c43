"""As-of joins, lagged correlations and rolling counts against plain computations on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cambio.operators.asof import with_latest_before
from cambio.operators.lead_lag import book_lead_lag
from cambio.operators.ledger_daily import rolling_active_users

START = dt.datetime(2023, 10, 3, 11, 59)


@pytest.mark.parametrize("period", [1_000_000, 60_000_000, 10**12])
def test_latest_event_before_each_row(spark, period):
    """Ties, rows and events at one instant, missing times and long silences, whatever the period."""
    rng = random.Random(7)
    times = [None] + [START + dt.timedelta(seconds=s) for s in (*range(5), 58, 61, 200, 9_000, 90_000)]
    rows = [(i, rng.choice(times)) for i in range(60)]
    events = [(i, rng.choice(times[:1] + times[2:9]), rng.choice([None, 1.5, 2.5])) for i in range(12)]
    found = with_latest_before(
        spark.createDataFrame(rows, "seq long, ts timestamp"),
        spark.createDataFrame(events, "seq long, ts timestamp, mid double"),
        "ts", ["seq"], "other", period,
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        before = [(t, i, m) for i, t, m in events if t and r.ts and t < r.ts]
        want = max(before, key=lambda e: e[:2]) if before else None
        assert (tuple(r.other) if r.other else None) == want


def test_no_events_and_no_rows(spark):
    rows = spark.createDataFrame([(1, START)], "seq long, ts timestamp")
    assert with_latest_before(rows, rows.limit(0), "ts", ["seq"], "other").first().other is None
    assert with_latest_before(rows.limit(0), rows, "ts", ["seq"], "other").count() == 0


def test_rolling_users_on_the_edges_of_the_period(spark):
    """A user counts for exactly the given number of days, also at the end of the calendar."""
    first = dt.datetime(2023, 10, 1, 23, 59, 59)
    moves = [(first, "a"), (first, "a"), (first + dt.timedelta(2), "b"), (first + dt.timedelta(3), "b"), (first + dt.timedelta(3), None)]
    moves += [(None, "c"), (dt.datetime(9999, 12, 31, 12), "d")]
    deposits = spark.createDataFrame(moves, "event_timestamp timestamp, user_id string")
    found = sorted(tuple(r) for r in rolling_active_users(deposits, deposits.limit(0), days=3).collect())
    day = first.date()
    assert found == [(day, 1, 1), (day + dt.timedelta(2), 1, 2), (day + dt.timedelta(3), 1, 1), (dt.date(9999, 12, 31), 1, 1)]


def test_a_book_that_follows_another_two_minutes_later(spark):
    """Random prices, copied to a second book with a delay; a third never moves."""
    rng, price, rows = random.Random(3), 100.0, []
    for i in range(120):
        price *= 1 + rng.uniform(-0.01, 0.01)
        rows += [(3 * i, i, "lead", price), (3 * i + 1, i + 2, "tail", 5 * price), (3 * i + 2, i, "still", 1.0)]
    quotes = spark.createDataFrame([(s, START + dt.timedelta(minutes=m), b, p) for s, m, b, p in rows],
                                   "seq long, orderbook_timestamp timestamp, book string, mid double")
    found = {(r.book, r.other_book, r.lag_minutes): r.correlation for r in book_lead_lag(quotes, 3).collect()}
    assert len(found) == 21 and found["lead", "tail", 2] == pytest.approx(1)
    assert all(abs(c) < 0.4 for (a, b, lag), c in found.items() if (a, b) == ("lead", "tail") and lag != 2)
    assert all(c is None for pair, c in found.items() if "still" in pair)
    assert book_lead_lag(quotes.limit(0)).count() == 0
