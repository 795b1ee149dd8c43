"""Edge cases of the fixed reports, on small hand-built tables; the accounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cambio.functions.timeparts import utc_day
from cambio.operators import ledger_reports as r

DEP = "id long, event_timestamp timestamp, user_id string, amount decimal(38,18), currency string, tx_status string"
WD = "id long, event_timestamp timestamp, user_id string, amount decimal(38,18), interface string, currency string, tx_status string"
EV = "id long, event_timestamp timestamp, user_id string, event_name string"
DAY = dt.date(2020, 1, 18)


def _t(h=12, m=0, s=0, us=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, h, m, s, us)


def _dep(spark, rows):
    return spark.createDataFrame(
        [(i, ts, u, Decimal(a) if a is not None else None, c, st) for i, (ts, u, a, c, st) in enumerate(rows)], DEP
    )


def _wd(spark, rows):
    return spark.createDataFrame(
        [(i, ts, u, Decimal("1"), "app", c, "complete") for i, (ts, u, c) in enumerate(rows)], WD
    )


def test_day_boundaries(spark):
    nxt = DAY + dt.timedelta(days=1)
    deposits = _dep(
        spark,
        [
            (_t(0, 0, 0), "a", "1", "mxn", "complete"),
            (_t(23, 59, 59, 999999), "b", "1", "mxn", "failed"),
            (dt.datetime(nxt.year, nxt.month, nxt.day), "c", "1", "mxn", "complete"),
        ],
    )
    withdrawals = _wd(spark, [(_t(10), "a", "btc")])
    assert r.active_users(deposits, withdrawals, DAY).first().qty == 2
    assert r.currencies_deposited(deposits, DAY).first().qty == 1
    assert r.currencies_withdrawn(withdrawals, DAY).first().qty == 1


def test_days_do_not_follow_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 4, 4, 7, 30),)], "t timestamp")
        day = df.select(utc_day("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 07:30 in Mexico City is 12:30 or 13:30 UTC: the same UTC day
    assert day == dt.date(2021, 4, 4)


def test_users_without_deposits_keeps_nulls_and_repeats(spark):
    users = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "user_id string")
    deposits = _dep(spark, [(_t(), "a", "1", "mxn", "failed"), (_t(), None, "1", "mxn", "complete")])
    got = sorted((x.user_id or "") for x in r.users_without_deposits(users, deposits).collect())
    assert got == ["", "b", "b"]


def test_frequent_depositor_threshold(spark):
    five = [(_t(1, m), "five", "1", "mxn", "complete") for m in range(5)]
    late_sixth = five_for("late") + [(_t(23, 59, 59, 999999), "late", "1", "mxn", "failed")]
    next_day = five_for("next") + [(_t(0, day=DAY + dt.timedelta(days=1)), "next", "1", "mxn", "complete")]
    deposits = _dep(spark, five + late_sixth + next_day + [(_t(), None, "1", "mxn", "complete")] * 7)
    assert sorted(x.user_id for x in r.frequent_depositors(deposits, DAY, 5).collect()) == ["late"]


def five_for(user):
    return [(_t(1, m, day=DAY - dt.timedelta(days=3)), user, "1", "mxn", "complete") for m in range(5)]


def test_login_reports_without_logins(spark):
    events = spark.createDataFrame(
        [(1, _t(), "u", "logout"), (2, _t(), "U", "login"), (3, None, "u", "login")], EV
    )
    assert r.last_login(events, "u").count() == 0
    assert r.login_count(events, "u", DAY, DAY).first().qty == 0
    assert r.login_count(events, "U", DAY, DAY).first().qty == 1


def test_total_is_exact_and_null_without_match(spark):
    deposits = _dep(
        spark,
        [
            (_t(), "a", "0.000000000000000001", "mxn", "complete"),
            (_t(), "a", "0.000000000000000001", "mxn", "failed"),
            (_t(), "a", None, "mxn", "complete"),
            (_t(), "a", "5", "MXN", "complete"),
        ],
    )
    assert r.total_deposited(deposits, "mxn", DAY).first()[0] == Decimal("0.000000000000000002")
    assert r.total_deposited(deposits, "usd", DAY).first()[0] is None


def test_pass_through_pairs_at_the_window_edges(spark):
    from cambio.operators.ledger_users import rapid_deposit_withdrawal

    t0 = dt.datetime(2021, 3, 1, 5, 59, 59, 999999)
    deposits = spark.createDataFrame(
        [(1, t0, "U", Decimal("1"), "MXN", "complete"), (2, t0, "u", Decimal("2"), "mxn", "failed")], DEP
    )
    withdrawals = spark.createDataFrame(
        [
            (10, t0, "u", Decimal("1"), "app", "mxn", "complete"),  # same instant
            (11, t0 + dt.timedelta(hours=24), "u ", Decimal("1"), "app", "mxn", "complete"),  # exactly 24 h
            (12, t0 + dt.timedelta(hours=24, microseconds=1), "u", Decimal("1"), "app", "mxn", "complete"),
            (13, t0 - dt.timedelta(microseconds=1), "u", Decimal("1"), "app", "mxn", "complete"),  # before
            (14, t0 + dt.timedelta(hours=3), "u", Decimal("1"), "app", "btc", "complete"),  # other currency
        ],
        WD,
    )
    for bucket_hours in (1, 6, 24, 48):
        got = sorted(
            (r.deposit_id, r.withdrawal_id, r.gap_seconds)
            for r in rapid_deposit_withdrawal(deposits, withdrawals, bucket_hours=bucket_hours).collect()
        )
        assert got == [(1, 10, 0), (1, 11, 86400)], f"bucket of {bucket_hours} hours: {got}"
