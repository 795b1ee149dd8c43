"""Ledger queries agree with the same questions asked of DuckDB."""

from __future__ import annotations

import pytest

from cambio.operators import sessions
from cambio.operators import ledger_daily as daily
from cambio.operators import ledger_quality as quality
from cambio.operators import ledger_reports as reports
from cambio.operators import ledger_users as accounts
from cambio.plans import ledger
from tests.oracle import assert_same_rows

CASES = [
    (ledger.transaction_activity, reports.TRANSACTION_ACTIVITY_SQL),
    (ledger.active_users, reports.ACTIVE_USERS_SQL),
    (ledger.users_without_deposits, reports.USERS_WITHOUT_DEPOSITS_SQL),
    (ledger.frequent_depositors, reports.FREQUENT_DEPOSITORS_SQL),
    (ledger.last_login, reports.LAST_LOGIN_SQL),
    (ledger.login_count, reports.LOGIN_COUNT_SQL),
    (ledger.currencies_deposited, reports.CURRENCIES_DEPOSITED_SQL),
    (ledger.currencies_withdrawn, reports.CURRENCIES_WITHDRAWN_SQL),
    (ledger.total_deposited, reports.TOTAL_DEPOSITED_SQL),
    (ledger.daily_active_users, daily.DAILY_ACTIVE_USERS_SQL),
    (ledger.rolling_active_users, daily.ROLLING_ACTIVE_USERS_SQL),
    (ledger.daily_currency_counts, daily.DAILY_CURRENCY_COUNTS_SQL),
    (ledger.daily_deposit_totals, daily.DAILY_DEPOSIT_TOTALS_SQL),
    (ledger.daily_ledger_summary, daily.DAILY_LEDGER_SUMMARY_SQL),
    (ledger.user_net_position, daily.USER_NET_POSITION_SQL),
    (ledger.running_balance_daily, daily.RUNNING_BALANCE_DAILY_SQL),
    (ledger.failed_transaction_rate, daily.FAILED_TRANSACTION_RATE_SQL),
    (ledger.withdrawal_interface_mix, daily.WITHDRAWAL_INTERFACE_MIX_SQL),
    (ledger.hourly_login_histogram, daily.HOURLY_LOGIN_HISTOGRAM_SQL),
    (ledger.last_login_per_user, accounts.LAST_LOGIN_PER_USER_SQL),
    (ledger.login_counts_per_user, accounts.LOGIN_COUNTS_PER_USER_SQL),
    (ledger.frequent_depositor_entry_day, accounts.FREQUENT_DEPOSITOR_ENTRY_DAY_SQL),
    (ledger.users_without_activity, accounts.USERS_WITHOUT_ACTIVITY_SQL),
    (ledger.first_deposit_cohorts, accounts.FIRST_DEPOSIT_COHORTS_SQL),
    (ledger.user_activity_profile, accounts.USER_ACTIVITY_PROFILE_SQL),
    (ledger.dormant_users, accounts.DORMANT_USERS_SQL),
    (ledger.login_streaks, accounts.LOGIN_STREAKS_SQL),
    (ledger.login_to_deposit_conversion, accounts.LOGIN_TO_DEPOSIT_CONVERSION_SQL),
    (ledger.withdrawal_before_deposit, accounts.WITHDRAWAL_BEFORE_DEPOSIT_SQL),
    (ledger.rapid_deposit_withdrawal, accounts.RAPID_DEPOSIT_WITHDRAWAL_SQL),
    (ledger.user_sessions, sessions.USER_SESSIONS_SQL),
    (ledger.top_depositors_monthly, accounts.TOP_DEPOSITORS_MONTHLY_SQL),
    (ledger.top_deposits_per_currency, accounts.TOP_DEPOSITS_PER_CURRENCY_SQL),
    (ledger.heavy_hitter_accounts, accounts.HEAVY_HITTER_ACCOUNTS_SQL),
    (ledger.user_id_format_audit, quality.USER_ID_FORMAT_AUDIT_SQL),
    (ledger.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    (ledger.duplicate_transaction_ids, quality.DUPLICATE_TRANSACTION_IDS_SQL),
    (ledger.dedupe_published_deposits, quality.DEDUPE_PUBLISHED_DEPOSITS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, medium, query, sql):
    assert_same_rows(query(spark, medium), medium, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_duckdb(spark, odd, query, sql):
    """The copy with NULLs, repeated rows and repeated keys gives the same answers."""
    assert_same_rows(query(spark, odd), odd, sql)


def test_anomaly_scores_against_brute_force(spark):
    """Robust z-scores of log amounts agree with a direct computation; the amounts are made up."""
    import math
    from decimal import Decimal
    from statistics import median

    amounts = {"a": [10, 11, 9, 10, 12, 10, 5000], "b": [1, 2], "c": [7, 7, 7, 7, 7, 7]}
    rows = [
        (i, None, f" {user.upper()} ", Decimal(v), "MXN", "complete")
        for i, (user, vs) in enumerate((u, vs) for u, vs in amounts.items())
        for v in vs
    ]
    rows = [(n,) + r[1:] for n, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "id long, event_timestamp timestamp, user_id string, amount decimal(38,18), currency string, tx_status string")
    got = {(r.user_id, float(r.amount)): r.score for r in quality.deposit_anomaly_scores(df).collect()}
    for user, vs in amounts.items():
        xs = [math.log10(v) for v in vs]
        med = median(sorted(xs)[: len(xs)]) if len(xs) % 2 else sorted(xs)[len(xs) // 2 - 1]
        mad_values = sorted(abs(x - med) for x in xs)
        mad = mad_values[(len(mad_values) + 1) // 2 - 1]
        for v, x in zip(vs, xs):
            want = None if len(vs) < 5 or mad == 0 else 0.6745 * (x - med) / mad
            score = got[(user, float(v))]
            assert (score is None and want is None) or abs(score - want) < 1e-9
    assert got[("a", 5000.0)] > 10
