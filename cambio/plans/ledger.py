"""Ledger questions answered over a folder of published tables.

Each function takes a session and the folder holding ``deposits.parquet``,
``withdrawals.parquet``, ``user_events.parquet`` and ``users.parquet``, reads
only the tables it needs, and returns the lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambio.operators import sessions
from cambio.operators import ledger_daily as daily
from cambio.operators import ledger_quality as quality
from cambio.operators import ledger_reports as reports
from cambio.operators import ledger_users as accounts
from cambio.operators import models
from cambio.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def transaction_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transaction_activity(_t(spark, folder, "deposits"), _t(spark, folder, "withdrawals"))


def active_users(spark: SparkSession, folder: str, day=reports.ACTIVITY_DAY) -> DataFrame:
    return reports.active_users(_t(spark, folder, "deposits"), _t(spark, folder, "withdrawals"), day)


def users_without_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.users_without_deposits(_t(spark, folder, "users"), _t(spark, folder, "deposits"))


def frequent_depositors(spark: SparkSession, folder: str, day=reports.ACTIVITY_DAY, more_than: int = 5) -> DataFrame:
    return reports.frequent_depositors(_t(spark, folder, "deposits"), day, more_than)


def last_login(spark: SparkSession, folder: str, user_id: str = reports.REPORT_USER) -> DataFrame:
    return reports.last_login(_t(spark, folder, "user_events"), user_id)


def login_count(
    spark: SparkSession,
    folder: str,
    user_id: str = reports.REPORT_USER,
    start=reports.LOGIN_RANGE[0],
    end=reports.LOGIN_RANGE[1],
) -> DataFrame:
    return reports.login_count(_t(spark, folder, "user_events"), user_id, start, end)


def currencies_deposited(spark: SparkSession, folder: str, day=reports.CURRENCY_DAY) -> DataFrame:
    return reports.currencies_deposited(_t(spark, folder, "deposits"), day)


def currencies_withdrawn(spark: SparkSession, folder: str, day=reports.CURRENCY_DAY) -> DataFrame:
    return reports.currencies_withdrawn(_t(spark, folder, "withdrawals"), day)


def total_deposited(
    spark: SparkSession, folder: str, currency: str = reports.REPORT_CURRENCY, day=reports.CURRENCY_DAY
) -> DataFrame:
    return reports.total_deposited(_t(spark, folder, "deposits"), currency, day)


def _dw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "deposits"), _t(spark, folder, "withdrawals")


def _all(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        _t(spark, folder, "users"),
        _t(spark, folder, "deposits"),
        _t(spark, folder, "withdrawals"),
        _t(spark, folder, "user_events"),
    )


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_active_users(*_dw(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Distinct users of each day and of the 30 days that end with it."""
    return daily.rolling_active_users(*_dw(spark, folder), days)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily.approx_daily_active_users(*_dw(spark, folder))


def daily_currency_counts(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_currency_counts(*_dw(spark, folder))


def daily_deposit_totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_deposit_totals(_t(spark, folder, "deposits"))


def daily_ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_ledger_summary(*_dw(spark, folder))


def user_net_position(spark: SparkSession, folder: str) -> DataFrame:
    return daily.user_net_position(*_dw(spark, folder))


def running_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily.running_balance_daily(*_dw(spark, folder))


def failed_transaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    return daily.failed_transaction_rate(*_dw(spark, folder))


def withdrawal_interface_mix(spark: SparkSession, folder: str) -> DataFrame:
    return daily.withdrawal_interface_mix(_t(spark, folder, "withdrawals"))


def hourly_login_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return daily.hourly_login_histogram(_t(spark, folder, "user_events"))


def approx_distinct_users_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    return daily.approx_distinct_users_per_currency(_t(spark, folder, "deposits"))


def last_login_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.last_login_per_user(_t(spark, folder, "user_events"))


def login_counts_per_user(
    spark: SparkSession, folder: str, start=reports.LOGIN_RANGE[0], end=reports.LOGIN_RANGE[1]
) -> DataFrame:
    return accounts.login_counts_per_user(_t(spark, folder, "user_events"), start, end)


def frequent_depositor_entry_day(spark: SparkSession, folder: str, more_than: int = 5) -> DataFrame:
    return accounts.frequent_depositor_entry_day(_t(spark, folder, "deposits"), more_than)


def users_without_activity(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.users_without_activity(*_all(spark, folder))


def first_deposit_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.first_deposit_cohorts(*_dw(spark, folder))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.user_activity_profile(*_all(spark, folder))


def dormant_users(spark: SparkSession, folder: str, as_of=accounts.DORMANT_AS_OF, idle_days: int = 90) -> DataFrame:
    return accounts.dormant_users(*_all(spark, folder), as_of=as_of, idle_days=idle_days)


def login_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.login_streaks(_t(spark, folder, "user_events"))


def login_to_deposit_conversion(spark: SparkSession, folder: str, within_days: int = 7) -> DataFrame:
    return accounts.login_to_deposit_conversion(
        _t(spark, folder, "user_events"), _t(spark, folder, "deposits"), within_days
    )


def withdrawal_before_deposit(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.withdrawal_before_deposit(*_dw(spark, folder))


def rapid_deposit_withdrawal(spark: SparkSession, folder: str, within_hours: int = 24) -> DataFrame:
    return accounts.rapid_deposit_withdrawal(*_dw(spark, folder), within_hours=within_hours)


def top_depositors_monthly(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return accounts.top_depositors_monthly(_t(spark, folder, "deposits"), k)


def top_deposits_per_currency(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return accounts.top_deposits_per_currency(_t(spark, folder, "deposits"), k)


def heavy_hitter_accounts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return accounts.heavy_hitter_accounts(_t(spark, folder, "deposits"), share)


def user_id_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    users, deposits, withdrawals, user_events = _all(spark, folder)
    return quality.user_id_format_audit(
        {"users": users, "deposits": deposits, "withdrawals": withdrawals, "user_events": user_events}
    )


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_transactions(_t(spark, folder, "users"), *_dw(spark, folder))


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_transaction_ids(_t(spark, folder, "deposits"))


def dedupe_published_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_published_deposits(_t(spark, folder, "deposits"))


def deposit_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return quality.deposit_anomaly_scores(_t(spark, folder, "deposits"))


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.user_segments(*(_t(spark, folder, name) for name in ("deposits", "withdrawals", "user_events")))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """What customers do in one sitting."""
    return sessions.user_sessions(*(_t(spark, folder, name) for name in ("user_events", "deposits", "withdrawals")))
