"""The eight fixed ledger reports and the money-movement union they share.

Each function takes DataFrames with the published ledger schemas and returns a
DataFrame; nothing is collected.  Day filters are half-open UTC ranges on the
raw timestamp so they reach the Parquet scan.  Strings are compared exactly as
stored, and rows of every ``tx_status`` count, as the report job has always
done.

The ``*_SQL`` constants state each report's answer in DuckDB SQL over tables
registered under their names; the tests compare the Spark plans with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.timeparts import between_days, on_day, through_day

# Literals of the original report job, used as defaults.
ACTIVITY_DAY = dt.date(2020, 1, 18)
CURRENCY_DAY = dt.date(2020, 5, 12)
REPORT_CURRENCY = "mxn"
REPORT_USER = "f471223d1a1614b58a7dc45c9d01df19"
LOGIN_RANGE = (dt.date(2020, 1, 12), dt.date(2021, 5, 12))
DEPOSIT_THRESHOLD = 5


def transaction_activity(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Every withdrawal and deposit as (event_timestamp, user_id), repeats kept."""
    cols = ["event_timestamp", "user_id"]
    return withdrawals.select(*cols).unionByName(deposits.select(*cols))


TRANSACTION_ACTIVITY_SQL = """
SELECT event_timestamp, user_id FROM withdrawals
UNION ALL
SELECT event_timestamp, user_id FROM deposits
"""


def active_users(deposits: DataFrame, withdrawals: DataFrame, day=ACTIVITY_DAY) -> DataFrame:
    """Distinct users with a deposit or withdrawal on a UTC day, as one row ``qty``.

    The day filter is applied to each side before the union so both scans
    are pruned; the distinct count is partially aggregated per task.
    """
    moved = transaction_activity(
        deposits.where(on_day("event_timestamp", day)),
        withdrawals.where(on_day("event_timestamp", day)),
    )
    return moved.agg(F.count_distinct("user_id").alias("qty"))


def _day_range_sql(day: dt.date) -> str:
    nxt = day + dt.timedelta(days=1)
    return (
        f"event_timestamp >= TIMESTAMPTZ '{day} 00:00:00+00' "
        f"AND event_timestamp < TIMESTAMPTZ '{nxt} 00:00:00+00'"
    )


ACTIVE_USERS_SQL = f"""
SELECT COUNT(DISTINCT user_id) AS qty FROM (
  SELECT event_timestamp, user_id FROM withdrawals
  UNION ALL
  SELECT event_timestamp, user_id FROM deposits)
WHERE {_day_range_sql(ACTIVITY_DAY)}
"""


def users_without_deposits(users: DataFrame, deposits: DataFrame) -> DataFrame:
    """Users rows whose user_id matches no deposit, repeats and NULL ids kept.

    Deposits are first reduced to their distinct ids (partially aggregated
    before the shuffle), so a hot account does not load one join partition.
    """
    depositors = deposits.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.select("user_id").join(depositors, "user_id", "left_anti")


USERS_WITHOUT_DEPOSITS_SQL = """
SELECT user_id FROM users u
WHERE NOT EXISTS (SELECT 1 FROM deposits d WHERE d.user_id = u.user_id)
"""


def frequent_depositors(deposits: DataFrame, day=ACTIVITY_DAY, more_than: int = DEPOSIT_THRESHOLD) -> DataFrame:
    """Users with strictly more than ``more_than`` deposits up to the end of ``day``."""
    return (
        deposits.where(F.col("user_id").isNotNull() & through_day("event_timestamp", day))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
        .select("user_id")
    )


FREQUENT_DEPOSITORS_SQL = f"""
SELECT user_id FROM deposits
WHERE user_id IS NOT NULL
  AND event_timestamp < TIMESTAMPTZ '{ACTIVITY_DAY + dt.timedelta(days=1)} 00:00:00+00'
GROUP BY user_id HAVING COUNT(*) > {DEPOSIT_THRESHOLD}
"""


def last_login(user_events: DataFrame, user_id: str = REPORT_USER) -> DataFrame:
    """The latest login instant of one user; no row when the user never logged in."""
    return (
        user_events.where(
            (F.col("event_name") == "login")
            & (F.col("user_id") == user_id)
            & F.col("event_timestamp").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("last_login_date"))
    )


LAST_LOGIN_SQL = f"""
SELECT user_id, max(event_timestamp) AS last_login_date FROM user_events
WHERE event_name = 'login' AND user_id = '{REPORT_USER}' AND event_timestamp IS NOT NULL
GROUP BY user_id
"""


def login_count(user_events: DataFrame, user_id: str = REPORT_USER, start=LOGIN_RANGE[0], end=LOGIN_RANGE[1]) -> DataFrame:
    """How many times one user logged in between two whole UTC days, as one row ``qty``."""
    return user_events.where(
        (F.col("event_name") == "login")
        & (F.col("user_id") == user_id)
        & between_days("event_timestamp", start, end)
    ).agg(F.count(F.lit(1)).alias("qty"))


LOGIN_COUNT_SQL = f"""
SELECT count(*) AS qty FROM user_events
WHERE event_name = 'login' AND user_id = '{REPORT_USER}'
  AND event_timestamp >= TIMESTAMPTZ '{LOGIN_RANGE[0]} 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '{LOGIN_RANGE[1] + dt.timedelta(days=1)} 00:00:00+00'
"""


def currencies_on_day(transactions: DataFrame, day=CURRENCY_DAY) -> DataFrame:
    """Distinct currencies, exactly as stored, among one day's rows, as one row ``qty``."""
    return transactions.where(on_day("event_timestamp", day)).agg(
        F.count_distinct("currency").alias("qty")
    )


def currencies_deposited(deposits: DataFrame, day=CURRENCY_DAY) -> DataFrame:
    """Distinct deposit currencies, exactly as stored, on a UTC day, as one row ``qty``."""
    return currencies_on_day(deposits, day)


def currencies_withdrawn(withdrawals: DataFrame, day=CURRENCY_DAY) -> DataFrame:
    """Distinct withdrawal currencies, exactly as stored, on a UTC day, as one row ``qty``."""
    return currencies_on_day(withdrawals, day)


CURRENCIES_DEPOSITED_SQL = f"""
SELECT count(DISTINCT currency) AS qty FROM deposits WHERE {_day_range_sql(CURRENCY_DAY)}
"""

CURRENCIES_WITHDRAWN_SQL = f"""
SELECT count(DISTINCT currency) AS qty FROM withdrawals WHERE {_day_range_sql(CURRENCY_DAY)}
"""


def total_deposited(deposits: DataFrame, currency: str = REPORT_CURRENCY, day=CURRENCY_DAY) -> DataFrame:
    """Exact sum of one currency's deposits on a day; NULL when nothing matches."""
    return deposits.where((F.col("currency") == currency) & on_day("event_timestamp", day)).agg(
        F.sum("amount").alias("total_deposited_amount")
    )


TOTAL_DEPOSITED_SQL = f"""
SELECT sum(amount) AS total_deposited_amount FROM deposits
WHERE currency = '{REPORT_CURRENCY}' AND {_day_range_sql(CURRENCY_DAY)}
"""
