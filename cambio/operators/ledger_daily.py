"""Per-day and per-month ledger aggregates, for every day at once.

These are the all-days versions of the fixed reports: one grouped pass answers
the question for every UTC day, which is how the reports are used over a long
history.  Grouping keys are low-cardinality (day, currency, side), and Spark's
partial aggregation combines rows map-side before any shuffle, so an account
holding a large share of rows does not skew these plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.ids import is_complete, normalized
from cambio.functions.timeparts import iso_weekday, utc_day, utc_hour_of_day, utc_month

# Bucket count of the HyperLogLog sketches (2^12); small days are kept exactly
# in the sketch's list mode, and large ones have about 1.6% standard error.
HLL_LG_K = 12


def daily_active_users(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Distinct depositing or withdrawing users per UTC day."""
    cols = [utc_day("event_timestamp").alias("day"), "user_id"]
    moved = withdrawals.where(F.col("event_timestamp").isNotNull()).select(*cols).unionByName(
        deposits.where(F.col("event_timestamp").isNotNull()).select(*cols)
    )
    return moved.groupBy("day").agg(F.count_distinct("user_id").alias("qty"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, COUNT(DISTINCT user_id) AS qty
FROM (SELECT event_timestamp, user_id FROM deposits UNION ALL SELECT event_timestamp, user_id FROM withdrawals)
WHERE event_timestamp IS NOT NULL
GROUP BY 1
"""


def rolling_active_users(deposits: DataFrame, withdrawals: DataFrame, days: int = 30) -> DataFrame:
    """Distinct depositing or withdrawing users of each UTC day and of the ``days`` days that end with it.

    Counts are exact without a distinct count per day: a user enters the count
    on an active day and leaves it ``days`` later, or on the next active day,
    to enter anew.  Only these changes are summed, one row per day.  Days on
    which nobody was active have no row.
    """
    known = F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull()
    cols = [utc_day("event_timestamp").alias("day"), "user_id"]
    active = withdrawals.where(known).select(*cols).unionByName(deposits.where(known).select(*cols)).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    changes = active.select("day", F.least(F.date_add("day", days), following).alias("until")).select(
        F.explode(
            F.array(
                F.struct(F.col("day"), F.lit(1).alias("change")),
                F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")),
            )
        ).alias("c")
    )
    per_day = changes.groupBy("c.day").agg(F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("qty"))
    return per_day.select("day", "qty", F.sum("change").over(Window.orderBy("day")).alias("qty_rolling")).where("qty > 0")


ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT DISTINCT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, user_id
  FROM (SELECT event_timestamp, user_id FROM deposits UNION ALL SELECT event_timestamp, user_id FROM withdrawals)
  WHERE event_timestamp IS NOT NULL AND user_id IS NOT NULL)
SELECT d.day, COUNT(DISTINCT a.user_id) FILTER (WHERE a.day = d.day) AS qty, COUNT(DISTINCT a.user_id) AS qty_rolling
FROM (SELECT DISTINCT day FROM a) d JOIN a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""


def _counted(user_id: Column | str) -> Column:
    """A user id as sketches take it: they leave out empty text, so every id gets a first letter."""
    return F.concat(F.lit("u"), user_id)


def approx_daily_active_users(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per-day active users estimated with a mergeable HyperLogLog sketch.

    Each task keeps one fixed-size sketch per day; sketches merge in the
    shuffle, so memory stays bounded however many users a day has.
    """
    cols = [utc_day("event_timestamp").alias("day"), "user_id"]
    moved = withdrawals.where(F.col("event_timestamp").isNotNull()).select(*cols).unionByName(
        deposits.where(F.col("event_timestamp").isNotNull()).select(*cols)
    )
    return moved.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_counted("user_id"), HLL_LG_K)).alias("qty_approx")
    )


def daily_currency_counts(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Distinct currencies deposited and withdrawn per UTC day, exactly as stored."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("event_timestamp").isNotNull()).select(
            utc_day("event_timestamp").alias("day"), F.lit(name).alias("side"), "currency"
        )

    keyed = side(deposits, "d").unionByName(side(withdrawals, "w")).distinct()
    return keyed.groupBy("day").agg(
        F.count(F.when(F.col("side") == "d", F.col("currency"))).alias("deposited"),
        F.count(F.when(F.col("side") == "w", F.col("currency"))).alias("withdrawn"),
    )


DAILY_CURRENCY_COUNTS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, currency FROM deposits WHERE event_timestamp IS NOT NULL),
     w AS (SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, currency FROM withdrawals WHERE event_timestamp IS NOT NULL),
     days AS (SELECT day FROM d UNION SELECT day FROM w)
SELECT days.day,
       (SELECT COUNT(DISTINCT currency) FROM d WHERE d.day = days.day) AS deposited,
       (SELECT COUNT(DISTINCT currency) FROM w WHERE w.day = days.day) AS withdrawn
FROM days
"""


def daily_deposit_totals(deposits: DataFrame) -> DataFrame:
    """Exact deposited total and row count per UTC day and currency as stored."""
    return (
        deposits.where(F.col("event_timestamp").isNotNull() & F.col("currency").isNotNull())
        .groupBy(utc_day("event_timestamp").alias("day"), "currency")
        .agg(F.sum("amount").alias("total_deposited_amount"), F.count(F.lit(1)).alias("deposits"))
    )


DAILY_DEPOSIT_TOTALS_SQL = """
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, currency,
       sum(amount) AS total_deposited_amount, count(*) AS deposits
FROM deposits WHERE event_timestamp IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2
"""


def _signed_completed(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Completed, de-duplicated money rows as (side, event_timestamp, user_id, currency, amount).

    Exact repeated rows are removed per table over all of its columns, then
    ids and currencies are normalised.
    """
    d = deposits.where(is_complete("tx_status")).distinct().select(
        F.lit("deposit").alias("side"),
        "event_timestamp",
        normalized("user_id").alias("user_id"),
        normalized("currency").alias("currency"),
        "amount",
    )
    w = withdrawals.where(is_complete("tx_status")).distinct().select(
        F.lit("withdrawal").alias("side"),
        "event_timestamp",
        normalized("user_id").alias("user_id"),
        normalized("currency").alias("currency"),
        "amount",
    )
    return d.unionByName(w)


def _flow_columns(prefix_counts: bool) -> list:
    is_dep = F.col("side") == "deposit"
    zero = F.lit(0).cast("decimal(38,18)")
    cols = []
    if prefix_counts:
        cols.append(F.count(F.when(is_dep, 1)).alias("n_deposits"))
    cols.append(F.coalesce(F.sum(F.when(is_dep, F.col("amount"))), zero).alias("deposited"))
    if prefix_counts:
        cols.append(F.count(F.when(~is_dep, 1)).alias("n_withdrawals"))
    cols.append(F.coalesce(F.sum(F.when(~is_dep, F.col("amount"))), zero).alias("withdrawn"))
    # Summing signed amounts keeps DECIMAL(38,18); subtracting two sums would
    # drop a decimal place to make room for the wider result.
    cols.append(
        F.coalesce(F.sum(F.when(is_dep, F.col("amount")).otherwise(-F.col("amount"))), zero).alias("net")
    )
    return cols


def daily_ledger_summary(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Completed deposits and withdrawals per UTC day and currency, with exact totals and net flow."""
    rows = _signed_completed(deposits, withdrawals).where(
        F.col("currency").isNotNull() & F.col("amount").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    return rows.groupBy(utc_day("event_timestamp").alias("day"), "currency").agg(*_flow_columns(True))


_COMPLETED_SQL = """
WITH d AS (SELECT DISTINCT * FROM deposits WHERE lower(trim(tx_status)) = 'complete'),
     w AS (SELECT DISTINCT * FROM withdrawals WHERE lower(trim(tx_status)) = 'complete'),
     flows AS (
       SELECT 'deposit' AS side, event_timestamp, lower(trim(user_id)) AS user_id, lower(trim(currency)) AS currency, amount FROM d
       UNION ALL
       SELECT 'withdrawal', event_timestamp, lower(trim(user_id)), lower(trim(currency)), amount FROM w)
"""

DAILY_LEDGER_SUMMARY_SQL = _COMPLETED_SQL + """
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, currency,
       count(*) FILTER (WHERE side = 'deposit') AS n_deposits,
       coalesce(sum(amount) FILTER (WHERE side = 'deposit'), 0)::DECIMAL(38,18) AS deposited,
       count(*) FILTER (WHERE side = 'withdrawal') AS n_withdrawals,
       coalesce(sum(amount) FILTER (WHERE side = 'withdrawal'), 0)::DECIMAL(38,18) AS withdrawn,
       (coalesce(sum(amount) FILTER (WHERE side = 'deposit'), 0)
        - coalesce(sum(amount) FILTER (WHERE side = 'withdrawal'), 0))::DECIMAL(38,18) AS net
FROM flows
WHERE currency IS NOT NULL AND amount IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def user_net_position(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Lifetime exact deposited, withdrawn and net amount per user and currency, completed rows only."""
    rows = _signed_completed(deposits, withdrawals).where(
        F.col("user_id").isNotNull() & F.col("currency").isNotNull() & F.col("amount").isNotNull()
    )
    return rows.groupBy("user_id", "currency").agg(*_flow_columns(False))


USER_NET_POSITION_SQL = _COMPLETED_SQL + """
SELECT user_id, currency,
       coalesce(sum(amount) FILTER (WHERE side = 'deposit'), 0)::DECIMAL(38,18) AS deposited,
       coalesce(sum(amount) FILTER (WHERE side = 'withdrawal'), 0)::DECIMAL(38,18) AS withdrawn,
       (coalesce(sum(amount) FILTER (WHERE side = 'deposit'), 0)
        - coalesce(sum(amount) FILTER (WHERE side = 'withdrawal'), 0))::DECIMAL(38,18) AS net
FROM flows
WHERE user_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""


def running_balance_daily(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """End-of-day running balance per user and currency on each day the pair moved.

    Rows are first summed to one net per (user, currency, day); the running
    sum then runs over at most one row per day of each pair.
    """
    rows = _signed_completed(deposits, withdrawals).where(
        F.col("user_id").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )
    signed = F.when(F.col("side") == "deposit", F.col("amount")).otherwise(-F.col("amount"))
    daily = rows.groupBy("user_id", "currency", utc_day("event_timestamp").alias("day")).agg(
        F.sum(signed).alias("day_net")
    )
    w = Window.partitionBy("user_id", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("day_net").over(w))


RUNNING_BALANCE_DAILY_SQL = _COMPLETED_SQL + """,
daily AS (
  SELECT user_id, currency, CAST(timezone('UTC', event_timestamp) AS DATE) AS day,
         sum(CASE WHEN side = 'deposit' THEN amount ELSE -amount END)::DECIMAL(38,18) AS day_net
  FROM flows
  WHERE user_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT user_id, currency, day, day_net,
       sum(day_net) OVER (PARTITION BY user_id, currency ORDER BY day)::DECIMAL(38,18) AS balance
FROM daily
"""


def failed_transaction_rate(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Share of distinct rows per side, UTC day and currency whose status is not 'complete'."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("event_timestamp").isNotNull() & F.col("currency").isNotNull())
            .distinct()
            .select(
                F.lit(name).alias("side"),
                utc_day("event_timestamp").alias("day"),
                normalized("currency").alias("currency"),
                is_complete("tx_status").alias("complete"),
            )
        )

    rows = side(deposits, "deposit").unionByName(side(withdrawals, "withdrawal"))
    return (
        rows.groupBy("side", "day", "currency")
        .agg(F.count(F.lit(1)).alias("total"), F.count(F.when(~F.col("complete"), 1)).alias("not_complete"))
        .withColumn("rate", F.col("not_complete") / F.col("total"))
    )


FAILED_TRANSACTION_RATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM deposits WHERE event_timestamp IS NOT NULL AND currency IS NOT NULL),
     w AS (SELECT DISTINCT * FROM withdrawals WHERE event_timestamp IS NOT NULL AND currency IS NOT NULL),
     r AS (SELECT 'deposit' AS side, event_timestamp, currency, tx_status FROM d
           UNION ALL SELECT 'withdrawal', event_timestamp, currency, tx_status FROM w)
SELECT side, CAST(timezone('UTC', event_timestamp) AS DATE) AS day, lower(trim(currency)) AS currency,
       count(*) AS total,
       count(*) FILTER (WHERE coalesce(lower(trim(tx_status)) = 'complete', false) = false) AS not_complete,
       count(*) FILTER (WHERE coalesce(lower(trim(tx_status)) = 'complete', false) = false) / count(*) AS rate
FROM r GROUP BY 1, 2, 3
"""


def withdrawal_interface_mix(withdrawals: DataFrame) -> DataFrame:
    """Monthly withdrawal count and share per normalised interface (NULL is its own group)."""
    counts = (
        withdrawals.where(F.col("event_timestamp").isNotNull())
        .groupBy(utc_month("event_timestamp").alias("month"), normalized("interface").alias("interface"))
        .agg(F.count(F.lit(1)).alias("withdrawals"))
    )
    # The window runs over the already aggregated rows: a handful per month.
    return counts.withColumn(
        "share", F.col("withdrawals") / F.sum("withdrawals").over(Window.partitionBy("month"))
    )


WITHDRAWAL_INTERFACE_MIX_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month,
         lower(trim(interface)) AS interface, count(*) AS withdrawals
  FROM withdrawals WHERE event_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT month, interface, withdrawals, withdrawals / sum(withdrawals) OVER (PARTITION BY month) AS share FROM c
"""


def hourly_login_histogram(user_events: DataFrame) -> DataFrame:
    """Logins and distinct users per UTC weekday (1 = Monday) and hour of day."""
    logins = user_events.where(
        (normalized("event_name") == "login") & F.col("event_timestamp").isNotNull()
    )
    return logins.groupBy(
        iso_weekday("event_timestamp").alias("weekday"), utc_hour_of_day("event_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("logins"), F.count_distinct(normalized("user_id")).alias("users"))


HOURLY_LOGIN_HISTOGRAM_SQL = """
SELECT CAST(isodow(timezone('UTC', event_timestamp)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS hour,
       count(*) AS logins, count(DISTINCT lower(trim(user_id))) AS users
FROM user_events
WHERE lower(trim(event_name)) = 'login' AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def approx_distinct_users_per_currency(deposits: DataFrame) -> DataFrame:
    """Distinct depositing accounts per UTC month and currency, estimated with HyperLogLog sketches."""
    rows = deposits.where(
        F.col("user_id").isNotNull() & F.col("currency").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    return rows.groupBy(
        utc_month("event_timestamp").alias("month"), normalized("currency").alias("currency")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg(_counted(normalized("user_id")), HLL_LG_K)).alias("users_approx"))
