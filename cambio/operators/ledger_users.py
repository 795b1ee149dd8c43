"""Per-account ledger analytics.

Skew note: one market-making account can hold a large share of all rows.
Every plan here first reduces rows to at most one per (account, day) or
(account, month) with a partially aggregated group-by, and only then runs
windows or joins keyed by account, so no task ever holds an account's raw
history.  Range conditions between two tables are joined through explicit
time buckets, never by pairing all rows of an account.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.ids import is_complete, normalized
from cambio.functions.timeparts import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    between_days,
    utc_day,
    utc_month,
    whole_units,
)
from cambio.operators.ledger_reports import DEPOSIT_THRESHOLD, LOGIN_RANGE

DORMANT_AS_OF = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)
DORMANT_DAYS = 90
CONVERSION_DAYS = 7
PASS_THROUGH_HOURS = 24


def last_login_per_user(user_events: DataFrame) -> DataFrame:
    """Latest exact 'login' instant of every user id, as stored."""
    return (
        user_events.where(
            (F.col("event_name") == "login") & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("last_login_date"))
    )


LAST_LOGIN_PER_USER_SQL = """
SELECT user_id, max(event_timestamp) AS last_login_date FROM user_events
WHERE event_name = 'login' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY user_id
"""


def login_counts_per_user(user_events: DataFrame, start=LOGIN_RANGE[0], end=LOGIN_RANGE[1]) -> DataFrame:
    """Login count of every user between two whole UTC days."""
    return (
        user_events.where(
            (F.col("event_name") == "login")
            & F.col("user_id").isNotNull()
            & between_days("event_timestamp", start, end)
        )
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("qty"))
    )


LOGIN_COUNTS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS qty FROM user_events
WHERE event_name = 'login' AND user_id IS NOT NULL
  AND event_timestamp >= TIMESTAMPTZ '{LOGIN_RANGE[0]} 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '{LOGIN_RANGE[1] + dt.timedelta(days=1)} 00:00:00+00'
GROUP BY user_id
"""


def frequent_depositor_entry_day(deposits: DataFrame, more_than: int = DEPOSIT_THRESHOLD) -> DataFrame:
    """First UTC day on which each user's cumulative deposit count exceeds ``more_than``."""
    per_day = (
        deposits.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("user_id", utc_day("event_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_day.withColumn("through", F.sum("n").over(w)).where(F.col("through") > more_than)
    first = cumulative.groupBy("user_id").agg(F.min(F.struct("day", "through")).alias("first"))
    return first.select(
        "user_id", F.col("first.day").alias("first_day"), F.col("first.through").alias("deposits_through_day")
    )


FREQUENT_DEPOSITOR_ENTRY_DAY_SQL = f"""
WITH per_day AS (
  SELECT user_id, CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS n
  FROM deposits WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2),
cum AS (SELECT user_id, day, sum(n) OVER (PARTITION BY user_id ORDER BY day) AS through FROM per_day)
SELECT user_id, min(day) AS first_day, arg_min(through, day)::BIGINT AS deposits_through_day
FROM cum WHERE through > {DEPOSIT_THRESHOLD} GROUP BY user_id
"""


def _ids(df: DataFrame) -> DataFrame:
    return df.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def users_without_activity(
    users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, user_events: DataFrame
) -> DataFrame:
    """Users rows whose exact id occurs in no deposit, withdrawal or event; repeats and NULLs kept."""
    active = _ids(deposits).unionByName(_ids(withdrawals)).unionByName(_ids(user_events)).distinct()
    return users.select("user_id").join(active, "user_id", "left_anti")


USERS_WITHOUT_ACTIVITY_SQL = """
SELECT user_id FROM users u
WHERE NOT EXISTS (SELECT 1 FROM deposits d WHERE d.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM withdrawals w WHERE w.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM user_events e WHERE e.user_id = u.user_id)
"""


def first_deposit_cohorts(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Active depositors per cohort (month of first deposit) and month offset."""

    def months(df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select(normalized("user_id").alias("user_id"), utc_month("event_timestamp").alias("month"))
            .distinct()
        )

    dep_months = months(deposits)
    cohorts = dep_months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    active = dep_months.unionByName(months(withdrawals)).distinct()
    joined = active.join(cohorts, "user_id")
    offset = F.months_between("month", "cohort_month").cast("int")
    return (
        joined.select("cohort_month", offset.alias("month_offset"), "user_id")
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


FIRST_DEPOSIT_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT lower(trim(user_id)) AS user_id,
                  CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month
           FROM deposits WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
     w AS (SELECT DISTINCT lower(trim(user_id)) AS user_id,
                  CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month
           FROM withdrawals WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
     c AS (SELECT user_id, min(month) AS cohort_month FROM d GROUP BY 1),
     a AS (SELECT * FROM d UNION SELECT * FROM w)
SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS month_offset,
       count(DISTINCT a.user_id) AS active_users
FROM a JOIN c USING (user_id)
WHERE month >= cohort_month
GROUP BY 1, 2
"""


def user_activity_profile(
    users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, user_events: DataFrame
) -> DataFrame:
    """One row per normalised account in users with activity span, counts and currencies used.

    Each activity table is read in one grouped pass per account; the money
    tables also carry the account's set of normalised currencies, which is
    bounded by the small currency domain.
    """

    def norm(df: DataFrame) -> DataFrame:
        return df.withColumn("user_id", normalized("user_id")).where(F.col("user_id").isNotNull())

    def money(df: DataFrame, count_name: str, set_name: str) -> DataFrame:
        return norm(df).groupBy("user_id").agg(
            F.min("event_timestamp").alias(f"{set_name}_first"),
            F.max("event_timestamp").alias(f"{set_name}_last"),
            F.count(F.lit(1)).alias(count_name),
            F.collect_set(normalized("currency")).alias(set_name),
        )

    known = norm(users).select("user_id").distinct()
    dep = money(deposits, "deposits", "_d")
    wd = money(withdrawals, "withdrawals", "_w")
    ev = norm(user_events).groupBy("user_id").agg(
        F.min("event_timestamp").alias("_e_first"),
        F.max("event_timestamp").alias("_e_last"),
        F.count(F.when(normalized("event_name") == "login", 1)).alias("logins"),
    )
    out = known.join(dep, "user_id", "left").join(wd, "user_id", "left").join(ev, "user_id", "left")
    empty = F.array().cast("array<string>")
    zero = F.lit(0).cast("long")
    return out.select(
        "user_id",
        F.least("_d_first", "_w_first", "_e_first").alias("first_seen"),
        F.greatest("_d_last", "_w_last", "_e_last").alias("last_seen"),
        F.coalesce("logins", zero).alias("logins"),
        F.coalesce("deposits", zero).alias("deposits"),
        F.coalesce("withdrawals", zero).alias("withdrawals"),
        F.size(F.array_union(F.coalesce("_d", empty), F.coalesce("_w", empty))).cast("long").alias("currencies"),
    )


USER_ACTIVITY_PROFILE_SQL = """
WITH u AS (SELECT DISTINCT lower(trim(user_id)) AS user_id FROM users WHERE user_id IS NOT NULL),
 d AS (SELECT lower(trim(user_id)) AS user_id, event_timestamp, lower(trim(currency)) AS c FROM deposits WHERE user_id IS NOT NULL),
 w AS (SELECT lower(trim(user_id)) AS user_id, event_timestamp, lower(trim(currency)) AS c FROM withdrawals WHERE user_id IS NOT NULL),
 e AS (SELECT lower(trim(user_id)) AS user_id, event_timestamp, lower(trim(event_name)) AS n FROM user_events WHERE user_id IS NOT NULL),
 t AS (SELECT user_id, event_timestamp FROM d UNION ALL SELECT user_id, event_timestamp FROM w
       UNION ALL SELECT user_id, event_timestamp FROM e)
SELECT u.user_id,
  (SELECT min(event_timestamp) FROM t WHERE t.user_id = u.user_id) AS first_seen,
  (SELECT max(event_timestamp) FROM t WHERE t.user_id = u.user_id) AS last_seen,
  (SELECT count(*) FROM e WHERE e.user_id = u.user_id AND n = 'login') AS logins,
  (SELECT count(*) FROM d WHERE d.user_id = u.user_id) AS deposits,
  (SELECT count(*) FROM w WHERE w.user_id = u.user_id) AS withdrawals,
  (SELECT count(DISTINCT c) FROM (SELECT user_id, c FROM d UNION ALL SELECT user_id, c FROM w) x
    WHERE x.user_id = u.user_id) AS currencies
FROM u
"""


def dormant_users(
    users: DataFrame,
    deposits: DataFrame,
    withdrawals: DataFrame,
    user_events: DataFrame,
    as_of: dt.datetime = DORMANT_AS_OF,
    idle_days: int = DORMANT_DAYS,
) -> DataFrame:
    """Known accounts whose latest activity before ``as_of`` is more than ``idle_days`` earlier."""

    def acts(df: DataFrame) -> DataFrame:
        return df.select(normalized("user_id").alias("user_id"), "event_timestamp").where(
            F.col("user_id").isNotNull() & (F.col("event_timestamp") < F.lit(as_of))
        )

    last = (
        acts(deposits)
        .unionByName(acts(withdrawals))
        .unionByName(acts(user_events))
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("last_activity"))
        .where(F.col("last_activity") < F.lit(as_of - dt.timedelta(days=idle_days)))
    )
    known = users.select(normalized("user_id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    idle = whole_units(F.unix_micros(F.lit(as_of)) - F.unix_micros("last_activity"), MICROS_PER_DAY)
    return known.join(last, "user_id").select("user_id", "last_activity", idle.cast("int").alias("days_idle"))


DORMANT_USERS_SQL = f"""
WITH a AS (
  SELECT lower(trim(user_id)) AS user_id, event_timestamp FROM deposits
  UNION ALL SELECT lower(trim(user_id)), event_timestamp FROM withdrawals
  UNION ALL SELECT lower(trim(user_id)), event_timestamp FROM user_events),
l AS (SELECT user_id, max(event_timestamp) AS last_activity FROM a
      WHERE user_id IS NOT NULL AND event_timestamp < TIMESTAMPTZ '{DORMANT_AS_OF:%Y-%m-%d %H:%M:%S}+00'
      GROUP BY 1),
u AS (SELECT DISTINCT lower(trim(user_id)) AS user_id FROM users WHERE user_id IS NOT NULL)
SELECT u.user_id, last_activity,
  CAST(floor((epoch_us(TIMESTAMPTZ '{DORMANT_AS_OF:%Y-%m-%d %H:%M:%S}+00') - epoch_us(last_activity)) / {MICROS_PER_DAY}) AS INTEGER) AS days_idle
FROM u JOIN l USING (user_id)
WHERE last_activity < TIMESTAMPTZ '{DORMANT_AS_OF:%Y-%m-%d %H:%M:%S}+00' - INTERVAL {DORMANT_DAYS} DAY
"""


def login_streaks(user_events: DataFrame) -> DataFrame:
    """Longest run of consecutive UTC login days per normalised account.

    Gaps-and-islands over the distinct login days: within a run, day minus its
    row number is constant.
    """
    days = (
        user_events.where(
            (normalized("event_name") == "login")
            & F.col("user_id").isNotNull()
            & F.col("event_timestamp").isNotNull()
        )
        .select(normalized("user_id").alias("user_id"), utc_day("event_timestamp").alias("day"))
        .distinct()
    )
    rn = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    runs = (
        days.withColumn("island", F.date_sub("day", rn))
        .groupBy("user_id", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min("day").alias("start"))
    )
    best = runs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg_len"), F.col("start"))).alias("best"),
        F.sum("length").alias("login_days"),
    )
    return best.select(
        "user_id",
        (-F.col("best.neg_len")).cast("int").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("login_days").cast("long").alias("login_days"),
    )


LOGIN_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT lower(trim(user_id)) AS user_id, CAST(timezone('UTC', event_timestamp) AS DATE) AS day
           FROM user_events
           WHERE lower(trim(event_name)) = 'login' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
i AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, island, count(*) AS len, min(day) AS start FROM i GROUP BY 1, 2)
SELECT user_id, CAST(max(len) AS INTEGER) AS longest_streak, arg_min(start, (-len, start)) AS streak_start,
       CAST(sum(len) AS BIGINT) AS login_days
FROM r GROUP BY user_id
"""


def login_to_deposit_conversion(
    user_events: DataFrame, deposits: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Per UTC day, users who logged in and how many deposited within ``within_days`` of their first login.

    Deposits are reduced to one (first, last instant) row per account and day.
    Each (account, login day) is matched against the deposit days it can
    reach; a day strictly inside the window always qualifies, and the two edge
    days compare instants.  Every join key is unique per side, so an account
    with many rows never multiplies.
    """
    if within_days < 1:
        raise ValueError("within_days must be at least 1")
    logins = (
        user_events.where(
            (normalized("event_name") == "login")
            & F.col("user_id").isNotNull()
            & F.col("event_timestamp").isNotNull()
        )
        .groupBy(normalized("user_id").alias("user_id"), utc_day("event_timestamp").alias("day"))
        .agg(F.min("event_timestamp").alias("first_login"))
    )
    dep_days = (
        deposits.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(normalized("user_id").alias("user_id"), utc_day("event_timestamp").alias("dep_day"))
        .agg(F.min("event_timestamp").alias("dep_first"), F.max("event_timestamp").alias("dep_last"))
    )
    reach = logins.select(
        "user_id",
        "day",
        "first_login",
        F.explode(F.sequence(F.lit(0), F.lit(within_days))).alias("offset"),
    ).withColumn("dep_day", F.date_add("day", F.col("offset")))
    limit = F.col("first_login") + F.expr(f"INTERVAL {within_days} DAYS")
    hit = (
        reach.join(dep_days, ["user_id", "dep_day"])
        .where(
            ((F.col("offset") > 0) & (F.col("offset") < within_days))
            | ((F.col("offset") == 0) & (F.col("dep_last") >= F.col("first_login")))
            | ((F.col("offset") == within_days) & (F.col("dep_first") <= limit))
        )
        .select("user_id", "day")
        .distinct()
        .withColumn("converted", F.lit(1))
    )
    return (
        logins.join(hit, ["user_id", "day"], "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("login_users"), F.count("converted").alias("converted"))
    )


LOGIN_TO_DEPOSIT_CONVERSION_SQL = f"""
WITH l AS (SELECT lower(trim(user_id)) AS user_id, CAST(timezone('UTC', event_timestamp) AS DATE) AS day,
                  min(event_timestamp) AS first_login
           FROM user_events
           WHERE lower(trim(event_name)) = 'login' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
           GROUP BY 1, 2),
d AS (SELECT lower(trim(user_id)) AS user_id, event_timestamp FROM deposits
      WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT day, count(*) AS login_users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = l.user_id
            AND d.event_timestamp >= l.first_login
            AND d.event_timestamp <= l.first_login + INTERVAL {CONVERSION_DAYS} DAY)) AS converted
FROM l GROUP BY day
"""


def withdrawal_before_deposit(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Completed (user, currency) pairs whose first withdrawal precedes any deposit of that currency."""

    def firsts(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(
                is_complete("tx_status")
                & F.col("user_id").isNotNull()
                & F.col("currency").isNotNull()
                & F.col("event_timestamp").isNotNull()
            )
            .groupBy(normalized("user_id").alias("user_id"), normalized("currency").alias("currency"))
            .agg(F.min("event_timestamp").alias(name))
        )

    w = firsts(withdrawals, "first_withdrawal")
    d = firsts(deposits, "first_deposit")
    return w.join(d, ["user_id", "currency"], "left").where(
        F.col("first_deposit").isNull() | (F.col("first_withdrawal") < F.col("first_deposit"))
    )


WITHDRAWAL_BEFORE_DEPOSIT_SQL = """
WITH w AS (SELECT lower(trim(user_id)) AS user_id, lower(trim(currency)) AS currency, min(event_timestamp) AS first_withdrawal
           FROM withdrawals WHERE lower(trim(tx_status)) = 'complete' AND user_id IS NOT NULL
             AND currency IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2),
d AS (SELECT lower(trim(user_id)) AS user_id, lower(trim(currency)) AS currency, min(event_timestamp) AS first_deposit
      FROM deposits WHERE lower(trim(tx_status)) = 'complete' AND user_id IS NOT NULL
        AND currency IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT w.user_id, w.currency, first_withdrawal, first_deposit
FROM w LEFT JOIN d USING (user_id, currency)
WHERE first_deposit IS NULL OR first_withdrawal < first_deposit
"""


def rapid_deposit_withdrawal(
    deposits: DataFrame, withdrawals: DataFrame, within_hours: int = PASS_THROUGH_HOURS, bucket_hours: int = 6
) -> DataFrame:
    """Deposit/withdrawal pairs of one account and currency at most ``within_hours`` apart.

    A range join done as an equi-join on (user, currency, time bucket of
    ``bucket_hours``): each withdrawal is offered to the buckets that can hold
    a deposit it pairs with, about within_hours / bucket_hours + 1 copies, and
    only deposits in those buckets are compared, so candidate pairs stay close
    to the true pairs even for the busiest account.
    """
    bucket = bucket_hours * MICROS_PER_HOUR
    window = within_hours * MICROS_PER_HOUR

    def clean(df: DataFrame) -> DataFrame:
        return (
            df.where(
                is_complete("tx_status")
                & F.col("id").isNotNull()
                & F.col("user_id").isNotNull()
                & F.col("currency").isNotNull()
                & F.col("event_timestamp").isNotNull()
            )
            .distinct()
            .select(
                F.col("id").cast("long").alias("id"),
                normalized("user_id").alias("user_id"),
                normalized("currency").alias("currency"),
                "event_timestamp",
                "amount",
            )
        )

    def bucket_of(micros) -> Column:
        return whole_units(micros, bucket)

    d = clean(deposits).select(
        F.col("id").alias("deposit_id"),
        "user_id",
        "currency",
        F.col("event_timestamp").alias("d_ts"),
        F.col("amount").alias("deposit_amount"),
        bucket_of(F.unix_micros("event_timestamp")).alias("bucket"),
    )
    w_us = F.unix_micros("event_timestamp")
    w = clean(withdrawals).select(
        F.col("id").alias("withdrawal_id"),
        "user_id",
        "currency",
        F.col("event_timestamp").alias("w_ts"),
        F.col("amount").alias("withdrawal_amount"),
        F.explode(F.sequence(bucket_of(w_us - F.lit(window)), bucket_of(w_us))).alias("bucket"),
    )
    gap = whole_units(F.unix_micros("w_ts") - F.unix_micros("d_ts"), MICROS_PER_SECOND)
    return (
        d.join(w, ["user_id", "currency", "bucket"])
        .where(
            (F.col("w_ts") >= F.col("d_ts"))
            & (F.unix_micros("w_ts") - F.unix_micros("d_ts") <= F.lit(window))
        )
        .select(
            "deposit_id",
            "withdrawal_id",
            "user_id",
            "currency",
            "deposit_amount",
            "withdrawal_amount",
            gap.cast("long").alias("gap_seconds"),
        )
    )


RAPID_DEPOSIT_WITHDRAWAL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM deposits WHERE lower(trim(tx_status)) = 'complete' AND id IS NOT NULL
             AND user_id IS NOT NULL AND currency IS NOT NULL AND event_timestamp IS NOT NULL),
w AS (SELECT DISTINCT * FROM withdrawals WHERE lower(trim(tx_status)) = 'complete' AND id IS NOT NULL
        AND user_id IS NOT NULL AND currency IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT d.id::BIGINT AS deposit_id, w.id::BIGINT AS withdrawal_id, lower(trim(d.user_id)) AS user_id,
       lower(trim(d.currency)) AS currency, d.amount AS deposit_amount, w.amount AS withdrawal_amount,
       CAST(floor((epoch_us(w.event_timestamp) - epoch_us(d.event_timestamp)) / 1000000) AS BIGINT) AS gap_seconds
FROM d JOIN w ON lower(trim(d.user_id)) = lower(trim(w.user_id)) AND lower(trim(d.currency)) = lower(trim(w.currency))
 AND w.event_timestamp >= d.event_timestamp
 AND epoch_us(w.event_timestamp) - epoch_us(d.event_timestamp) <= {PASS_THROUGH_HOURS * MICROS_PER_HOUR}
"""


def top_depositors_monthly(deposits: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most deposits per UTC month, ties by user id.

    The rank filter lets Spark keep only the top ``k`` rows per month in each
    task before the shuffle (a partial window group limit).
    """
    counts = (
        deposits.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(utc_month("event_timestamp").alias("month"), normalized("user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("deposits"))
    )
    w = Window.partitionBy("month").orderBy(F.col("deposits").desc(), F.col("user_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "user_id", "deposits")
    )


TOP_DEPOSITORS_MONTHLY_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month,
                  lower(trim(user_id)) AS user_id, count(*) AS deposits
           FROM deposits WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY deposits DESC, user_id ASC) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, user_id, deposits FROM r WHERE rank <= 100
"""


def top_deposits_per_currency(deposits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct deposits of each normalised currency.

    Exact repeats are collapsed only among the candidates: a dense rank over
    every column gives equal rows equal ranks, Spark keeps the top ``k`` ranks
    per currency in each task before shuffling, and the few survivors are
    de-duplicated.  The full table is never shuffled for de-duplication.
    """
    rows = deposits.where(F.col("amount").isNotNull() & F.col("currency").isNotNull()).select(
        normalized("currency").alias("currency"),
        F.col("id").cast("long").alias("id"),
        "user_id",
        "event_timestamp",
        "amount",
        "tx_status",
        F.col("currency").alias("raw_currency"),
    )
    order = [
        F.col("amount").desc(),
        F.col("id").asc_nulls_last(),
        F.col("event_timestamp").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("tx_status").asc_nulls_last(),
        F.col("raw_currency").asc_nulls_last(),
    ]
    candidates = (
        rows.withColumn("dr", F.dense_rank().over(Window.partitionBy("currency").orderBy(*order)))
        .where(F.col("dr") <= k)
        .drop("dr")
        .distinct()
    )
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("currency").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "currency", F.col("rank").cast("int").alias("rank"), "id", "user_id", "event_timestamp", "amount", "tx_status"
    )


TOP_DEPOSITS_PER_CURRENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM deposits WHERE amount IS NOT NULL AND currency IS NOT NULL),
r AS (SELECT lower(trim(currency)) AS currency, id::BIGINT AS id, user_id, event_timestamp, amount, tx_status,
             row_number() OVER (PARTITION BY lower(trim(currency))
                                ORDER BY amount DESC, id ASC NULLS LAST, event_timestamp, user_id, tx_status, currency) AS rank
      FROM d)
SELECT currency, CAST(rank AS INTEGER) AS rank, id, user_id, event_timestamp, amount, tx_status FROM r WHERE rank <= 10
"""


def heavy_hitter_accounts(deposits: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Accounts holding at least ``share`` of all deposits rows with an account.

    One pass keeps a sketch of at most ``tracked`` accounts per task.  Its
    counts are never too low, and too high by at most 3.5 / ``tracked`` of all
    rows; with no more accounts than that they are exact.
    """
    rows = deposits.where(F.col("user_id").isNotNull()).select(normalized("user_id").alias("user_id"))
    # No more accounts than this can reach the share, even with counts that are too high.
    most = min(tracked, math.ceil(1 / max(share - 3.5 / tracked, 1 / tracked)))
    sketch = rows.agg(F.expr(f"approx_top_k(user_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        sketch.select("total", F.inline("top"))
        .where(F.col("count") >= F.lit(share) * F.col("total"))
        .select(F.col("item").alias("user_id"), F.col("count").alias("count_approx"))
    )


HEAVY_HITTER_ACCOUNTS_SQL = """
WITH r AS (SELECT lower(trim(user_id)) AS user_id FROM deposits WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS count_approx FROM r GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)
"""
