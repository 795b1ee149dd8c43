"""Data-quality checks on the published ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.ids import normalized

# A clean account id: 32 lower-case hexadecimal characters.
CLEAN_ID = r"^[0-9a-f]{32}\z"
HEX32 = r"^[0-9a-fA-F]{32}\z"


def user_id_defect(user_id) -> F.Column:
    """Classifies an account id; NULL for clean ids.

    First match wins: null, empty (after trimming spaces), padded (leading or
    trailing white space), upper (32 hex digits with an upper-case letter once
    trimmed), malformed (anything else that is not 32 characters of 0-9a-f).
    """
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    trimmed = F.trim(c)
    return (
        F.when(c.isNull(), "null")
        .when(trimmed == "", "empty")
        .when(c.rlike(r"^\s|\s\z"), "padded")
        .when(trimmed.rlike(HEX32) & trimmed.rlike("[A-F]"), "upper")
        .when(~c.rlike(CLEAN_ID), "malformed")
    )


def user_id_format_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct values per table and kind of account-id defect."""
    parts = [
        df.select(F.lit(name).alias("table_name"), user_id_defect("user_id").alias("defect"), "user_id")
        for name, df in tables.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.where(F.col("defect").isNotNull())
        .groupBy("table_name", "defect")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("distinct_values"))
    )


_DEFECT_SQL = """CASE WHEN user_id IS NULL THEN 'null'
  WHEN trim(user_id) = '' THEN 'empty'
  WHEN regexp_matches(user_id, '^\\s|\\s$') THEN 'padded'
  WHEN regexp_matches(trim(user_id), '^[0-9a-fA-F]{32}$') AND regexp_matches(trim(user_id), '[A-F]') THEN 'upper'
  WHEN NOT regexp_matches(user_id, '^[0-9a-f]{32}$') THEN 'malformed' END"""

USER_ID_FORMAT_AUDIT_SQL = f"""
WITH r AS (
  SELECT 'users' AS table_name, user_id FROM users
  UNION ALL SELECT 'deposits', user_id FROM deposits
  UNION ALL SELECT 'withdrawals', user_id FROM withdrawals
  UNION ALL SELECT 'user_events', user_id FROM user_events),
c AS (SELECT table_name, user_id, {_DEFECT_SQL} AS defect FROM r)
SELECT table_name, defect, count(*) AS rows, count(DISTINCT user_id) AS distinct_values
FROM c WHERE defect IS NOT NULL GROUP BY 1, 2
"""


def orphan_transactions(users: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Deposit and withdrawal rows whose normalised account is not a normalised users id."""
    known = users.select(normalized("user_id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("side"),
            F.col("id").cast("long").alias("id"),
            normalized("user_id").alias("user_id"),
            "event_timestamp",
            "currency",
            "amount",
        ).where(F.col("user_id").isNotNull())

    moved = side(deposits, "deposit").unionByName(side(withdrawals, "withdrawal"))
    # Orphan ids are found on distinct ids first; the transactions are then
    # kept by a semi join on that short list, so the busiest accounts'
    # rows are never shuffled by account.
    orphan_ids = moved.select("user_id").distinct().join(known, "user_id", "left_anti")
    return moved.join(orphan_ids, "user_id", "left_semi").select(
        "side", "id", "user_id", "event_timestamp", "currency", "amount"
    )


ORPHAN_TRANSACTIONS_SQL = """
WITH u AS (SELECT DISTINCT lower(trim(user_id)) AS user_id FROM users WHERE user_id IS NOT NULL),
m AS (SELECT 'deposit' AS side, id::BIGINT AS id, lower(trim(user_id)) AS user_id, event_timestamp, currency, amount FROM deposits
      UNION ALL
      SELECT 'withdrawal', id::BIGINT, lower(trim(user_id)), event_timestamp, currency, amount FROM withdrawals)
SELECT * FROM m WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u)
"""


def duplicate_transaction_ids(deposits: DataFrame) -> DataFrame:
    """Deposit ids on two or more rows, with their number of distinct versions and statuses.

    Rows are first collapsed to distinct full rows with a multiplicity, so the
    per-id step sees each version once however often a load repeated it.
    """
    versions = (
        deposits.where(F.col("id").isNotNull())
        .groupBy(*deposits.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        versions.groupBy(F.col("id").cast("long").alias("id"))
        .agg(
            F.sum("copies").alias("occurrences"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("tx_status")).alias("statuses"),
        )
        .where(F.col("occurrences") >= 2)
    )


DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT id::BIGINT AS id, count(*) AS occurrences,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM deposits d2 WHERE d2.id = d.id)) AS versions,
       coalesce(list_sort(list_distinct(list(tx_status) FILTER (WHERE tx_status IS NOT NULL))), []::VARCHAR[]) AS statuses
FROM deposits d WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


def dedupe_published_deposits(deposits: DataFrame) -> DataFrame:
    """Deposits with exact repeated rows removed; NULLs compare equal."""
    return deposits.distinct().select(
        F.col("id").cast("long").alias("id"), "event_timestamp", "user_id", "amount", "currency", "tx_status"
    )


DEDUPE_PUBLISHED_DEPOSITS_SQL = """
SELECT DISTINCT id::BIGINT AS id, event_timestamp, user_id, amount, currency, tx_status FROM deposits
"""


# Scale factor that makes the median absolute deviation estimate a standard
# deviation for normally distributed data.
MAD_TO_SIGMA = 0.6745
MIN_GROUP = 5
QUANTILE_ACCURACY = 10_000


def deposit_anomaly_scores(deposits: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Scores each deposit by how unusual its amount is for its account and currency.

    The score is a robust z-score of log10(amount): its distance from the
    median of the (account, currency) group in units of the group's median
    absolute deviation.  Large positive scores are unusually large deposits.
    Groups smaller than ``min_group``, zero deviation or non-positive amounts
    give a NULL score.  Group medians come from bounded quantile summaries
    that merge across tasks and are joined back to the rows, so an account
    with many deposits never lands in one task.
    """
    rows = deposits.where(
        F.col("amount").isNotNull() & F.col("user_id").isNotNull() & F.col("currency").isNotNull()
    ).select(
        F.col("id").cast("long").alias("id"),
        normalized("user_id").alias("user_id"),
        normalized("currency").alias("currency"),
        "event_timestamp",
        "amount",
        F.when(F.col("amount") > 0, F.log10(F.col("amount").cast("double"))).alias("_x"),
    )
    keys = ["user_id", "currency"]
    centre = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_deposits"),
        F.percentile_approx("_x", 0.5, QUANTILE_ACCURACY).alias("_median"),
    )
    with_centre = rows.join(centre, keys)
    spread = (
        with_centre.groupBy(*keys)
        .agg(F.percentile_approx(F.abs(F.col("_x") - F.col("_median")), 0.5, QUANTILE_ACCURACY).alias("_mad"))
    )
    score = F.when(
        (F.col("group_deposits") >= min_group) & (F.col("_mad") > 0),
        F.lit(MAD_TO_SIGMA) * (F.col("_x") - F.col("_median")) / F.col("_mad"),
    )
    return with_centre.join(spread, keys).select(
        "id",
        "user_id",
        "currency",
        "event_timestamp",
        "amount",
        "group_deposits",
        F.pow(F.lit(10.0), F.col("_median")).alias("median_amount"),
        score.alias("score"),
    )
