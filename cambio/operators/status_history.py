"""Which status each transaction had on any date, from published rows and the corrections delivered since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.sources.ledger_csv import parse_feed

PENDING = "pending"
FEED_KINDS = {"deposits": "deposit", "withdrawals": "withdrawal"}


def _opening(published: DataFrame) -> DataFrame:
    """One status per id: the greatest that is not pending, if there is one."""
    settled = F.max(F.when(F.col("tx_status") != PENDING, F.col("tx_status")))
    status = F.coalesce(settled, F.max("tx_status"))
    return published.where("id IS NOT NULL").groupBy(F.col("id").cast("long").alias("id")).agg(status.alias("tx_status"))


def _delivered(ledger_lines: DataFrame, feed: str) -> DataFrame:
    """The status of each id after each date on which files bring rows for it."""
    day = F.try_to_date(F.regexp_extract("file_name", "[0-9]{8}", 0), "yyyyMMdd")
    rows = parse_feed(ledger_lines, feed, keep_position=True).withColumn("day", day)
    rows = rows.where("id IS NOT NULL AND event_timestamp IS NOT NULL AND day IS NOT NULL")
    # A NULL status is a status too, so the last row is taken whole.
    last = F.max(F.struct("file_name", "line_no", "tx_status")).alias("last")
    return rows.groupBy(F.col("id").cast("long").alias("id"), "day").agg(last).select("id", "day", "last.tx_status")


def transaction_status_history(published: dict[str, DataFrame], ledger_lines: DataFrame) -> DataFrame:
    """One row per transaction and period of unchanged status.

    ``published`` holds the tables ``deposits`` and ``withdrawals``.  A period
    without ``valid_from`` begins with the published status; one without
    ``valid_to`` lasts.  Join on ``valid_from <= date < valid_to``, each bound
    open if NULL, to see the ledger as it stood on a date.
    """
    parts = [
        part.select(F.lit(kind).alias("kind"), "id", "day", "tx_status")
        for feed, kind in FEED_KINDS.items()
        for part in (_opening(published[feed]).withColumn("day", F.lit(None).cast("date")), _delivered(ledger_lines, feed))
    ]
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part)
    order = Window.partitionBy("kind", "id").orderBy(F.col("day").asc_nulls_first())
    same = (F.row_number().over(order) > 1) & F.lag("tx_status").over(order).eqNullSafe(F.col("tx_status"))
    changes = known.withColumn("same", same).where("NOT same")
    return changes.select("kind", "id", F.col("day").alias("valid_from"), F.lead("day").over(order).alias("valid_to"), "tx_status")


def _history_sql(kind: str, table: str, typed: str) -> str:
    return f"""
SELECT '{kind}' AS kind, id::BIGINT AS id, DATE '0001-01-01' AS day,
       coalesce(max(tx_status) FILTER (WHERE tx_status <> 'pending'), max(tx_status)) AS tx_status
FROM {table} WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT '{kind}', id, day, first(tx_status ORDER BY file_name DESC, line_no DESC)
FROM (SELECT *, try_strptime(regexp_extract(file_name, '[0-9]{{8}}'), '%Y%m%d')::DATE AS day FROM ({typed}))
WHERE id IS NOT NULL AND event_timestamp IS NOT NULL AND day IS NOT NULL GROUP BY id, day"""


def status_history_sql(typed_deposits: str, typed_withdrawals: str) -> str:
    """The same history as one statement over typed rows that carry ``file_name`` and ``line_no``."""
    return f"""
WITH k AS ({_history_sql("deposit", "deposits", typed_deposits)}
UNION ALL {_history_sql("withdrawal", "withdrawals", typed_withdrawals)}),
c AS (SELECT *, row_number() OVER w > 1 AND lag(tx_status) OVER w IS NOT DISTINCT FROM tx_status AS same
      FROM k WINDOW w AS (PARTITION BY kind, id ORDER BY day))
SELECT kind, id, nullif(day, DATE '0001-01-01') AS valid_from, lead(day) OVER (PARTITION BY kind, id ORDER BY day) AS valid_to, tx_status
FROM c WHERE NOT same
"""
