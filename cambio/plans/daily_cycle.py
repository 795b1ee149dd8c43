"""The daily ledger job: load a day's delivered files into the ledger, then refresh the reports.

Files lie in one landing folder per feed (``deposits``, ``withdrawals``,
``events``, ``users``) and carry their day as yyyyMMdd in their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.operators import ledger_reports
from cambio.plans.publish import ensure_folder, register_table
from cambio.plans.reports import write_reports
from cambio.sources.tables import FEEDS
from cambio.streaming import jobs


def load_day(spark: SparkSession, landing: str, ledger: str, checkpoint: str, day: dt.date) -> None:
    """Adds the rows of the day's delivered files to the datasets ``<ledger>/<table>``.

    Rows are added to those that a dataset already has.  Every file is loaded once: a repeated run adds only files that have
    arrived since.  Files of other days, or without a day, are left alone.
    """
    for feed in FEEDS:
        ensure_folder(spark, f"{landing}/{feed}")
    running = [
        jobs.start_file_loader(
            spark, f"{landing}/{feed}", f"{ledger}/{table}", f"{checkpoint}/{feed}-{day:%Y%m%d}",
            trigger=None, feed=feed, named=f"*{day:%Y%m%d}*",
        )
        for feed, (table, _) in FEEDS.items()
    ]
    for query in running:
        query.awaitTermination()


def ledger_tables(spark: SparkSession, ledger: str, database: str = "default") -> dict[str, DataFrame]:
    """The ledger's tables as they now stand, registered in ``database`` so that every session reads them by name."""
    for table, schema in FEEDS.values():
        ensure_folder(spark, f"{ledger}/{table}")
        register_table(spark, f"{database}.{table}", f"{ledger}/{table}", schema=schema)
        spark.catalog.refreshTable(f"{database}.{table}")
    return {table: spark.table(f"{database}.{table}") for table, _ in FEEDS.values()}


def most_frequent_login(events: DataFrame) -> str | None:
    """The account with the most logins, the least of several; None if nobody has logged in."""
    logins = events.where("event_name = 'login' AND user_id IS NOT NULL").groupBy("user_id").count()
    first = logins.orderBy(F.col("count").desc(), "user_id").first()
    return first and first.user_id


def run_day(
    spark: SparkSession,
    landing: str,
    ledger: str,
    output: str,
    checkpoint: str,
    day: dt.date,
    user_id: str,
    currency: str = ledger_reports.REPORT_CURRENCY,
    login_start: dt.date = ledger_reports.LOGIN_RANGE[0],
    database: str = "default",
) -> dict[str, str]:
    """Loads the day's files and answers the eight ledger questions for that day.

    The report files in ``output`` replace those of the run before.  Returns
    the file of each report.
    """
    load_day(spark, landing, ledger, checkpoint, day)
    return write_reports(
        spark, ledger_tables(spark, ledger, database), output, activity_day=day, currency_day=day,
        currency=currency, user_id=user_id, login_range=(login_start, day),
    )
