"""The report job: the eight fixed ledger questions, each written as one headed CSV file.

The four published datasets are read by path and registered under their
names; every report is computed by Spark and written from an executor, so an
unbounded answer (users without deposits) never passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio.functions.timeparts import utc_text
from cambio.operators import ledger_reports as reports
from cambio.operators.ledger_reports import (
    ACTIVE_USERS_SQL,
    CURRENCIES_DEPOSITED_SQL,
    CURRENCIES_WITHDRAWN_SQL,
    FREQUENT_DEPOSITORS_SQL,
    LAST_LOGIN_SQL,
    LOGIN_COUNT_SQL,
    TOTAL_DEPOSITED_SQL,
    USERS_WITHOUT_DEPOSITS_SQL,
)
from cambio.plans.publish import ensure_folder, register_table, write_single_csv
from cambio.session import scratch_folder
from cambio.sources.tables import LEDGER_TABLES, table_path

REPORT_WRITERS = 4

REPORT_FILES = [
    "first_query.csv",
    "users_with_no_deposits.csv",
    "user_with_more_than_five_deposits.csv",
    "user_last_login.csv",
    "user_login_between_dates.csv",
    "number_of_unique_currencies_deposited_on_a_given_day.csv",
    "number_of_unique_currencies_withdrew_on_a_given_day.csv",
    "total_amount_one_currency_one_day.csv",
]


def as_text(df: DataFrame) -> DataFrame:
    """Every column as report text: plain integers, UTC timestamps, plain decimals, NULL as empty."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            text = utc_text(c)
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cols)


def report_frames(
    tables: dict[str, DataFrame],
    activity_day: dt.date = reports.ACTIVITY_DAY,
    currency_day: dt.date = reports.CURRENCY_DAY,
    currency: str = reports.REPORT_CURRENCY,
    user_id: str = reports.REPORT_USER,
    login_range: tuple[dt.date, dt.date] = reports.LOGIN_RANGE,
    more_than: int = reports.DEPOSIT_THRESHOLD,
) -> dict[str, DataFrame]:
    d, w, e, u = tables["deposits"], tables["withdrawals"], tables["user_events"], tables["users"]
    frames = [
        reports.active_users(d, w, activity_day),
        reports.users_without_deposits(u, d),
        reports.frequent_depositors(d, activity_day, more_than),
        reports.last_login(e, user_id),
        reports.login_count(e, user_id, *login_range),
        reports.currencies_deposited(d, currency_day),
        reports.currencies_withdrawn(w, currency_day),
        reports.total_deposited(d, currency, currency_day),
    ]
    return dict(zip(REPORT_FILES, frames))


def register_views(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Registers each published dataset as a session view under its name, for SQL over the ledger.

    ``paths`` maps deposits, withdrawals, user_events and users to their
    locations; ``spark.sql`` can then query them by name.
    """
    for name in LEDGER_TABLES:
        spark.read.parquet(paths[name]).createOrReplaceTempView(name)
    return {name: spark.table(name) for name in LEDGER_TABLES}


def write_reports(spark: SparkSession, tables: dict[str, DataFrame], output: str, **params) -> dict[str, str]:
    """Writes the eight reports over the four ledger tables; returns the file of each.

    The output folder is created when missing; reports already there are replaced.
    """
    ensure_folder(spark, output)
    written = {name: f"{output.rstrip('/')}/{name}" for name in REPORT_FILES}
    frames = report_frames(tables, **params)
    # The reports are independent Spark jobs; submitting them from a few
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        futures = [pool.submit(write_single_csv, spark, as_text(frames[n]), written[n]) for n in REPORT_FILES]
        for f in futures:
            f.result()
    return written


def run_reports(spark: SparkSession, paths: dict[str, str], output: str, **params) -> dict[str, str]:
    """Reads the published datasets by path, registers them by name and writes the eight reports.

    ``paths`` maps each of deposits, withdrawals, user_events and users to its
    location.  Returns the written file of each report.
    """
    return write_reports(spark, register_views(spark, paths), output, **params)


def report_lines(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """The data lines of written reports: ``file_name`` and ``line``."""
    parts = [
        spark.read.text(path)
        .withColumn("_pos", F.monotonically_increasing_id())
        .where(F.col("_pos") > 0)
        .select(F.lit(file_name).alias("file_name"), F.col("value").alias("line"))
        for file_name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_ledger_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the report job over a folder's tables; returns the data lines written, per file."""
    output = scratch_folder(spark, "reports")
    return report_lines(spark, run_reports(spark, {n: table_path(folder, n) for n in LEDGER_TABLES}, output))


def register_ledger_tables(spark: SparkSession, folder: str, database: str = "default") -> DataFrame:
    """Registers the four published datasets as external tables; returns each table's row count by name.

    Names are qualified with ``database`` so a session view of the same name
    never shadows the table.
    """
    counts = []
    for name in LEDGER_TABLES:
        qualified = f"{database}.{name}"
        register_table(spark, qualified, table_path(folder, name))
        spark.catalog.refreshTable(qualified)
        counts.append(spark.table(qualified).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


REGISTER_LEDGER_TABLES_SQL = """
SELECT 'deposits' AS table_name, count(*) AS row_count FROM deposits
UNION ALL SELECT 'withdrawals', count(*) FROM withdrawals
UNION ALL SELECT 'user_events', count(*) FROM user_events
UNION ALL SELECT 'users', count(*) FROM users
"""


def _ts_text_sql(col: str) -> str:
    return (
        f"strftime({col}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({col}) % 1000000 = 0 THEN '' "
        f"ELSE '.' || lpad(CAST(microsecond({col}) % 1000000 AS VARCHAR), 6, '0') END"
    )


RUN_LEDGER_REPORTS_SQL = f"""
SELECT 'first_query.csv' AS file_name, CAST(qty AS VARCHAR) AS line FROM ({ACTIVE_USERS_SQL})
UNION ALL SELECT 'users_with_no_deposits.csv', coalesce(user_id, '') FROM ({USERS_WITHOUT_DEPOSITS_SQL})
UNION ALL SELECT 'user_with_more_than_five_deposits.csv', coalesce(user_id, '') FROM ({FREQUENT_DEPOSITORS_SQL})
UNION ALL SELECT 'user_last_login.csv', coalesce(user_id, '') || ',' || coalesce({_ts_text_sql("timezone('UTC', last_login_date)")}, '')
  FROM ({LAST_LOGIN_SQL})
UNION ALL SELECT 'user_login_between_dates.csv', CAST(qty AS VARCHAR) FROM ({LOGIN_COUNT_SQL})
UNION ALL SELECT 'number_of_unique_currencies_deposited_on_a_given_day.csv', CAST(qty AS VARCHAR) FROM ({CURRENCIES_DEPOSITED_SQL})
UNION ALL SELECT 'number_of_unique_currencies_withdrew_on_a_given_day.csv', CAST(qty AS VARCHAR) FROM ({CURRENCIES_WITHDRAWN_SQL})
UNION ALL SELECT 'total_amount_one_currency_one_day.csv', coalesce(CAST(total_deposited_amount AS VARCHAR), '')
  FROM ({TOTAL_DEPOSITED_SQL})
"""
