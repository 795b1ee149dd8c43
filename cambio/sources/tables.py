"""Schemas and readers of the published ledger tables and the landed feed.

Tables are stored as one Parquet dataset per name under a folder, e.g.
``<folder>/deposits.parquet``.  Paths may use any Hadoop file system scheme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DECIMAL_AMOUNT = T.DecimalType(38, 18)

# Column order of each ledger feed, as the CSV files and the published tables use it.
DEPOSITS_COLUMNS = ["id", "event_timestamp", "user_id", "amount", "currency", "tx_status"]
WITHDRAWALS_COLUMNS = ["id", "event_timestamp", "user_id", "amount", "interface", "currency", "tx_status"]
USER_EVENTS_COLUMNS = ["id", "event_timestamp", "user_id", "event_name"]
USERS_COLUMNS = ["user_id"]

_TYPES = {
    "id": T.IntegerType(),
    "event_timestamp": T.TimestampType(),
    "user_id": T.StringType(),
    "amount": DECIMAL_AMOUNT,
    "currency": T.StringType(),
    "tx_status": T.StringType(),
    "interface": T.StringType(),
    "event_name": T.StringType(),
}


def _schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


DEPOSITS = _schema(DEPOSITS_COLUMNS)
WITHDRAWALS = _schema(WITHDRAWALS_COLUMNS)
USER_EVENTS = _schema(USER_EVENTS_COLUMNS)
USERS = _schema(USERS_COLUMNS)

# The daily CSV drop, one row per physical line.
LEDGER_LINES = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Feed name in the daily drop -> (published table, typed schema).
FEEDS = {
    "deposits": ("deposits", DEPOSITS),
    "withdrawals": ("withdrawals", WITHDRAWALS),
    "events": ("user_events", USER_EVENTS),
    "users": ("users", USERS),
}

LEDGER_TABLES = ("deposits", "withdrawals", "user_events", "users")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one stored table; the schema comes from the Parquet footers."""
    return spark.read.parquet(table_path(folder, name))


def ledger(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four published ledger tables of a folder, by name."""
    return {name: read_table(spark, folder, name) for name in LEDGER_TABLES}
