"""The daily ledger load: parse the CSV drop, publish typed Parquet, merge corrections.

Publishing writes from the executors; nothing passes through the Python driver.
Paths may be on any Hadoop file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.operators import reconcile, status_history
from cambio.plans.publish import append_to_table, replace_atomically
from cambio.session import scratch_folder
from cambio.sources import ledger_csv
from cambio.sources.tables import FEEDS, read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_lines")


def publish(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a typed dataset as Parquet; ``overwrite`` replaces it, ``append`` adds files.

    A rebalance lets adaptive execution size the output files, so a small
    daily drop does not leave many tiny files behind.
    """
    df.hint("rebalance").write.mode(mode).parquet(path)


def ingest_feed(
    spark: SparkSession,
    ledger_lines: DataFrame,
    feed: str,
    output: str,
    mode: str = "overwrite",
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Parses one feed of the drop and publishes it at ``output``; returns the published rows.

    Permissive mode keeps every data line, with unparsable fields NULL.  Strict
    mode loads no line that fails the schema and no line of a file whose
    header differs from the published column names; those lines are written
    to ``quarantine`` with their reason.
    """
    if not strict:
        publish(ledger_csv.parse_feed(ledger_lines, feed), output, mode)
        return spark.read.parquet(output)
    audit = ledger_csv.file_audit(ledger_lines.where(F.col("feed") == feed))
    bad_files = audit.where(~F.col("header_ok")).select("file_name")
    line_rejects = ledger_csv.strict_rejects(ledger_lines.where(F.col("feed") == feed))
    header_rejects = (
        ledger_csv.data_lines(ledger_lines, feed)
        .join(bad_files, "file_name", "left_semi")
        .select("feed", "file_name", "line_no", F.lit("file header does not match the published columns").alias("reason"))
    )
    rejects = line_rejects.unionByName(header_rejects).dropDuplicates(["file_name", "line_no"])
    if quarantine:
        rejects.write.mode("append").parquet(quarantine)
    kept = (
        ledger_csv.parse_feed(ledger_lines, feed, keep_position=True)
        .join(rejects.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        .drop("file_name", "line_no")
    )
    publish(kept, output, mode)
    return spark.read.parquet(output)


def _published(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    out = scratch_folder(spark, f"ingest-{feed}")
    return ingest_feed(spark, lines(spark, folder), feed, out)


def ingest_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits of the daily drop, parsed and published as typed Parquet."""
    return _published(spark, folder, "deposits")


def ingest_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawals of the daily drop, parsed and published as typed Parquet."""
    return _published(spark, folder, "withdrawals")


def ingest_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Account events of the daily drop, parsed and published as the typed activity table."""
    return _published(spark, folder, "events")


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids of the daily drop, published as the one-column users table."""
    return _published(spark, folder, "users")


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the drop that strict mode refuses, with the reason."""
    out = scratch_folder(spark, "quarantine")
    ledger_csv.strict_rejects(lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ledger_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file of the drop: header conformance, deliveries, data lines and CRLF use."""
    return ledger_csv.file_audit(lines(spark, folder))


def _batch_with_position(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return ledger_csv.parse_feed(lines(spark, folder), feed, keep_position=True)


def append_daily(spark: SparkSession, ledger_lines: DataFrame, feed: str, name: str, path: str) -> DataFrame:
    """The daily incremental load: the parsed rows of one feed added to the published dataset.

    They become new files beside those at ``path``, which stay as they are,
    and every session that reads the table ``name`` sees them.  Nothing is
    merged, so repeats stay.
    """
    append_to_table(spark, ledger_csv.parse_feed(ledger_lines, feed), name, path)
    return spark.table(name)


def transaction_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which status each deposit and withdrawal had on any date."""
    published = {name: read_table(spark, folder, name) for name in ("deposits", "withdrawals")}
    return status_history.transaction_status_history(published, lines(spark, folder))


def merge_batch(
    spark: SparkSession, target: DataFrame, batch: DataFrame, name: str, base: str, set_aside: str | None = None
) -> DataFrame:
    """Upserts a parsed batch into a published table and swaps the table to the result atomically.

    ``batch`` carries ``file_name`` and ``line_no``.  Batch rows without id or
    timestamp are not merged; with ``set_aside`` they are written there.
    """
    if set_aside:
        batch.where(F.col("id").isNull() | F.col("event_timestamp").isNull()).write.mode("append").parquet(set_aside)
    replace_atomically(spark, reconcile.merge_by_id(target, batch), name, base)
    return spark.table(name)


def merge_daily(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    table, _ = FEEDS[feed]
    base = scratch_folder(spark, f"merged-{table}")
    name = f"{table}_{base.rsplit('-', 1)[-1]}"
    return merge_batch(
        spark, read_table(spark, folder, table), _batch_with_position(spark, folder, feed), name, base,
        set_aside=f"{base}-set-aside",
    )


def merge_daily_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of the parsed deposits batch into the published deposits by id, swapped in atomically."""
    return merge_daily(spark, folder, "deposits")


def merge_daily_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of the parsed withdrawals batch into the published withdrawals by id, swapped in atomically."""
    return merge_daily(spark, folder, "withdrawals")


def batch_vs_published_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Which parsed deposits batch rows are new, already published, or conflicting corrections."""
    return reconcile.diff_against_published(
        _batch_with_position(spark, folder, "deposits"), read_table(spark, folder, "deposits")
    )


# DuckDB statements of the parsed feeds over a ``ledger_lines`` view. ---------------------

_TS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|\+00:00)?$"


def _sql_fields(feed: str) -> str:
    return f"""
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(t, '(?:^|,)("[^"]*"|[^,"]*)', 1),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS f
  FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM ledger_lines
        WHERE feed = '{feed}' AND line_no > 1)
  WHERE t <> ''"""


def _sql_typed(name: str, kind: str, i: int) -> str:
    v = f"nullif(f[{i + 1}], '')"
    if kind == "int":
        return f"CASE WHEN regexp_matches({v}, '^-?[0-9]+$') THEN TRY_CAST({v} AS INTEGER) END AS {name}"
    if kind == "ts":
        return (
            f"CASE WHEN regexp_matches({v}, '{_TS}') THEN TRY_CAST(try_strptime("
            f"regexp_extract({v}, '{_TS}', 1) || ' ' || regexp_extract({v}, '{_TS}', 2) || '.' || "
            f"rpad(regexp_extract({v}, '{_TS}', 4), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') AS TIMESTAMP) END AS {name}"
        )
    if kind == "amount":
        return (
            f"CASE WHEN regexp_matches({v}, '^-?[0-9]+(\\.[0-9]+)?$') "
            f"AND length(regexp_extract({v}, '^-?0*([0-9]*)', 1)) <= 20 "
            f"THEN TRY_CAST({v} AS DECIMAL(38,18)) END AS {name}"
        )
    return f"{v} AS {name}"


def _kind(dtype) -> str:
    s = dtype.simpleString()
    return {"int": "int", "timestamp": "ts", "decimal(38,18)": "amount"}.get(s, "str")


def parsed_feed_sql(feed: str) -> str:
    _, schema = FEEDS[feed]
    cols = ",\n  ".join(_sql_typed(f.name, _kind(f.dataType), i) for i, f in enumerate(schema.fields))
    return f"SELECT\n  {cols}\nFROM ({_sql_fields(feed)})"


INGEST_DEPOSITS_SQL = parsed_feed_sql("deposits")
INGEST_WITHDRAWALS_SQL = parsed_feed_sql("withdrawals")
INGEST_USER_EVENTS_SQL = parsed_feed_sql("events")
INGEST_USERS_SQL = parsed_feed_sql("users")


LEDGER_FILE_AUDIT_SQL = """
WITH l AS (SELECT feed, file_name, line_no, regexp_replace(line, '\\r$', '') AS t, suffix(line, chr(13)) AS cr
           FROM ledger_lines)
SELECT any_value(feed) AS feed, file_name,
  coalesce(bool_and(t = CASE feed
      WHEN 'deposits' THEN 'id,event_timestamp,user_id,amount,currency,tx_status'
      WHEN 'withdrawals' THEN 'id,event_timestamp,user_id,amount,interface,currency,tx_status'
      WHEN 'events' THEN 'id,event_timestamp,user_id,event_name'
      WHEN 'users' THEN 'user_id' END) FILTER (WHERE line_no = 1), false) AS header_ok,
  count(*) FILTER (WHERE line_no = 1) AS deliveries,
  count(DISTINCT line_no) FILTER (WHERE line_no > 1 AND t <> '') AS data_lines,
  bool_or(cr) AS crlf
FROM l GROUP BY file_name
"""

STREAMING_INGEST_DEPOSITS_SQL = INGEST_DEPOSITS_SQL.replace(
    "FROM ledger_lines", "FROM (SELECT DISTINCT ON (file_name, line_no) * FROM ledger_lines)"
)

_POSITIONED_DEPOSITS_SQL = INGEST_DEPOSITS_SQL.replace("SELECT\n", "SELECT file_name, line_no,\n", 1)

TRANSACTION_STATUS_HISTORY_SQL = status_history.status_history_sql(
    _POSITIONED_DEPOSITS_SQL, INGEST_WITHDRAWALS_SQL.replace("SELECT\n", "SELECT file_name, line_no,\n", 1)
)

BATCH_VS_PUBLISHED_DIFF_SQL = f"""
WITH b AS (SELECT DISTINCT ON (file_name, line_no) * FROM ({_POSITIONED_DEPOSITS_SQL}) WHERE id IS NOT NULL),
p AS (SELECT * FROM deposits WHERE id IS NOT NULL),
j AS (
  SELECT b.file_name, b.line_no, b.id, p.id AS pid,
    b.event_timestamp IS NOT DISTINCT FROM p.event_timestamp AS s1,
    b.user_id IS NOT DISTINCT FROM p.user_id AS s2,
    b.amount IS NOT DISTINCT FROM p.amount AS s3,
    b.currency IS NOT DISTINCT FROM p.currency AS s4,
    b.tx_status IS NOT DISTINCT FROM p.tx_status AS s5
  FROM b LEFT JOIN p ON b.id = p.id),
g AS (
  SELECT file_name, line_no, id, count(pid) AS m,
    bool_or(s1 AND s2 AND s3 AND s4 AND s5) FILTER (WHERE pid IS NOT NULL) AS same,
    bool_and(NOT s1) FILTER (WHERE pid IS NOT NULL) AS d1, bool_and(NOT s2) FILTER (WHERE pid IS NOT NULL) AS d2,
    bool_and(NOT s3) FILTER (WHERE pid IS NOT NULL) AS d3, bool_and(NOT s4) FILTER (WHERE pid IS NOT NULL) AS d4,
    bool_and(NOT s5) FILTER (WHERE pid IS NOT NULL) AS d5
  FROM j GROUP BY ALL)
SELECT file_name, line_no, id,
  CASE WHEN m = 0 THEN 'new' WHEN same THEN 'same' ELSE 'changed' END AS state,
  CASE WHEN m > 0 AND NOT same THEN list_filter([
      CASE WHEN d1 THEN 'event_timestamp' END, CASE WHEN d2 THEN 'user_id' END, CASE WHEN d3 THEN 'amount' END,
      CASE WHEN d4 THEN 'currency' END, CASE WHEN d5 THEN 'tx_status' END], lambda x: x IS NOT NULL)
    ELSE []::VARCHAR[] END AS changed_columns
FROM g
"""


def _strict_sql(feed: str, n: int, typed: list[tuple[str, str]]) -> str:
    checks = " OR ".join(
        [f"len(f) <> {n}", "list_contains(f, '')"]
        + [f"({_sql_typed(name, kind, i).rsplit(' AS ', 1)[0]}) IS NULL" for i, (name, kind) in enumerate(typed) if kind != "str"]
    )
    return f"SELECT DISTINCT '{feed}' AS feed, file_name, line_no FROM ({_sql_fields(feed)}) WHERE {checks}"


INGEST_QUARANTINE_KEYS_SQL = " UNION ALL ".join(
    _strict_sql(feed, len(schema.fields), [(f.name, _kind(f.dataType)) for f in schema.fields])
    for feed, (_, schema) in FEEDS.items()
)
