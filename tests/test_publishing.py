"""Reconciling a daily batch with published tables, and the report and catalog jobs.

The hand-built transactions and accounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from cambio.operators import reconcile
from cambio.plans import ingest, publish, reports
from cambio.sources.tables import DEPOSITS

T0 = dt.datetime(2021, 7, 1, 10, 0, 0)
BATCH = "file_name string, line_no long, id int, event_timestamp timestamp, user_id string, amount decimal(38,18), currency string, tx_status string"
TARGET = "id long, event_timestamp timestamp, user_id string, amount decimal(38,18), currency string, tx_status string"


def _row(i, status="complete", user="u", amount="1.5", ts=T0):
    return (i, ts, user, Decimal(amount), "mxn", status)


def test_merge_replaces_corrections_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [_row(1, "pending"), _row(1, "complete"), _row(2), _row(2), _row(None), _row(None), _row(3, "pending")], TARGET
    )
    source = spark.createDataFrame(
        [
            ("a.csv", 2, *_row(3, "failed")),
            ("b.csv", 2, *_row(3, "complete")),  # greatest (file_name, line_no) wins
            ("a.csv", 3, *_row(4)),
            ("a.csv", 4, *_row(5, ts=None)),  # no timestamp: set aside
            ("a.csv", 5, *_row(None)),
        ],
        BATCH,
    )
    merged = reconcile.merge_by_id(target, source)
    got = sorted((r.id or 0, r.tx_status) for r in merged.collect())
    assert got == [(0, "complete"), (0, "complete"), (1, "complete"), (2, "complete"), (3, "complete"), (4, "complete")]
    again = reconcile.merge_by_id(merged, source)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_diff_states_and_changed_columns(spark):
    published = spark.createDataFrame([_row(1), _row(2, user="v"), _row(2, user="w")], TARGET)
    batch = spark.createDataFrame(
        [
            ("a.csv", 2, *_row(1)),  # same
            ("a.csv", 3, *_row(2, user="x", amount="2.0")),  # changed against both versions
            ("a.csv", 3, *_row(2, user="x", amount="2.0")),  # the same line delivered twice
            ("a.csv", 4, *_row(9)),  # new
            ("a.csv", 5, *_row(None)),  # no id: not listed
        ],
        BATCH,
    )
    got = {r.line_no: (r.state, r.changed_columns) for r in reconcile.diff_against_published(batch, published).collect()}
    assert got == {2: ("same", []), 3: ("changed", ["user_id", "amount"]), 4: ("new", [])}


def test_daily_append_adds_files_that_other_sessions_see(spark, scratch):
    path = os.path.join(scratch, "published-deposits")
    spark.createDataFrame([_row(1), _row(1), _row(2**40)], TARGET).coalesce(1).write.parquet(path)
    before = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")}
    publish.register_table(spark, "default.deposits_published", path)
    lines = [("deposits", "d.csv", i, text) for i, text in enumerate(["id", "1,2021-07-01 00:00:00,a,1.5,mxn,failed", "x"], 1)]
    drop = spark.createDataFrame(lines + lines[1:2], "feed string, file_name string, line_no long, line string")
    found = ingest.append_daily(spark, drop, "deposits", "default.deposits_published", path)
    assert dict(found.dtypes)["id"] == "bigint"
    ids = [r.id for r in spark.newSession().table("default.deposits_published").collect()]
    assert sorted(ids, key=str) == [1, 1, 1, 1, 2**40, None]
    assert all(os.path.getmtime(os.path.join(path, f)) == at for f, at in before.items())


def test_register_and_refresh_after_append(spark, scratch):
    path = os.path.join(scratch, "published-users")
    spark.createDataFrame([("a",), ("b",)], "user_id string").write.parquet(path)
    publish.register_table(spark, "default.users_test", path)
    assert spark.table("default.users_test").count() == 2
    publish.append_to_table(spark, spark.createDataFrame([("c",)], "user_id string"), "default.users_test", path)
    assert spark.table("default.users_test").count() == 3


def test_atomic_replace_switches_readers(spark, scratch):
    base = os.path.join(scratch, "versions")
    publish.replace_atomically(spark, spark.createDataFrame([(1,)], "x int"), "default.versioned_test", base)
    publish.replace_atomically(spark, spark.createDataFrame([(2,), (3,)], "x int"), "default.versioned_test", base)
    assert sorted(r.x for r in spark.table("default.versioned_test").collect()) == [2, 3]


def test_report_files(spark, scratch, medium):
    output = os.path.join(scratch, "reports-out", "nested")
    paths = {n: f"{medium}/{n}.parquet" for n in ("deposits", "withdrawals", "user_events", "users")}
    written = reports.run_reports(spark, paths, output, currency="zzz")
    # the local file system keeps hidden checksum files next to each file
    assert sorted(f for f in os.listdir(output) if not f.startswith(".")) == sorted(reports.REPORT_FILES)
    with open(written["total_amount_one_currency_one_day.csv"]) as fh:
        assert fh.read() == "total_deposited_amount\n\n"
    with open(written["user_last_login.csv"]) as fh:
        assert fh.read() == "user_id,last_login_date\n"
    with open(written["first_query.csv"]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "qty" and len(lines) == 2 and lines[1].isdigit()
    with open(written["users_with_no_deposits.csv"]) as fh:
        assert len(fh.read().splitlines()) - 1 == reports.reports.users_without_deposits(
            spark.read.parquet(paths["users"]), spark.read.parquet(paths["deposits"])
        ).count()


def test_report_text_formats(spark):
    df = spark.createDataFrame(
        [(3, dt.datetime(2024, 1, 2, 3, 4, 5), Decimal("0")), (4, dt.datetime(2024, 1, 2, 3, 4, 5, 600), None)],
        "n long, t timestamp, a decimal(38,18)",
    )
    got = [tuple(r) for r in reports.as_text(df).collect()]
    assert got == [("3", "2024-01-02 03:04:05", "0.000000000000000000"), ("4", "2024-01-02 03:04:05.000600", "")]


def test_registered_counts(spark, medium):
    counts = {r.table_name: r.row_count for r in reports.register_ledger_tables(spark, medium).collect()}
    for name, n in counts.items():
        assert n == spark.read.parquet(f"{medium}/{name}.parquet").count()
    assert set(counts) == {"deposits", "withdrawals", "user_events", "users"}


def test_views_answer_sql_by_name(spark, medium):
    paths = {n: f"{medium}/{n}.parquet" for n in ("deposits", "withdrawals", "user_events", "users")}
    reports.register_views(spark, paths)
    n = spark.sql("SELECT count(*) AS n FROM deposits WHERE event_timestamp < :end", args={"end": dt.datetime(2021, 1, 1)}).first().n
    assert n == spark.read.parquet(paths["deposits"]).where("event_timestamp < timestamp'2021-01-01'").count()
