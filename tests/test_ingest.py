"""Parsing of the daily CSV drop.

The hand-written CSV lines below, including the deliberately broken ones, are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from cambio.plans import ingest
from cambio.sources import ledger_csv
from tests.oracle import assert_same_rows

CASES = [
    ("deposits", ingest.INGEST_DEPOSITS_SQL),
    ("withdrawals", ingest.INGEST_WITHDRAWALS_SQL),
    ("events", ingest.INGEST_USER_EVENTS_SQL),
    ("users", ingest.INGEST_USERS_SQL),
]


@pytest.mark.parametrize("feed, sql", CASES, ids=[c[0] for c in CASES])
def test_parsed_feeds_match_duckdb(spark, medium, feed, sql):
    assert_same_rows(ledger_csv.parse_feed(ingest.lines(spark, medium), feed), medium, sql)


@pytest.mark.parametrize("feed, sql", CASES, ids=[c[0] for c in CASES])
def test_parsed_feeds_match_duckdb_on_odd_rows(spark, odd, feed, sql):
    assert_same_rows(ledger_csv.parse_feed(ingest.lines(spark, odd), feed), odd, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")


def test_field_rules(spark):
    header = "created_at,user,amt,cur,status,id"  # other names: still bound by position
    rows = [
        ("deposits", "d.csv", 1, header),
        ("deposits", "d.csv", 2, '2147483648,2021-07-01 10:00:00,u1,abc,mxn,complete'),
        ("deposits", "d.csv", 3, '7,2021-02-30 10:00:00,u2,0.0000000000000000015,"BTC",pending\r'),
        ("deposits", "d.csv", 4, '8,2021-07-01T10:00:00.5Z,u3,"1,250.00",mxn'),
        ("deposits", "d.csv", 5, "9,2021-07-01 10:00:00+00:00, u4 ,123456789012345678901,usd,failed,extra"),
        ("deposits", "d.csv", 6, "\r"),
        ("deposits", "d.csv", 7, "10,07/01/2021 10:15:00,,-5,,"),
    ]
    got = {r.line_no: r for r in ledger_csv.parse_feed(_lines(spark, rows), "deposits", keep_position=True).collect()}
    assert sorted(got) == [2, 3, 4, 5, 7]
    assert got[2].id is None and got[2].amount is None and got[2].event_timestamp == dt.datetime(2021, 7, 1, 10)
    assert got[3].event_timestamp is None and got[3].amount == Decimal("2E-18") and got[3].currency == "BTC"
    assert got[3].tx_status == "pending"
    assert got[4].event_timestamp == dt.datetime(2021, 7, 1, 10, 0, 0, 500000) and got[4].amount is None
    assert got[4].tx_status is None
    assert got[5].user_id == " u4 " and got[5].amount is None and got[5].tx_status == "failed"
    assert got[7].event_timestamp is None and got[7].user_id is None and got[7].amount == Decimal("-5")


def test_tiny_amounts_sum_exactly(spark):
    rows = [("deposits", "d.csv", 1, "h")] + [
        ("deposits", "d.csv", i, f"{i},2021-07-01 00:00:00,u,0.000000000000000001,mxn,complete") for i in (2, 3)
    ]
    total = ledger_csv.parse_feed(_lines(spark, rows), "deposits").agg({"amount": "sum"}).first()[0]
    assert total == Decimal("0.000000000000000002")


def test_strict_rejects_and_file_audit(spark):
    rows = [
        ("users", "u.csv", 1, "user_id\r"),
        ("users", "u.csv", 2, "abc\r"),
        ("users", "u.csv", 3, "\r"),
        ("users", "u.csv", 4, "a,b\r"),
        ("deposits", "d.csv", 1, "id,event_timestamp,user_id,amount,currency,tx_status"),
        ("deposits", "d.csv", 1, "id,event_timestamp,user_id,amount,currency,tx_status"),
        ("deposits", "d.csv", 2, "1,2021-07-01 00:00:00,u,1.5,mxn,complete"),
        ("deposits", "d.csv", 2, "1,2021-07-01 00:00:00,u,1.5,mxn,complete"),
        ("deposits", "d.csv", 3, "2,2021-07-01 00:00:00,,1.5,mxn,complete"),
        ("deposits", "d.csv", 4, "3,bad,u,1.5,mxn,complete"),
    ]
    df = _lines(spark, rows)
    rejects = {(r.file_name, r.line_no) for r in ledger_csv.strict_rejects(df).collect()}
    assert rejects == {("u.csv", 4), ("d.csv", 3), ("d.csv", 4)}
    audit = {r.file_name: r for r in ledger_csv.file_audit(df).collect()}
    assert audit["u.csv"].header_ok and audit["u.csv"].crlf and audit["u.csv"].data_lines == 2
    assert audit["d.csv"].deliveries == 2 and audit["d.csv"].data_lines == 3 and not audit["d.csv"].crlf


def test_publish_overwrite_and_append(spark, scratch):
    rows = [("users", "u.csv", 1, "user_id"), ("users", "u.csv", 2, "a"), ("users", "u.csv", 3, "b")]
    out = f"{scratch}/users-publish"
    df = _lines(spark, rows)
    assert ingest.ingest_feed(spark, df, "users", out).count() == 2
    assert ingest.ingest_feed(spark, df, "users", out).count() == 2
    assert ingest.ingest_feed(spark, df, "users", out, mode="append").count() == 4


def test_strict_mode_loads_no_rejected_line(spark, scratch):
    rows = [
        ("deposits", "d.csv", 1, "id,event_timestamp,user_id,amount,currency,tx_status"),
        ("deposits", "d.csv", 2, "1,2021-07-01 00:00:00,u,1.5,mxn,complete"),
        ("deposits", "d.csv", 3, "x,2021-07-01 00:00:00,u,1.5,mxn,complete"),
        ("deposits", "e.csv", 1, "ID,ts,user,amount,currency,status"),
        ("deposits", "e.csv", 2, "4,2021-07-01 00:00:00,u,1.5,mxn,complete"),
    ]
    out, q = f"{scratch}/strict-out", f"{scratch}/strict-quarantine"
    published = ingest.ingest_feed(spark, _lines(spark, rows), "deposits", out, strict=True, quarantine=q)
    assert [r.id for r in published.collect()] == [1]
    assert {(r.file_name, r.line_no) for r in spark.read.parquet(q).collect()} == {("d.csv", 3), ("e.csv", 2)}


def test_csv_files_round_trip_to_landed_lines(spark, scratch, medium):
    """Writing the drop's lines to files and reading them back gives the same rows and numbers."""
    import os
    import uuid

    from pyspark.sql import functions as F

    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    lines = ingest.lines(spark, medium).where(F.col("feed") == "withdrawals").dropDuplicates(["file_name", "line_no"])
    want = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    for name in {w[0] for w in want}:
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("".join(line + "\n" for f, _, line in want if f == name))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in ledger_csv.landed_lines(spark, folder, "withdrawals").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_keys_match_duckdb(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = ingest.ingest_quarantine(spark, folder).select("feed", "file_name", "line_no")
    assert_same_rows(got, folder, ingest.INGEST_QUARANTINE_KEYS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_takes_batch_rows_and_keeps_single_versions(spark, data_root, scale):
    """Ids in the batch take its last row; ids only published, with one version, keep it."""
    from pyspark.sql import functions as F

    folder = f"{data_root}/{scale}"
    merged = ingest.merge_daily_deposits(spark, folder)
    assert merged.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1").count() == 0
    batch = ledger_csv.parse_feed(ingest.lines(spark, folder), "deposits", keep_position=True).where(
        F.col("id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    last = batch.groupBy("id").agg(F.max_by(F.struct(*[c for c in batch.columns if c not in ("file_name", "line_no")]), F.struct("file_name", "line_no")).alias("r")).select("r.*")
    want_batch = last.select(F.col("id").cast("long").alias("id"), "event_timestamp", "user_id", "amount", "currency", "tx_status")
    got_batch = merged.join(want_batch.select("id"), "id", "left_semi")
    assert sorted(map(tuple, got_batch.collect()), key=repr) == sorted(map(tuple, want_batch.collect()), key=repr)
    published = spark.read.parquet(f"{folder}/deposits.parquet").where(F.col("id").isNotNull())
    single = published.distinct().groupBy("id").count().where("count = 1").select("id")
    kept = published.join(single, "id", "left_semi").join(want_batch.select("id"), "id", "left_anti").distinct()
    got_kept = merged.join(kept.select("id"), "id", "left_semi")
    assert sorted(map(tuple, got_kept.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)
    nulls = spark.read.parquet(f"{folder}/deposits.parquet").where(F.col("id").isNull()).count()
    assert merged.where(F.col("id").isNull()).count() == nulls


def test_crlf_files_keep_their_carriage_returns_until_parsing(spark, scratch):
    import os
    import uuid

    folder = os.path.join(scratch, f"crlf-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, "users_20210701.csv"), "w", newline="") as fh:
        fh.write("user_id\r\nabc\r\n\r\n DEF \r\n")
    lines = ledger_csv.landed_lines(spark, folder, "users")
    audit = ledger_csv.file_audit(lines).first()
    assert audit.crlf and audit.header_ok and audit.data_lines == 2 and audit.deliveries == 1
    assert sorted(r.user_id for r in ledger_csv.parse_feed(lines, "users").collect()) == [" DEF ", "abc"]


def test_unbalanced_and_many_quotes(spark):
    long = '"' + '""' * 20_000 + '"'
    texts = ['1,2021-07-01 00:00:00,u"x,5,mxn,complete', f"2,2021-07-01 00:00:00,{long},5,mxn,complete", '3,,"a,b",1,"MXN",x"y"', '4,"']
    lines = [("deposits", "f.csv", i + 2, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(lines, "feed string, file_name string, line_no long, line string")
    got = {r.id: r for r in ledger_csv.parse_feed(df, "deposits").collect()}
    assert (got[1].user_id, got[1].event_timestamp is None, got[1].amount) == ('u"x,5,mxn,complete', False, None)
    assert len(got[2].user_id) == 40_000 and got[2].currency == "mxn"
    assert (got[3].user_id, got[3].currency, got[3].tx_status) == ("a,b", "MXN", 'x"y"')
    assert got[4].event_timestamp is None


def test_strict_load_tells_files_of_the_same_name_apart(spark, scratch):
    base = os.path.join(scratch, "same-names")
    for folder, amount in (("d1", "bad"), ("d2", "2.5")):  # made-up delivered files
        os.makedirs(f"{base}/{folder}")
        with open(f"{base}/{folder}/deposits.csv", "w") as out:
            out.write(f"id,event_timestamp,user_id,amount,currency,tx_status\n1,2021-07-01 00:00:00,u,{amount},mxn,complete\n")
    lines = ledger_csv.landed_lines(spark, f"{base}/*", "deposits")
    loaded = ingest.ingest_feed(spark, lines, "deposits", f"{base}/out", strict=True)
    assert [float(r.amount) for r in loaded.collect()] == [2.5]
