"""The command-line jobs, run in-process against the test session."""

from __future__ import annotations

import os
import uuid

from cambio.__main__ import main
from tests.frames import level, orders


def test_ingest_and_reports_jobs(spark, scratch, medium):
    base = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    os.makedirs(f"{base}/drop")
    # a made-up delivered file with one unparsable amount
    with open(f"{base}/drop/deposits_1.csv", "w", newline="") as fh:
        fh.write("id,event_timestamp,user_id,amount,currency,tx_status\n")
        fh.write("1,2021-07-01 10:00:00,u1,1.50,mxn,complete\n")
        fh.write("2,2021-07-01T11:00:00Z,u2,abc,mxn,complete\n")
    main(["ingest", "--feed", "deposits", "--input", f"{base}/drop", "--output", f"{base}/deposits.parquet"])
    rows = sorted(spark.read.parquet(f"{base}/deposits.parquet").collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2] and rows[1].amount is None
    answers = []
    for day in ("2020-05-12", "2021-05-12"):  # the second run replaces the first one's files
        main(
            [
                "reports",
                "--deposits", f"{medium}/deposits.parquet",
                "--withdrawals", f"{medium}/withdrawals.parquet",
                "--events", f"{medium}/user_events.parquet",
                "--users", f"{medium}/users.parquet",
                "--output", f"{base}/reports",
                "--activity-day", day,
            ]
        )
        files = sorted(f for f in os.listdir(f"{base}/reports") if f.endswith(".csv"))
        assert len(files) == 8
        answers.append([open(f"{base}/reports/{f}").read() for f in files])
    assert answers[0] != answers[1]


def test_spread_job_reads_text_and_loader_reads_csv(spark, scratch):
    base = os.path.join(scratch, f"cli-landed-{uuid.uuid4().hex[:8]}")
    os.makedirs(f"{base}/frames")
    os.makedirs(f"{base}/drop")
    with open(f"{base}/frames/1.txt", "w") as out:
        out.write(orders(bids=[level(90.0)], asks=[level(100.0)]) + "\nnot a frame\n")
    paths = [x for name in ("archive", "rejects", "rows", "checkpoint") for x in (f"--{name}", f"{base}/{name}")]
    main(["spread", "--format", "text", "--source", f"{base}/frames", *paths, "--trigger", "once"])
    assert [r.spread for r in spark.read.parquet(f"{base}/rows").collect()] == [10.0]
    assert [r.value for r in spark.read.parquet(f"{base}/rejects").collect()] == ["not a frame"]
    with open(f"{base}/drop/deposits_1.csv", "w") as out:  # a made-up delivered file
        out.write("id,event_timestamp,user_id,amount,currency,tx_status\n7,2021-07-01 10:00:00,u1,1.50,mxn,complete\n")
    main(["loader", "--source", f"{base}/drop", "--output", f"{base}/deposits", "--checkpoint", f"{base}/ck", "--trigger", "once"])
    assert [r.id for r in spark.read.parquet(f"{base}/deposits").collect()] == [7]


def test_board_stream_job(spark, scratch, medium):
    import shutil

    base = os.path.join(scratch, f"cli-board-{uuid.uuid4().hex[:8]}")
    os.makedirs(f"{base}/landed")
    shutil.copy(f"{medium}/book_messages.parquet", f"{base}/landed/part-0.parquet")
    main(["board", "--source", f"{base}/landed", "--table", "cli_board", "--output", f"{base}/board", "--checkpoint", f"{base}/ck", "--trigger", "once"])
    from cambio.plans import feed

    board = {r.book for r in spark.table("cli_board").collect()}
    assert board == {r.book for r in feed.spread_rows(spark, medium).select("book").distinct().collect()}
