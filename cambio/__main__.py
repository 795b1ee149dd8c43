"""Command-line jobs, for ``spark-submit`` or ``python -m cambio``.

    ingest   load one feed's delivered CSV files into its typed Parquet dataset
    reports  answer the eight ledger questions and write one CSV file each
    spread   run the streaming spread job over landed frames
    backfill rebuild the spread archive from landed frames, filed by event hour
    board    keep the latest spread per book from landed frames
    bars     keep one-minute spread bars from landed frames
    dedupe   write the landed feed without replays and re-sent copies
    totals   keep exact deposit totals per day and currency from a deposits stream
    loader   load one feed's CSV files as they land, each file once
    daily    load a day's delivered files of all feeds, then refresh the reports

The master, executors and ``spark.checkpoint.dir`` come from the submitting
command; every date, account, currency and threshold is an argument.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cambio.operators import ledger_reports as defaults
from cambio.plans import daily_cycle, ingest, reports, spread_archive
from cambio.session import prepare
from cambio.sources import ledger_csv
from cambio.sources.feed import FRAME_SCHEMA, text_frames
from cambio.sources.tables import FEEDS
from cambio.streaming import jobs


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cambio", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    i = sub.add_parser("ingest", help="load delivered CSV files of one feed")
    i.add_argument("--feed", choices=sorted(FEEDS), required=True)
    i.add_argument("--input", required=True, help="CSV file, folder or glob")
    i.add_argument("--output", required=True, help="Parquet dataset location")
    i.add_argument("--writingmode", "--mode", dest="mode", choices=["overwrite", "append"], default="overwrite")
    i.add_argument("--strict", action="store_true", help="load no line that fails the schema")
    i.add_argument("--quarantine", help="where strict mode writes refused lines")

    r = sub.add_parser("reports", help="write the eight ledger reports")
    for name in ("deposits", "withdrawals", "events", "users"):
        r.add_argument(f"--{name}", required=True, help=f"published {name} dataset")
    r.add_argument("--output", required=True, help="folder for the CSV files; created when missing")
    r.add_argument("--activity-day", type=_date, default=defaults.ACTIVITY_DAY)
    r.add_argument("--currency-day", type=_date, default=defaults.CURRENCY_DAY)
    r.add_argument("--currency", default=defaults.REPORT_CURRENCY)
    r.add_argument("--user-id", default=defaults.REPORT_USER)
    r.add_argument("--login-start", type=_date, default=defaults.LOGIN_RANGE[0])
    r.add_argument("--login-end", type=_date, default=defaults.LOGIN_RANGE[1])
    r.add_argument("--more-than", type=int, default=defaults.DEPOSIT_THRESHOLD)

    s = sub.add_parser("spread", help="stream landed frames into the hourly spread archive")
    s.add_argument("--source", required=True, help="folder of landed frames")
    s.add_argument("--format", choices=["parquet", "text"], default="parquet",
                   help="parquet with seq, received_at and value, or text with one JSON message a line")
    s.add_argument("--archive", required=True)
    s.add_argument("--rejects", required=True)
    s.add_argument("--rows", required=True, help="Parquet table of spread rows with seq")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--books", nargs="*", help="keep only these books (exact names)")
    s.add_argument("--trigger", default=jobs.FLUSH_EVERY, help="processing-time interval, or 'once' to drain and stop")
    s.add_argument("--dedupe-horizon", help="forget landed offsets after this time, and lose frames that land later")
    s.add_argument("--folders-by", choices=["batch_time", "event_time"], default="batch_time")

    b = sub.add_parser("backfill", help="rebuild the archive from landed frames by event hour")
    b.add_argument("--source", required=True, help="landed frames in Parquet")
    b.add_argument("--archive", required=True)
    b.add_argument("--landing", help="name of this landing in the archive; by default, its source")

    for name, help_text in (
        ("board", "latest spread per book"),
        ("bars", "one-minute spread bars"),
        ("dedupe", "landed feed without replays and re-sent copies"),
        ("totals", "deposit totals per day and currency"),
        ("loader", "one feed's CSV files as they land"),
    ):
        j = sub.add_parser(name, help=help_text)
        j.add_argument("--source", required=True, help="folder of delivered CSV files" if name == "loader" else "folder the stream reads (Parquet)")
        j.add_argument("--output", required=True)
        j.add_argument("--checkpoint", required=True)
        j.add_argument("--trigger", default="1 minute", help="processing-time interval, or 'once' to drain and stop")
        if name in ("board", "totals"):
            j.add_argument("--table", required=True, help="name of the table to keep current")
        if name == "loader":
            j.add_argument("--feed", choices=sorted(FEEDS), default="deposits")
            j.add_argument("--strict", action="store_true")
            j.add_argument("--quarantine")

    d = sub.add_parser("daily", help="load a day's files and refresh the reports")
    d.add_argument("--day", type=_date, required=True)
    d.add_argument("--landing", required=True, help="folder with one folder of delivered files per feed")
    d.add_argument("--ledger", required=True, help="folder of the published datasets, one per table")
    d.add_argument("--output", required=True, help="folder for the reports")
    d.add_argument("--checkpoint", required=True)
    d.add_argument("--user-id", default=defaults.REPORT_USER)
    d.add_argument("--currency", default=defaults.REPORT_CURRENCY)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = prepare(SparkSession.builder.appName(f"cambio-{args.job}").getOrCreate())
    if args.job == "ingest":
        lines = ledger_csv.landed_lines(spark, args.input, args.feed)
        ingest.ingest_feed(spark, lines, args.feed, args.output, args.mode, args.strict, args.quarantine)
    elif args.job == "reports":
        paths = {"deposits": args.deposits, "withdrawals": args.withdrawals, "user_events": args.events, "users": args.users}
        reports.run_reports(
            spark,
            paths,
            args.output,
            activity_day=args.activity_day,
            currency_day=args.currency_day,
            currency=args.currency,
            user_id=args.user_id,
            login_range=(args.login_start, args.login_end),
            more_than=args.more_than,
        )
    elif args.job == "spread":
        if args.format == "text":
            frames = text_frames(spark.readStream.text(args.source))
        else:
            frames = spark.readStream.schema(FRAME_SCHEMA).parquet(args.source)
        trigger = None if args.trigger == "once" else args.trigger
        query = jobs.start_spread_job(
            frames,
            args.archive,
            args.rejects,
            args.rows,
            args.checkpoint,
            books=args.books or None,
            trigger=trigger,
            dedupe_horizon=args.dedupe_horizon,
            folders_by=args.folders_by,
        )
        query.awaitTermination()
    elif args.job == "backfill":
        landing = args.landing or args.source.rstrip("/").replace("/", "_")
        spread_archive.backfill(spark.read.parquet(args.source), args.archive, landing)
    elif args.job == "loader":
        trigger = None if args.trigger == "once" else args.trigger
        jobs.start_file_loader(
            spark, args.source, args.output, args.checkpoint, args.quarantine, args.strict, trigger, args.feed
        ).awaitTermination()
    elif args.job == "daily":
        daily_cycle.run_day(
            spark, args.landing, args.ledger, args.output, args.checkpoint, args.day, args.user_id, args.currency
        )
    else:
        trigger = None if args.trigger == "once" else args.trigger
        # The stream takes its schema from the files already landed.
        source = spark.readStream.schema(spark.read.parquet(args.source).schema).parquet(args.source)
        start = {
            "board": lambda: jobs.start_latest_quote_board(source, args.table, args.output, args.checkpoint, trigger),
            "bars": lambda: jobs.start_minute_bars(source, args.output, args.checkpoint, trigger),
            "dedupe": lambda: jobs.start_feed_dedupe(source, args.output, args.checkpoint, trigger),
            "totals": lambda: jobs.start_daily_deposit_totals(source, args.table, args.output, args.checkpoint, trigger),
        }[args.job]
        start().awaitTermination()


if __name__ == "__main__":
    main()
