"""Time-series views of the spread series: resampling, gap filling, bars and statistics.

The spread series is irregular: zero or many rows a second per book, and one
book can carry a third of all frames.  Ordered steps therefore never run a
window over a whole book.  Windows are partitioned by (book, hour); the link
from one hour to the next non-empty hour of the same book comes from a small
table with one row per (book, hour), so partitions stay bounded by the hour's
own rows however long the history or hot the book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.timeparts import MICROS_PER_HOUR, utc_day, utc_hour, utc_minute, utc_second, whole_units
from cambio.operators.ranking import exact_median, smallest_per_group
from cambio.operators.spreads import FRAMES_SQL, SPREADS_SQL_PREFIX, TOP_SQL
from cambio.session import checkpoint_root

SECONDS_PER_DAY = 86_400


def latest_per_second(rows: DataFrame, ts: str, values: list[str], tie: str | list[str] = "seq") -> DataFrame:
    """The values of the latest row in each (book, whole UTC second), ties to the greatest ``tie``.

    ``tie`` is a column, or a list of columns compared in order; archive rows,
    which carry no source offset, break ties by ``["ask", "bid"]``.
    """
    ties = [tie] if isinstance(tie, str) else list(tie)
    latest = F.max_by(F.struct(*values), F.struct(F.col(ts), *[F.col(t) for t in ties]))
    return (
        rows.groupBy("book", utc_second(ts).alias("second"))
        .agg(latest.alias("_v"))
        .select("book", "second", *[F.col(f"_v.{v}").alias(v) for v in values])
    )


def latest_spread_per_second(spreads: DataFrame) -> DataFrame:
    """The spread row with the greatest timestamp (then seq) in each (book, second).

    Rows read back from the archive have no seq; their ties go to the greater
    (ask, bid).
    """
    tie = "seq" if "seq" in spreads.columns else ["ask", "bid"]
    return latest_per_second(spreads, "orderbook_timestamp", ["ask", "bid", "spread"], tie)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_next(rows: DataFrame, key: str, ts: str, out: str = "next") -> DataFrame:
    """Adds the next greater ``ts`` of the same ``key`` (NULL for the last), in bounded partitions.

    Within a (key, hour) the next value is a windowed ``lead``; the last row of
    an hour takes the first value of the key's next non-empty hour, looked up
    in a table with one row per (key, hour).
    """
    hour = whole_units(F.unix_micros(ts), MICROS_PER_HOUR)
    # The rows feed both the windowed lead and the link table; a reliable
    # checkpoint computes them once instead of re-running their whole lineage.
    b = materialized(rows).withColumn("_hour", hour)
    b = b.withColumn(out, F.lead(ts).over(Window.partitionBy(key, "_hour").orderBy(ts)))
    firsts = b.groupBy(key, "_hour").agg(F.min(ts).alias("_first"))
    links = firsts.select(
        F.col(key).alias("_key"),
        F.col("_hour").alias("_link_hour"),
        F.lead("_first").over(Window.partitionBy(key).orderBy("_hour")).alias("_next_first"),
    )
    # A NULL key is a group of its own, so the link is joined null-safely.
    on = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hour") == F.col("_link_hour"))
    return (
        b.join(links, on, "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_next_first")))
        .drop("_hour", "_key", "_link_hour", "_next_first")
    )


def _day_number(epoch_seconds: str) -> Column:
    return whole_units(F.col(epoch_seconds), SECONDS_PER_DAY)


def fill_gaps(per_second: DataFrame, values: list[str]) -> DataFrame:
    """One row for every second of each book's active range, carrying values forward.

    Each present second expands to itself plus the empty seconds before the
    book's next present second.  Long gaps are cut at UTC midnights before the
    seconds are generated, so no single generated array exceeds one day.
    """
    nxt = with_next(per_second, "book", "second", "next")
    s0 = F.unix_seconds("second")
    end = F.coalesce(F.unix_seconds("next") - 1, s0)
    chunks = nxt.select(
        "book",
        *values,
        s0.alias("_s0"),
        end.alias("_end"),
    ).withColumn("_day", F.explode(F.sequence(_day_number("_s0"), _day_number("_end"))))
    lo = F.greatest(F.col("_s0"), F.col("_day") * SECONDS_PER_DAY)
    hi = F.least(F.col("_end"), F.col("_day") * SECONDS_PER_DAY + (SECONDS_PER_DAY - 1))
    filled = chunks.withColumn("_s", F.explode(F.sequence(lo, hi)))
    return filled.select(
        "book",
        F.timestamp_seconds("_s").alias("second"),
        *values,
        (F.col("_s") != F.col("_s0")).alias("is_filled"),
    )


def fill_spread_gaps(per_second: DataFrame) -> DataFrame:
    """Every second of each book's active range, quiet seconds carrying the last ask, bid and spread."""
    return fill_gaps(per_second, ["ask", "bid", "spread"])


def spread_minute_bars(spreads: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count of the spread per book and UTC minute."""
    order = F.struct(F.col("orderbook_timestamp"), F.col("seq"))
    return spreads.groupBy("book", utc_minute("orderbook_timestamp").alias("minute")).agg(
        F.min_by("spread", order).alias("open"),
        F.max("spread").alias("high"),
        F.min("spread").alias("low"),
        F.max_by("spread", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )


def spread_hourly_stats(spreads: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and negative share per book and UTC hour."""
    return spreads.groupBy("book", utc_hour("orderbook_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg("spread").alias("mean"),
        F.stddev_samp("spread").alias("stddev"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.avg(F.when(F.col("spread") < 0, 1.0).otherwise(0.0)).alias("negative_share"),
    )


def spread_daily_median(spreads: DataFrame) -> DataFrame:
    """Exact median spread per book and UTC day."""
    keyed = spreads.select("book", utc_day("orderbook_timestamp").alias("day"), "spread")
    return exact_median(materialized(keyed), ["book", "day"], "spread")


APPROX_ACCURACY = 10_000


def approx_spread_quantiles(spreads: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the spread per book and UTC hour.

    Each group keeps a bounded quantile summary (rank error at most
    1/``accuracy`` of the group), merged across tasks.
    """
    q = F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy)
    return (
        spreads.groupBy("book", utc_hour("orderbook_timestamp").alias("hour"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("ticks"))
        .select(
            "book",
            "hour",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "ticks",
        )
    )


def mid_price_per_second(top: DataFrame) -> DataFrame:
    """Per-second best bid, best ask and mid per book from the true best rates, gap-filled."""
    per_second = latest_per_second(top, "orderbook_timestamp", ["best_bid", "best_ask", "mid"])
    return fill_gaps(per_second, ["best_bid", "best_ask", "mid"])


def quote_staleness(filled: DataFrame) -> DataFrame:
    """Per book and UTC hour: seconds, filled seconds, their share, and the longest filled run.

    One ordered pass per (book, hour): a run id that steps at every fresh
    second splits the hour into runs of filled seconds, whose lengths give
    the longest run; runs are cut at the hour boundary by the partitioning.
    """
    keyed = filled.select("book", "second", "is_filled", utc_hour("second").alias("hour"))
    w = Window.partitionBy("book", "hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        keyed.withColumn("_run", F.count(F.when(~F.col("is_filled"), 1)).over(w))
        .groupBy("book", "hour", "_run")
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("is_filled"), 1)).alias("_f"))
    )
    return runs.groupBy("book", "hour").agg(
        F.sum("_n").alias("seconds"),
        F.sum("_f").alias("filled"),
        (F.sum("_f") / F.sum("_n")).alias("filled_share"),
        F.max("_f").cast("long").alias("longest_run"),
    )


MIN_GAP_SECONDS = 30


def feed_gap_report(spreads: DataFrame, min_gap_seconds: float = MIN_GAP_SECONDS) -> DataFrame:
    """Silences of at least ``min_gap_seconds`` between consecutive distinct timestamps of a book."""
    instants = spreads.select("book", F.col("orderbook_timestamp").alias("gap_start")).distinct()
    nxt = with_next(instants, "book", "gap_start", "gap_end")
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)
    return (
        nxt.where(F.col("gap_end").isNotNull())
        .select("book", "gap_start", "gap_end", gap.alias("gap_seconds"))
        .where(F.col("gap_seconds") >= min_gap_seconds)
    )


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
_UNIT = float(2**53)


def _uniform(seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) per seq."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("seq")), F.lit(2**53)).cast("double") / F.lit(_UNIT)


def spread_sample_per_book(
    spreads: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A reproducible stratified sample of about ``fraction`` of every book's rows.

    Each row gets a seeded uniform number; a book with n rows keeps the
    k = round(n * fraction) rows with the smallest numbers (at least one when
    n >= 100), so every row has the same chance and the same seed gives the
    same sample.  The k rows are selected without ranking a whole book in one
    task (see ``ranking.smallest_per_group``).
    """
    u = materialized(spreads.withColumn("_u", _uniform(seed)))
    k = F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))
    k = F.when((F.col("_n") >= 100) & (k < 1), F.lit(1)).otherwise(k)
    picked = smallest_per_group(u, ["book"], "_u", "seq", fraction, k)
    return picked.select("seq", "orderbook_timestamp", "book", "ask", "bid", "spread")


# DuckDB statements of the same questions over a ``book_messages`` view. ------------------

_LATEST_SQL = """
ranked AS (
  SELECT book, date_trunc('second', orderbook_timestamp) AS second, ask, bid, spread,
         row_number() OVER (PARTITION BY book, date_trunc('second', orderbook_timestamp)
                            ORDER BY orderbook_timestamp DESC, seq DESC) AS rn
  FROM spreads_v),
latest AS (SELECT book, second, ask, bid, spread FROM ranked WHERE rn = 1)"""

LATEST_SPREAD_PER_SECOND_SQL = SPREADS_SQL_PREFIX + _LATEST_SQL + """
SELECT * FROM latest
"""

_FILLED_SQL = """,
span AS (SELECT book, min(second) AS lo, max(second) AS hi FROM latest GROUP BY book),
grid AS (SELECT book, unnest(generate_series(lo, hi, INTERVAL 1 SECOND)) AS second FROM span),
keyed AS (SELECT coalesce(book, '<null>') AS k, * FROM latest),
filled AS (
  SELECT g.book, g.second, l.ask, l.bid, l.spread, l.second <> g.second AS is_filled
  FROM (SELECT coalesce(book, '<null>') AS k, * FROM grid) g
  ASOF JOIN keyed l ON g.k = l.k AND g.second >= l.second)"""

FILL_SPREAD_GAPS_SQL = SPREADS_SQL_PREFIX + _LATEST_SQL + _FILLED_SQL + """
SELECT * FROM filled
"""

QUOTE_STALENESS_SQL = SPREADS_SQL_PREFIX + _LATEST_SQL + _FILLED_SQL + """,
h AS (SELECT *, date_trunc('hour', second) AS hour FROM filled),
isl AS (SELECT book, hour, epoch(second) - row_number() OVER (PARTITION BY book, hour ORDER BY second) AS island
        FROM h WHERE is_filled),
runs AS (SELECT book, hour, max(n) AS longest_run FROM (SELECT book, hour, island, count(*) AS n FROM isl GROUP BY ALL) GROUP BY ALL)
SELECT h.book, h.hour, count(*) AS seconds, count(*) FILTER (WHERE is_filled) AS filled,
       count(*) FILTER (WHERE is_filled) / count(*) AS filled_share,
       coalesce(any_value(runs.longest_run), 0)::BIGINT AS longest_run
FROM h LEFT JOIN runs ON h.book IS NOT DISTINCT FROM runs.book AND h.hour = runs.hour
GROUP BY h.book, h.hour
"""

SPREAD_MINUTE_BARS_SQL = SPREADS_SQL_PREFIX + """
x AS (SELECT 1)
SELECT book, date_trunc('minute', orderbook_timestamp) AS minute,
       arg_min(spread, (orderbook_timestamp, seq)) AS open, max(spread) AS high, min(spread) AS low,
       arg_max(spread, (orderbook_timestamp, seq)) AS close, count(*) AS ticks
FROM spreads_v GROUP BY 1, 2
"""

SPREAD_HOURLY_STATS_SQL = SPREADS_SQL_PREFIX + """
x AS (SELECT 1)
SELECT book, date_trunc('hour', orderbook_timestamp) AS hour, count(*) AS ticks, avg(spread) AS mean,
       stddev_samp(spread) AS stddev, min(spread) AS min_spread, max(spread) AS max_spread,
       avg(CASE WHEN spread < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM spreads_v GROUP BY 1, 2
"""

SPREAD_DAILY_MEDIAN_SQL = SPREADS_SQL_PREFIX + """
x AS (SELECT 1)
SELECT book, CAST(orderbook_timestamp AS DATE) AS day, median(spread) AS median, count(*) AS ticks
FROM spreads_v GROUP BY 1, 2
"""

FEED_GAP_REPORT_SQL = SPREADS_SQL_PREFIX + """
d AS (SELECT DISTINCT book, orderbook_timestamp AS gap_start FROM spreads_v),
n AS (SELECT book, gap_start, lead(gap_start) OVER (PARTITION BY book ORDER BY gap_start) AS gap_end FROM d)
SELECT book, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM n WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 >= 30
"""

LATEST_QUOTE_PER_BOOK_SQL = SPREADS_SQL_PREFIX + """
r AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY orderbook_timestamp DESC, seq DESC) AS rn FROM spreads_v)
SELECT book, orderbook_timestamp, seq, ask, bid, spread FROM r WHERE rn = 1
"""

MID_PRICE_PER_SECOND_SQL = "WITH " + FRAMES_SQL + "," + TOP_SQL + """,
ranked AS (
  SELECT book, date_trunc('second', orderbook_timestamp) AS second, best_bid, best_ask, mid,
         row_number() OVER (PARTITION BY book, date_trunc('second', orderbook_timestamp)
                            ORDER BY orderbook_timestamp DESC, seq DESC) AS rn
  FROM top),
latest AS (SELECT coalesce(book, '<null>') AS k, book, second, best_bid, best_ask, mid FROM ranked WHERE rn = 1),
span AS (SELECT k, book, min(second) AS lo, max(second) AS hi FROM latest GROUP BY k, book),
grid AS (SELECT k, book, unnest(generate_series(lo, hi, INTERVAL 1 SECOND)) AS second FROM span)
SELECT g.book, g.second, l.best_bid, l.best_ask, l.mid, l.second <> g.second AS is_filled
FROM grid g ASOF JOIN latest l ON g.k = l.k AND g.second >= l.second
"""
