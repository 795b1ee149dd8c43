"""The per-frame spread and its edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cambio.functions.timeparts import iso_text
from cambio.operators import spreads as sp
from cambio.operators.feed_health import decode_messages, late_messages, message_latency_stats
from cambio.operators import timeseries as ts
from cambio.operators.ranking import exact_median
from tests.frames import FRAME_SCHEMA, level, orders, rows


def _frames(spark, values):
    return spark.createDataFrame(rows(values), FRAME_SCHEMA)


def test_single_message_vector(spark):
    # One level a side; the spread is taken on the level value v.  The values are made up.
    value = orders(
        bids=[level(90.0, r=512000, a=0.25, side=1)],
        asks=[level(100.0, r=512300, a=0.5, side=0)],
    )
    out = sp.spread_rows(_frames(spark, [value])).collect()
    assert len(out) == 1
    row = out[0]
    assert row.spread == 10.0 and row.ask == 100.0 and row.bid == 90.0 and row.book == "btc_mxn"
    assert row.orderbook_timestamp == dt.datetime(2023, 11, 14, 22, 15, 23, 456000)
    text = sp.spread_rows(_frames(spark, [value])).select(iso_text("orderbook_timestamp")).first()[0]
    assert text == "2023-11-14T22:15:23.456000+00:00"


def test_edge_frames(spark):
    values = [
        '{"type":"ka"}',  # 0: other type, ignored silently
        '{"type":"orders","book":"b"',  # 1: broken JSON
        '{"type":"orders","book":"b","sent":1}',  # 2: no payload
        orders(bids=[level(1.0)], asks=[]),  # 3: empty asks
        orders(bids=[level(90.0), level(95.0)], asks=[level(100.0), level(99.0)]),  # 4: better quote at index 1
        orders(bids=[level(90.0)], asks=[level(0.0)]),  # 5: zero ask
        orders(bids=[level(120.0)], asks=[level(100.0)]),  # 6: bid above ask
        orders(bids=[level("90.0")], asks=[level(100.0)]),  # 7: quoted number
        orders(sent=1697324644000, bids=[level(90.0)], asks=[level(100.0)]),  # 8: whole second
        None,  # 9: NULL value
        '{"type":5,"book":"b"}',  # 10: type is not a string
    ]
    frames = _frames(spark, values)
    got = {r.seq: r for r in sp.spread_rows(frames).collect()}
    assert sorted(got) == [4, 6, 8]
    assert got[4].spread == 10.0
    assert got[6].spread == -20.0
    rejects = {r.seq for r in sp.spread_rejects(frames).collect()}
    assert rejects == {1, 2, 3, 5, 7, 9, 10}
    text = sp.spread_rows(frames).where("seq = 8").select(iso_text("orderbook_timestamp")).first()[0]
    assert text == "2023-10-14T23:04:04+00:00"


def test_latest_per_second_ties_go_to_the_greater_seq(spark):
    values = [
        orders(sent=1697324643100, bids=[level(90.0)], asks=[level(100.0)]),
        orders(sent=1697324643100, bids=[level(80.0)], asks=[level(100.0)]),
        orders(sent=1697324643000, bids=[level(70.0)], asks=[level(100.0)]),
    ]
    out = ts.latest_spread_per_second(sp.spread_rows(_frames(spark, values))).collect()
    assert len(out) == 1 and out[0].bid == 80.0


def test_gap_fill_across_midnight_and_books(spark):
    def at(second, book="btc_mxn", bid=90.0):
        sent = int(dt.datetime(2023, 10, 14, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp() * 1000) + second * 1000
        return orders(book=book, sent=sent, bids=[level(bid)], asks=[level(100.0)])

    values = [at(0, bid=90.0), at(3, bid=80.0), at(2, book="eth_mxn", bid=50.0), at(4, book="eth_mxn", bid=60.0)]
    per_second = ts.latest_spread_per_second(sp.spread_rows(_frames(spark, values)))
    filled = ts.fill_spread_gaps(per_second).orderBy("book", "second").collect()
    btc = [(r.second.second, r.bid, r.is_filled) for r in filled if r.book == "btc_mxn"]
    eth = [(r.second.second, r.bid, r.is_filled) for r in filled if r.book == "eth_mxn"]
    assert btc == [(59, 90.0, False), (0, 90.0, True), (1, 90.0, True), (2, 80.0, False)]
    assert eth == [(1, 50.0, False), (2, 50.0, True), (3, 60.0, False)]


def test_long_gap_is_filled_second_by_second(spark):
    start = int(dt.datetime(2023, 10, 14, 22, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    values = [
        orders(sent=start, bids=[level(90.0)], asks=[level(100.0)]),
        orders(sent=start + 30 * 3600 * 1000, bids=[level(80.0)], asks=[level(100.0)]),
    ]
    per_second = ts.latest_spread_per_second(sp.spread_rows(_frames(spark, values)))
    filled = ts.fill_spread_gaps(per_second)
    assert filled.count() == 30 * 3600 + 1
    assert filled.where(~F.col("is_filled")).count() == 2
    assert filled.select("second").distinct().count() == 30 * 3600 + 1


def test_minute_bars_open_and_close_ties(spark):
    values = [
        orders(sent=1697324643000, bids=[level(90.0)], asks=[level(100.0)]),
        orders(sent=1697324643000, bids=[level(80.0)], asks=[level(100.0)]),
        orders(sent=1697324650000, bids=[level(70.0)], asks=[level(100.0)]),
        orders(sent=1697324650000, bids=[level(60.0)], asks=[level(100.0)]),
    ]
    bar = ts.spread_minute_bars(sp.spread_rows(_frames(spark, values))).first()
    assert (bar.open, bar.close, bar.high, bar.low, bar.ticks) == (10.0, 40.0, 40.0, 10.0, 4)


def test_sample_is_reproducible_and_stratified(spark, medium):
    from cambio.plans import feed

    a = {r.seq for r in feed.spread_sample_per_book(spark, medium).collect()}
    b = {r.seq for r in feed.spread_sample_per_book(spark, medium).collect()}
    assert a == b
    counts = {r.book: r["count"] for r in feed.spread_rows(spark, medium).groupBy("book").count().collect()}
    sample = feed.spread_sample_per_book(spark, medium).groupBy("book").count().collect()
    got = {r.book: r["count"] for r in sample}
    for book, n in counts.items():
        k = got.get(book, 0)
        tolerance = 3 * (n * 0.01 * 0.99) ** 0.5 + 1
        assert abs(k - n * 0.01) <= tolerance
        if n >= 100:
            assert k >= 1


def test_quantiles_are_within_one_percent_of_rank(spark, medium):
    from cambio.plans import feed

    spreads = feed.spread_rows(spark, medium)
    q = {(r.book, r.hour): r for r in feed.approx_spread_quantiles(spark, medium).collect()}
    groups = {}
    for r in spreads.select("book", ts.utc_hour("orderbook_timestamp").alias("hour"), "spread").collect():
        groups.setdefault((r.book, r.hour), []).append(r.spread)
    assert set(groups) == set(q)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert q[key].ticks == n
        for p, got in ((0.5, q[key].p50), (0.9, q[key].p90), (0.99, q[key].p99)):
            import math

            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_exact_median_against_brute_force(spark):
    """Groups of many sizes, with ties, long tails and a NULL key; the values are made up."""
    import random
    from statistics import median

    rng = random.Random(7)
    data = []
    for g in range(30):
        n = rng.choice([1, 2, 3, 10, 101, 1000, 25000])
        for _ in range(n):
            v = rng.choice([rng.gauss(0, 1), rng.choice([0.0, 1.0, -3.5]), rng.paretovariate(1.2)])
            data.append((None if g == 0 else f"b{g % 7}", g, float(v)))
    df = spark.createDataFrame(data, "book string, day int, spread double")
    got = {(r.book, r.day): (r.median, r.ticks) for r in exact_median(df, ["book", "day"], "spread").collect()}
    groups = {}
    for book, day, v in data:
        groups.setdefault((book, day), []).append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key][1] == len(values)
        assert abs(got[key][0] - median(values)) <= 1e-12 * max(1.0, abs(median(values)))


def test_exact_median_falls_back_when_a_window_misses(spark):
    """A zero-width window around a coarse estimate misses most middles; the answer stays exact."""
    import random
    from statistics import median

    rng = random.Random(11)
    data = [(f"b{g}", 0, rng.random()) for g in range(6) for _ in range(rng.choice([4, 50, 3000]))]
    df = spark.createDataFrame(data, "book string, day int, spread double")
    got = {r.book: r.median for r in exact_median(df, ["book", "day"], "spread", accuracy=10, half_width=0.0).collect()}
    groups = {}
    for book, _, v in data:
        groups.setdefault(book, []).append(v)
    assert got == pytest.approx({b: median(v) for b, v in groups.items()}, rel=1e-12)


@pytest.mark.parametrize("half_width", [3e-4, 0.0])
def test_smallest_per_group_against_brute_force(spark, half_width):
    """Exact k smallest per group, including groups the summary window misses; the values are made up."""
    import random

    from cambio.operators.ranking import smallest_per_group

    rng = random.Random(3)
    data = [(g if g else None, i, rng.random()) for g in range(8) for i in range(rng.choice([5, 99, 100, 349, 2000, 12000]))]
    df = spark.createDataFrame(data, "book int, seq long, u double")
    k = F.floor(F.col("_n") * F.lit(0.01) + F.lit(0.5))
    k = F.when((F.col("_n") >= 100) & (k < 1), F.lit(1)).otherwise(k)
    got = sorted((r.book or 0, r.seq) for r in smallest_per_group(df, ["book"], "u", "seq", 0.01, k, half_width=half_width).collect())
    want = []
    groups = {}
    for book, seq, u in data:
        groups.setdefault(book, []).append((u, seq))
    for book, rows in groups.items():
        n = len(rows)
        kk = int((n * 0.01 + 0.5) // 1)
        kk = 1 if n >= 100 and kk < 1 else kk
        want += [(book or 0, seq) for _, seq in sorted(rows)[:kk]]
    assert got == sorted(want)


def test_level_strings_are_null_unless_the_frame_has_strings(spark):
    # made-up levels: a number and an object where strings belong, and strings that read like them
    odd = [{**level(90.0), "o": 5, "s": {"x": 1}}, {**level(89.0), "o": "5", "s": "true"}, {**level(88.0), "o": "a5"}]
    frames = spark.createDataFrame([(1, orders(bids=odd, asks=[]))], "seq long, value string")
    rows = {r.position: (r.o, r.s) for r in sp.book_levels_flat(frames).collect()}
    assert rows[0] == (None, None) and rows[1] == ("5", "true") and rows[2][0] == "a5"


def test_sent_is_kept_as_it_is_and_only_instants_give_spreads(spark):
    """The times of sending are made up; most are no instant that a calendar can show."""
    ends = [-(2**63), 2**63 - 1, 253_402_300_800_000, 253_402_300_799_999, -62_135_596_800_000, -62_135_596_800_001, 0]
    frames = _frames(spark, [orders(sent=sent, bids=[level(90.0)], asks=[level(100.0)]) for sent in ends])
    assert [r.sent for r in decode_messages(frames).orderBy("seq").collect()] == ends
    assert {r.seq for r in sp.spread_rows(frames).select("seq").collect()} == {3, 4, 6}
    assert {r.seq for r in sp.spread_rejects(frames).collect()} == {0, 1, 2, 5}
    assert late_messages(frames).count() + message_latency_stats(frames).count() > 0


def test_any_text_is_a_row_or_a_reject(spark):
    """Made-up damage: texts that are no JSON object, or only begin or end like one."""
    broken = [None, "", " ", "null", "5", "[]", '[{"type":"orders"}]', '{"type":"orders"} {"a":1}', '{"type":"orders"},{"a":1}',
              '{"type":"orders"}]', '{"type":"orders"}],[', '{"type":"orders"', "{'type':'orders'}", '{"sent":01}']
    objects = ["{}", ' {"type":"orders"}\n', '{"type":7,"book":[],"sent":"5","payload":[1]}', '{"type":"orders","sent":1e3}']
    deep = ['{"type":"orders","x":' + "[" * 2000 + "]" * 2000 + "}", '{"type":"orders","sent":' + "9" * 2000 + "}"]
    frames = _frames(spark, broken + objects + deep)
    found = {r.seq: r for r in decode_messages(frames).collect()}
    assert [found[i].valid_json for i in range(len(broken) + len(objects))] == [False] * len(broken) + [True] * len(objects)
    third = found[len(broken) + 2]
    assert (third.type, third.book, third.sent, third.n_bids) == (None, None, None, None)
    assert sp.spread_rejects(frames).count() == len(broken + objects + deep)


def test_every_element_of_a_side_is_counted(spark):
    payload = {"bids": [3, None, {}, "x"], "asks": []}  # made up
    frames = _frames(spark, [orders(payload=payload)])
    row = decode_messages(frames).first()
    assert (row.n_bids, row.n_asks) == (4, 0)
