"""Generated inputs checked against plain-Python versions of the same rules; all inputs are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cambio.functions.timeparts import file_stamp, hour_keys, iso_text, utc_day, utc_hour, utc_second, utc_text
from cambio.sources import ledger_csv

UTC = dt.timezone.utc

instants = st.datetimes(
    min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)
).map(lambda d: d.replace(tzinfo=UTC))


@settings(max_examples=10, deadline=None)
@given(st.lists(instants, min_size=1, max_size=60))
def test_time_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp")
    got = df.select(iso_text("t"), utc_text("t"), file_stamp("t"), utc_day("t"), *hour_keys("t")).collect()
    for v, row in zip(values, got):
        frac = "" if v.microsecond == 0 else f".{v.microsecond:06d}"
        assert row[0] == v.strftime("%Y-%m-%dT%H:%M:%S") + frac + "+00:00"
        assert row[1] == v.strftime("%Y-%m-%d %H:%M:%S") + frac
        assert row[2] == v.strftime("%Y-%m-%dT%H_%M_%S")
        assert row[3] == v.date()
        assert tuple(row[4:]) == (v.strftime("%Y"), v.strftime("%m"), v.strftime("%d"), v.strftime("%H"))


_EPOCH = dt.datetime(1970, 1, 1)
_DAY = 86_400_000_000
# Instants of the years 1 to 9999, with many at the very end or start of a day.
_days = st.integers((dt.datetime.min - _EPOCH).days, (dt.datetime.max - _EPOCH).days)
_any_instant = st.builds(lambda day, of_day: day * _DAY + of_day, _days, st.sampled_from([0, 1, _DAY - 1, _DAY // 2 - 1]))


@settings(max_examples=10, deadline=None)
@given(st.lists(_any_instant, min_size=1, max_size=60))
def test_buckets_are_exact_for_all_years(spark, values):
    last = (dt.datetime.max - _EPOCH) // dt.timedelta(microseconds=1)
    df = spark.createDataFrame([(v,) for v in [*values, last]], "us long").select("us", F.timestamp_micros("us").alias("t"))
    got = df.select("us", F.unix_date(utc_day("t")), F.unix_micros(utc_hour("t")), F.unix_micros(utc_second("t")), *hour_keys("t"))
    for us, day, hour, second, *keys in got.collect():
        at = _EPOCH + dt.timedelta(microseconds=us)
        assert (day, hour, second) == (us // _DAY, us - us % (_DAY // 24), us - us % 1_000_000)
        assert keys == [f"{at.year:04d}", f"{at.month:02d}", f"{at.day:02d}", f"{at.hour:02d}"]


_plain = st.text(alphabet="abcXYZ019 .-:T", max_size=12)
_quoted_with_comma = st.text(alphabet="ab1,. ", max_size=8).map(lambda s: f'"{s}"')
_stray_quotes = st.text(alphabet='"a,', max_size=6)
_field = st.one_of(_plain, _quoted_with_comma, _stray_quotes, st.just(""), st.from_regex(r"-?[0-9]{1,22}(\.[0-9]{1,20})?", fullmatch=True))
_line = st.lists(_field, min_size=0, max_size=8).map(",".join)

_INT = re.compile(r"^-?[0-9]+$")
_AMOUNT = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _split(line: str) -> list[str]:
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def _amount(f: str):
    if not _AMOUNT.match(f) or len(f.lstrip("-").lstrip("0").split(".")[0]) > 20:
        return None
    return Decimal(f).quantize(Decimal("1E-18"), rounding=ROUND_HALF_UP, context=Context(prec=80))


def _id(f: str):
    if not _INT.match(f):
        return None
    n = int(f)
    return n if -(2**31) <= n < 2**31 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(_line, min_size=1, max_size=80))
def test_deposit_lines_match_python(spark, lines):
    rows = [("deposits", "f.csv", 1, "header")] + [("deposits", "f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")
    got = {r.line_no: r for r in ledger_csv.parse_feed(df, "deposits", keep_position=True).collect()}
    for i, line in enumerate(lines):
        n = i + 2
        if line == "":
            assert n not in got
            continue
        fields = (_split(line) + [""] * 6)[:6]
        fields = [f if f != "" else None for f in fields]
        row = got[n]
        assert row.id == (_id(fields[0]) if fields[0] is not None else None)
        assert row.amount == (_amount(fields[3]) if fields[3] is not None else None)
        assert (row.user_id, row.currency, row.tx_status) == (fields[2], fields[4], fields[5])
