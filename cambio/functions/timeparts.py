"""UTC calendar arithmetic on timestamp columns.

Every bucket is computed from the epoch value of the instant, so a day, hour
or month never depends on the session time zone.  All helpers return native
Spark expressions, which stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Epoch milliseconds of the first and last instant with a four-digit year.
FIRST_MILLIS = -62_135_596_800_000
LAST_MILLIS = 253_402_300_799_999

UTC = dt.timezone.utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_units(number: Column, unit: int) -> Column:
    """How many whole ``unit`` an integer holds, rounded down, in integer arithmetic.

    Division in floating point would round the last microseconds of distant
    years up to the next day.
    """
    return F.call_function("div", number - F.pmod(number, F.lit(unit)), F.lit(unit))


def _floor_micros(ts: Column | str, unit: int) -> Column:
    return whole_units(F.unix_micros(_col(ts)), unit)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    return F.date_from_unix_date(_floor_micros(ts, MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of an instant, as a DATE."""
    return F.trunc(utc_day(ts), "month")


def truncate_to(ts: Column | str, unit_micros: int) -> Column:
    """Truncates an instant to a whole number of ``unit_micros`` since the epoch."""
    return F.timestamp_micros(_floor_micros(ts, unit_micros) * F.lit(unit_micros))


def utc_second(ts: Column | str) -> Column:
    return truncate_to(ts, MICROS_PER_SECOND)


def utc_minute(ts: Column | str) -> Column:
    return truncate_to(ts, MICROS_PER_MINUTE)


def utc_hour(ts: Column | str) -> Column:
    return truncate_to(ts, MICROS_PER_HOUR)


def utc_hour_of_day(ts: Column | str) -> Column:
    return F.pmod(_floor_micros(ts, MICROS_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday, of the UTC day."""
    return (F.weekday(utc_day(ts)) + 1).cast("int")


def as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def day_start(day: dt.date | str) -> dt.datetime:
    """Midnight UTC at the start of a calendar day, as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def on_day(ts: Column | str, day: dt.date | str) -> Column:
    """True for instants on a UTC calendar day.

    Written as a half-open range on the raw column, so Parquet min/max
    statistics can skip row groups and the filter reaches the scan.
    """
    return between_days(ts, day, day)


def through_day(ts: Column | str, day: dt.date | str) -> Column:
    """True for instants before the midnight that ends ``day``."""
    return _col(ts) < F.lit(day_start(day) + dt.timedelta(days=1))


def between_days(ts: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """True from ``start`` 00:00 UTC up to the midnight after ``end``, excluded."""
    lo = day_start(start)
    hi = day_start(end) + dt.timedelta(days=1)
    return (_col(ts) >= F.lit(lo)) & (_col(ts) < F.lit(hi))


def millis_to_instant(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC instant; NULL outside the years 1 to 9999."""
    return F.when(_col(ms).between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(_col(ms)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in seconds, with microsecond fractions kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def _clock_parts(ts: Column | str) -> tuple[Column, Column, Column, Column, Column]:
    """UTC (date, hour, minute, second, microsecond) of an instant, independent of the session zone."""
    us = F.unix_micros(_col(ts))
    day = utc_day(ts)
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    hour = whole_units(of_day, MICROS_PER_HOUR)
    minute = whole_units(F.pmod(of_day, F.lit(MICROS_PER_HOUR)), MICROS_PER_MINUTE)
    second = whole_units(F.pmod(of_day, F.lit(MICROS_PER_MINUTE)), MICROS_PER_SECOND)
    micro = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    return day, hour, minute, second, micro


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(ts: Column | str, sep: str = " ", offset: str = "") -> Column:
    """``yyyy-MM-dd<sep>HH:mm:ss[.ffffff]<offset>`` in UTC; the fraction only when non-zero."""
    day, hour, minute, second, micro = _clock_parts(ts)
    frac = F.when(micro == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micro.cast("string"), 6, "0")))
    text = F.concat(
        day.cast("string"), F.lit(sep), _two(hour), F.lit(":"), _two(minute), F.lit(":"), _two(second), frac, F.lit(offset)
    )
    return F.when(_col(ts).isNotNull(), text)


def iso_text(ts: Column | str) -> Column:
    """ISO 8601 text with a ``+00:00`` offset.

    Six fraction digits are written unless the instant falls on a whole second,
    in which case the fraction is left out.
    """
    return utc_text(ts, "T", "+00:00")


def hour_keys(ts: Column | str) -> list[Column]:
    """Zero-padded UTC year, month, day and hour of an instant, as strings."""
    day, hour, _, _, _ = _clock_parts(ts)
    return [
        F.lpad(F.year(day).cast("string"), 4, "0").alias("year"),
        _two(F.month(day)).alias("month"),
        _two(F.dayofmonth(day)).alias("day"),
        _two(hour).alias("hour"),
    ]


def file_stamp(ts: Column | str) -> Column:
    """The UTC instant cut to seconds, ``yyyy-MM-ddTHH_mm_ss``, for file names."""
    day, hour, minute, second, _ = _clock_parts(ts)
    return F.concat(day.cast("string"), F.lit("T"), _two(hour), F.lit("_"), _two(minute), F.lit("_"), _two(second))
