"""Typed parsing of the daily ledger CSV drop, one physical line per row.

The drop arrives as rows ``(feed, file_name, line_no, line)``.  Line 1 of each
file is a header and is skipped whatever its names; fields bind by position to
the feed's published columns.  Parsing is done with native string and cast
expressions, so it runs in whole-stage generated code on every executor.

Field rules, per feed column type:

* ``INT`` id: optional minus and digits within 32 bits, else NULL.
* ``TIMESTAMP``: ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss``, an optional
  1-6 digit fraction and an optional ``Z`` or ``+00:00``, read as UTC;
  impossible dates and any other form are NULL.
* ``DECIMAL(38,18)`` amount: optional minus, digits and an optional fraction,
  rounded half-up to 18 places; anything else, or more than 20 integer digits,
  is NULL.
* strings are kept exactly as given.

Missing and empty fields are NULL and extra fields are ignored (permissive
mode).  :func:`strict_rejects` lists the lines that strict mode refuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio.sources.tables import FEEDS

# A comma and the field after it: text and quoted parts up to the next comma outside quotes.  A quote
# that is never closed runs to the end of the line.  Possessive, so long fields need no backtracking.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# Patterns end in \z: a $ would also match before a last carriage return.
_INT = r"^-?[0-9]+\z"
_TIMESTAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|\+00:00)?\z"
_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?\z"
_MAX_INTEGER_DIGITS = 20


def text_line() -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(F.col("line"), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """The line's fields: split on commas outside double quotes, enclosing quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))


def parse_int(field: Column) -> Column:
    """A 32-bit integer; NULL when malformed or out of range."""
    return F.when(field.rlike(_INT), field.try_cast("int"))


def parse_timestamp(field: Column) -> Column:
    """A UTC instant from the accepted text forms; NULL for anything else or impossible dates."""
    date = F.regexp_extract(field, _TIMESTAMP, 1)
    time = F.regexp_extract(field, _TIMESTAMP, 2)
    frac = F.rpad(F.regexp_extract(field, _TIMESTAMP, 4), 6, "0")
    text = F.concat(date, F.lit(" "), time, F.lit("."), frac, F.lit("+00:00"))
    return F.when(
        field.rlike(_TIMESTAMP), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    )


def parse_amount(field: Column) -> Column:
    """An exact DECIMAL(38,18), rounded half-up; NULL when malformed or over 20 integer digits."""
    integer_digits = F.length(F.regexp_extract(field, r"^-?0*([0-9]*)", 1))
    ok = field.rlike(_AMOUNT) & (integer_digits <= _MAX_INTEGER_DIGITS)
    return F.when(ok, field.try_cast(T.DecimalType(38, 18)))


def _typed(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return parse_int(field)
    if isinstance(dtype, T.TimestampType):
        return parse_timestamp(field)
    if isinstance(dtype, T.DecimalType):
        return parse_amount(field)
    return field


def data_lines(ledger_lines: DataFrame, feed: str) -> DataFrame:
    """The feed's data lines: not line 1 and not empty once a final carriage return is dropped."""
    return (
        ledger_lines.where((F.col("feed") == feed) & (F.col("line_no") > 1))
        .withColumn("text", text_line())
        .where(F.col("text") != "")
    )


def _field(i: int) -> Column:
    f = F.get(F.col("fields"), i)
    return F.when(f != "", f)


def parse_feed(ledger_lines: DataFrame, feed: str, keep_position: bool = False) -> DataFrame:
    """Typed rows of one feed of the drop; every data line gives exactly one row.

    With ``keep_position`` the ``file_name`` and ``line_no`` of each row are
    kept in front of the typed columns.
    """
    _, schema = FEEDS[feed]
    lines = data_lines(ledger_lines, feed).withColumn("fields", split_fields(F.col("text")))
    typed = [_typed(_field(i), f.dataType).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    position = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return lines.select(*position, *typed)


def _field_failures(schema: T.StructType) -> Column:
    """The first reason a line's fields do not fully conform, or NULL."""
    n = len(schema.fields)
    count = F.size(F.col("fields"))
    reason = F.when(count != n, F.concat(F.lit(f"expected {n} fields, found "), count.cast("string")))
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("fields"), i)
        reason = reason.when(raw == "", F.lit(f"empty {f.name}"))
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (T.IntegerType, T.TimestampType, T.DecimalType)):
            raw = F.get(F.col("fields"), i)
            reason = reason.when(_typed(raw, f.dataType).isNull(), F.lit(f"unparsable {f.name}"))
    return reason


def strict_rejects(ledger_lines: DataFrame) -> DataFrame:
    """Every data line of every feed that strict mode refuses, once per (file_name, line_no)."""
    parts = []
    for feed, (_, schema) in FEEDS.items():
        lines = data_lines(ledger_lines, feed).withColumn("fields", split_fields(F.col("text")))
        parts.append(
            lines.select("feed", "file_name", "line_no", _field_failures(schema).alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    rejects = parts[0]
    for p in parts[1:]:
        rejects = rejects.unionByName(p)
    return rejects.dropDuplicates(["file_name", "line_no"])


def published_header(feed: str) -> str:
    _, schema = FEEDS[feed]
    return ",".join(schema.fieldNames())


def file_audit(ledger_lines: DataFrame) -> DataFrame:
    """Per delivered file: header conformance, delivery count, data-line count and CRLF use."""
    expected = F.create_map(*[x for feed in FEEDS for x in (F.lit(feed), F.lit(published_header(feed)))])
    rows = ledger_lines.select(
        "feed",
        "file_name",
        "line_no",
        text_line().alias("text"),
        F.col("line").endswith("\r").alias("cr"),
    )
    return rows.groupBy("file_name").agg(
        F.first("feed").alias("feed"),
        F.coalesce(
            F.min(F.when(F.col("line_no") == 1, F.col("text") == F.element_at(expected, F.col("feed")))),
            F.lit(False),
        ).alias("header_ok"),
        F.count(F.when(F.col("line_no") == 1, 1)).alias("deliveries"),
        # A data line is one the parser keeps: past line 1 and not empty once
        # a final carriage return is dropped.
        F.count_distinct(F.when((F.col("line_no") > 1) & (F.col("text") != ""), F.col("line_no"))).alias(
            "data_lines"
        ),
        F.coalesce(F.max("cr"), F.lit(False)).alias("crlf"),
    ).select("feed", "file_name", "header_ok", "deliveries", "data_lines", "crlf")


def landed_lines(spark, path: str | list[str], feed: str) -> DataFrame:
    """Delivered CSV files as rows ``(feed, file_name, line_no, line)``, the form the parser takes.

    ``file_name`` is the full path, as folders may hold files of the same name.
    Files are read as text split on line feeds only, so a carriage return
    stays at the end of its line.  Line numbers are computed without sorting
    any file in one task: each read split counts its lines, a small table of
    splits gives every split its line offset within its file, and a line's
    number is that offset plus its position in the split.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("_path", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    return raw.join(offsets, ["_path", "_block"]).select(
        F.lit(feed).alias("feed"),
        F.col("_path").alias("file_name"),
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
