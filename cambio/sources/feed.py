"""Decoding of landed order-book websocket frames.

A landed frame is a row ``(seq, received_at, value)`` where ``value`` is the
frame's JSON text.  Each frame is parsed once, with ``from_json`` against a fixed
schema; numeric fields accept only JSON numbers (a quoted number is NULL) and
integer fields only JSON integers.  Fields that must be JSON strings are parsed
as variants, which keep the type they have in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEVEL = T.StructType(
    [
        T.StructField("o", T.VariantType()),
        T.StructField("r", T.DoubleType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("d", T.LongType()),
        T.StructField("s", T.VariantType()),
    ]
)
#: The numbers of a level, without the strings that few questions need.
LEVEL_NUMBERS = T.StructType([f for f in LEVEL.fields if f.name not in ("o", "s")])

# Landed frames: source offset, landing instant and the frame's JSON text.
FRAME_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _message(level: T.DataType) -> T.StructType:
    sides = T.StructType([T.StructField(side, T.ArrayType(level)) for side in ("bids", "asks")])
    return T.StructType(
        [
            T.StructField("type", T.VariantType()),
            T.StructField("book", T.VariantType()),
            T.StructField("payload", sides),
            T.StructField("sent", T.LongType()),
        ]
    )


def string_value(field: Column) -> Column:
    """The text of a variant that holds a JSON string; NULL for anything else."""
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def number_value(field: Column) -> Column:
    """The value of a variant that holds a JSON number, as a double; NULL for anything else."""
    is_number = F.schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(field, "$", "double"))


def decode(frames: DataFrame, value: str = "value", level: T.DataType = LEVEL_NUMBERS) -> DataFrame:
    """Adds the decoded frame columns to ``frames``.

    Added columns: ``valid_json`` (the text is a JSON object), ``type`` and
    ``book`` (top-level strings), ``sent`` (top-level integer) and ``payload``
    (an object with ``bids`` and ``asks`` arrays of ``level``).  Any text gives
    a row: what it does not hold is NULL.  A side with an element that cannot
    be a ``level`` is NULL as a whole; variant levels take every element.
    """
    v = F.col(value)
    # The parser stops at the end of the first value.  The frame must therefore be the first element of
    # an array and be followed by a second one, which carries the length of the text.
    text = F.concat(F.lit("["), v, F.lit(',{"sent":'), F.length(v), F.lit("}]"))
    elements = F.from_json(text, T.ArrayType(_message(level)), _JSON_OPTIONS)
    # The parse sits in a generator so filters on decoded fields cannot be
    # pushed below it, which would copy the parse into every predicate.
    parsed = frames.select("*", F.explode(F.array(elements)).alias("_m"))
    whole = (F.size("_m") == 2) & (F.get("_m", 1).getField("sent") == F.length(v)) & F.get("_m", 0).isNotNull()
    parsed = parsed.withColumn("valid_json", F.coalesce(whole, F.lit(False)))

    def field(name: str) -> Column:
        return F.when(F.col("valid_json"), F.get("_m", 0).getField(name))

    return parsed.select(
        *[F.col(c) for c in frames.columns],
        "valid_json",
        string_value(field("type")).alias("type"),
        string_value(field("book")).alias("book"),
        field("sent").alias("sent"),
        field("payload").alias("payload"),
    )


def one_per_seq(rows: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows sharing a seq come from copies of one landed frame and are equal, so
    a plain distinct keeps one; its hash aggregation runs in generated code.
    """
    return rows.distinct()


def text_frames(lines: DataFrame) -> DataFrame:
    """Frames from a text landing, one JSON message a line, as ``received_at`` and ``value``.

    ``lines`` has the column ``value`` as Spark's text reader gives it.  A file's
    time of landing stands for the frame's.  Text has no offsets, so a message
    that comes again is another message.
    """
    return lines.select(F.col("_metadata.file_modification_time").alias("received_at"), "value")
