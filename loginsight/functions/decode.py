"""Decoding of topic payloads with fixed schemas.

One strict rule decides what a message is: the whole value must be exactly one
JSON object in valid UTF-8. Anything else (cut off, an array, text after the
object, single quotes) decodes to NULLs and counts as undecodable. Within an
object, unknown fields are ignored, names are case-sensitive, and a missing,
JSON-null or unconvertible field is NULL on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginsight.schemas import COUNT_FIELDS, TX_FIELDS, WIDE_FIELDS


def payload_text(col: str = "value") -> Column:
    """The message value as text; binary payloads are UTF-8."""
    return F.col(col).cast("string")


#: ISO-8601 date-times: T or a space, optional seconds and fraction, optional zone Z, +HHMM or +HH:MM.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
_END = "~end"


def iso_time(text: Column) -> Column:
    """The instant that an ISO-8601 date-time names; NULL for any other text. No zone means UTC."""
    full = F.regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    return F.when(text.rlike(ISO_TIME), full.try_cast("timestamp"))


def parsed(df: DataFrame, fields, keep: Iterable[str], source: str = "value") -> DataFrame:
    """``keep`` and the message as ``_msg``, NULL unless its whole text is one JSON object; times stay text.

    A JSON parser stops at the end of the first value and ignores what follows.
    So the text is parsed as the first of two array elements; the second holds
    the text's own hash, which is found in its place only if the text is one
    whole value.

    Spark copies a column's expression into every filter on it, and would parse each
    message once for each copy. It never copies an expression that depends on where
    it runs, so the parse stands below a condition on the partition that always holds.
    """
    schema = T.StructType([T.StructField(wire, T.StringType() if isinstance(typ, T.TimestampType) else typ) for wire, _, typ in fields])
    return _whole_objects(df, T.StructType([*schema, T.StructField(_END, T.LongType())]), keep, source)


def parsed_fields(df: DataFrame, keep: Iterable[str], source: str = "value") -> DataFrame:
    """``keep`` and all top-level fields of the message as ``_msg``, a map of variants; NULL as in :func:`parsed`."""
    return _whole_objects(df, T.MapType(T.StringType(), T.VariantType()), keep, source)


def _whole_objects(df: DataFrame, schema: T.DataType, keep: Iterable[str], source: str) -> DataFrame:
    text = payload_text(source)
    mark = F.xxhash64(text)
    pair = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]"))
    both = F.from_json(pair, T.ArrayType(schema), {"allowSingleQuotes": "false"})
    once = df.select(*keep, F.when((F.spark_partition_id() >= 0) & F.is_valid_utf8(text), both).alias("_both"), mark.alias("_mark"))
    whole = (F.size("_both") == 2) & (F.get("_both", F.lit(1))[_END].cast("long") == F.col("_mark"))
    return once.select(*keep, F.when(whole, F.get("_both", F.lit(0))).alias("_msg"))


def field(wire: str, typ: T.DataType) -> Column:
    """A field of ``_msg`` with its type."""
    value = F.col(f"_msg.`{wire}`")
    return iso_time(value) if isinstance(typ, T.TimestampType) else value


def _decode(df: DataFrame, fields, keep: Iterable[str], source: str) -> DataFrame:
    keep = list(keep)
    return parsed(df, fields, keep, source).select(*keep, *[field(wire, typ).alias(name) for wire, name, typ in fields])


def decode_transactions(
    msgs: DataFrame,
    keep: Iterable[str] = (),
    columns: Iterable[str] | None = None,
    source: str = "value",
) -> DataFrame:
    """Parse each message into the ten typed login columns.

    ``columns`` restricts the parsed fields to the ones a job needs, so the JSON
    parser materialises nothing else; ``keep`` carries message columns such as
    ``partition`` and ``offset`` through.
    """
    fields = TX_FIELDS
    if columns is not None:
        wanted = set(columns)
        fields = tuple(f for f in TX_FIELDS if f[1] in wanted)
    return _decode(msgs, fields, keep, source)


def decode_wide(msgs: DataFrame, keep: Iterable[str] = (), columns: Iterable[str] | None = None) -> DataFrame:
    """Parse each message into the 25-field wide record, under the wire names."""
    fields = tuple((name, name, typ) for name, typ in WIDE_FIELDS)
    if columns is not None:
        wanted = set(columns)
        fields = tuple(f for f in fields if f[0] in wanted)
    return _decode(msgs, fields, keep, "value")


def decode_counts(msgs: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parse count-topic messages into (tenant, bucket, n)."""
    out = _decode(msgs, COUNT_FIELDS, keep, "value")
    return out.select(*keep, "tenant", "bucket", "n")


def resolve_event_time(wide: DataFrame) -> DataFrame:
    """Event time of a wide record.

    The response instant wins when its UTC year is after 2000; otherwise, NULL
    included, the creation time is used. ``coalesce`` would be wrong: the
    placeholder instant 2000-01-01 is not NULL but must fall back.
    """
    resp = F.col("Response_IssueInstant")
    return wide.withColumn(
        "event_time",
        F.when(F.year(resp) > 2000, resp).otherwise(F.col("Timestamp_creation")),
    )
