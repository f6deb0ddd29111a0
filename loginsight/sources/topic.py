"""The keyed message topics, as a Kafka source delivers them.

A topic is read either from Kafka (``format="kafka"``) or from a Parquet
folder holding the same columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``). Kafka options
are passed through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginsight.schemas import MESSAGE_SCHEMA
from loginsight.session import ensure_utc


def _options(fmt: str, options: Mapping[str, str] | None) -> dict[str, str]:
    """The caller's options; Kafka starts at the earliest offset unless they say otherwise."""
    return ({"startingOffsets": "earliest"} if fmt == "kafka" else {}) | dict(options or {})


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """The whole topic as a bounded table."""
    ensure_utc(spark)
    reader = spark.read.format(fmt).options(**_options(fmt, options))
    if fmt == "kafka":
        return reader.load()
    return reader.load(path)


def stream_topic(spark: SparkSession, folder: str, file_glob: str | None = None, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream, from its earliest offset unless the options name others.

    On files the folder is streamed (a single-file path cannot be), optionally
    narrowed to one file name with ``file_glob``.
    """
    ensure_utc(spark)
    reader = spark.readStream.format(fmt).options(**_options(fmt, options))
    if fmt == "kafka":
        return reader.load()
    reader = reader.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_starting_offsets(topic: str, offsets: Mapping[int, int]) -> str:
    """``startingOffsets`` JSON for a Kafka source; -2 means earliest."""
    import json

    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def scan_from_offsets(msgs: DataFrame, offsets: Mapping[int, int]) -> DataFrame:
    """Messages at or after the start offset of their partition, inclusive.

    Partitions missing from ``offsets`` start at their earliest offset. On
    files this is a filter that Parquet statistics can prune.
    """
    cond: Column = ~F.col("partition").isin(*map(int, offsets))
    for p, o in sorted(offsets.items()):
        cond = cond | ((F.col("partition") == int(p)) & (F.col("offset") >= int(o)))
    return msgs.where(cond) if offsets else msgs


def median_offsets(msgs: DataFrame) -> dict[int, int]:
    """Median offset per partition, rounded down, computed without gathering any partition's offsets."""
    from loginsight.operators.order_stats import floor_medians

    return {int(p): int(m) for p, m in floor_medians(msgs, "offset", "partition").items()}


def write_topic(df: DataFrame, path: str, mode: str = "append", compression: str = "gzip") -> None:
    """Write (key, value[, ...]) messages to a topic folder, compressed."""
    df.write.mode(mode).option("compression", compression).parquet(path)
