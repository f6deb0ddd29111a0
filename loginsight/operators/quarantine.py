"""Messages that cannot be counted correctly, with the reason."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginsight.functions.decode import field, parsed
from loginsight.schemas import TX_FIELDS


def with_reason(msgs: DataFrame, fields, keep: Iterable[str]) -> DataFrame:
    """``keep``, the decoded ``fields`` and why the message cannot be counted as ``reason``, NULL if it can.

    The first failing check counts. not_object: the value is not one JSON object (empty,
    truncated, an array, followed by other text, invalid UTF-8); no_tenant: tenant NULL;
    no_time: event time NULL. ``fields`` must hold those two.
    """
    keep = list(keep)
    dec = parsed(msgs, fields, keep).select(*keep, F.col("_msg").isNull().alias("_not_object"), *[field(wire, typ).alias(name) for wire, name, typ in fields])
    reason = (
        F.when(F.col("_not_object"), F.lit("not_object"))
        .when(F.col("tenant").isNull(), F.lit("no_tenant"))
        .when(F.col("event_time").isNull(), F.lit("no_time"))
    )
    return dec.withColumn("reason", reason).drop("_not_object")


def undecodable_messages(msgs: DataFrame) -> DataFrame:
    """Messages that cannot be counted correctly, as they came, with the ``reason``."""
    keep = ["partition", "offset", "key", "value"]
    fields = [f for f in TX_FIELDS if f[1] in ("tenant", "event_time")]
    return with_reason(msgs, fields, keep).select(*keep, "reason").where(F.col("reason").isNotNull())
