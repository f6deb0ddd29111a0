"""Scalar column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with milliseconds and zone offset; UTC prints as Z.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# The same with microseconds, for round trips that must be exact.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def idp_prefix(identity: str | Column = "idp_identity") -> Column:
    """First four characters (code points) of the identity; the whole of a shorter one."""
    c = F.col(identity) if isinstance(identity, str) else identity
    return F.substring(c, 1, 4)


def document_id(*parts: str | Column) -> Column:
    """Parts joined with ``_``; NULL if any part is NULL (``concat``, not ``concat_ws``)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("_"))
        cols.append(F.col(p) if isinstance(p, str) else p)
    return F.concat(*cols)


def normalize_alias(left: str | Column, right: str | Column) -> Column:
    """``left_right`` lower-cased with every U+0020 space removed."""
    joined = F.concat(F.col(left) if isinstance(left, str) else left, F.lit("_"),
                      F.col(right) if isinstance(right, str) else right)
    return F.replace(F.lower(joined), F.lit(" "), F.lit(""))


def iso_timestamp(ts: str | Column) -> Column:
    """A timestamp as ISO-8601 text with milliseconds and offset."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, ISO_MILLIS)


def clamp_prediction(x: str | Column) -> Column:
    """Round half to even and floor at 0; NULL stays NULL."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0), F.bround(c, 0))).cast("bigint")


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def calendar_columns(ts: str = "bucket") -> dict[str, Column]:
    """The model's calendar inputs from the UTC clock: Monday is weekday 0."""
    wd = F.weekday(F.col(ts))
    return {
        "epoch_s": epoch_seconds(ts),
        "hour": F.hour(F.col(ts)),
        "weekday": wd,
        "is_weekend": F.when(wd >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


def month_columns(ts: str = "event_time") -> dict[str, Column]:
    """Month start as a timestamp, and the UTC year and month."""
    c = F.col(ts)
    return {"month_start": F.date_trunc("month", c), "year": F.year(c), "month": F.month(c)}
