"""Streaming counts: closed buckets, published count messages and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginsight.config import WATERMARK_DELAY
from loginsight.functions.columns import ISO_MILLIS, document_id, idp_prefix, iso_timestamp
from loginsight.operators.filters import exclude_idp_prefixes, prefix_passes, require_issuer


def closed_bucket_counts(tx: DataFrame, step: str = "15 minutes", delay: str = WATERMARK_DELAY,
                         time_col: str = "event_time") -> DataFrame:
    """Counts per tenant and bucket, each emitted once when the watermark closes it.

    The watermark is the largest event time seen, over all tenants, minus
    ``delay``. In append mode a bucket is final when emitted; a message for a
    bucket that has already closed is dropped and counted in the query's
    ``numRowsDroppedByWatermark``; an old message in an open bucket counts.
    """
    return (
        tx.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, delay)
        .groupBy("tenant", F.window(time_col, step).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("tenant", F.col("w.start").alias("bucket"), "n")
    )


def encode_counts(counts: DataFrame, key_by_bucket: bool = False) -> DataFrame:
    """Count messages: JSON with Date, User_Name (omitted when NULL) and TransactionsCount.

    The key is the tenant, or with ``key_by_bucket`` the tenant, ``_`` and the
    bucket start as ``yyyy-MM-dd HH:mm:ss``; NULL for the NULL tenant.
    """
    payload = F.struct(
        F.col("bucket").alias("Date"),
        F.col("tenant").alias("User_Name"),
        F.col("n").alias("TransactionsCount"),
    )
    key = F.col("tenant")
    if key_by_bucket:
        key = F.concat(F.col("tenant"), F.lit("_"), F.date_format("bucket", "yyyy-MM-dd HH:mm:ss"))
    return counts.select(key.alias("key"), F.to_json(payload, {"timestampFormat": ISO_MILLIS}).alias("value"))


def running_totals(tx: DataFrame, dim: str) -> DataFrame:
    """All-time totals per tenant and dimension; in update mode only changed groups are emitted.

    Event time is not part of the key, so late messages count and no state
    expires. For ``prefix`` test identities are excluded first.
    """
    src = exclude_idp_prefixes(tx) if dim == "prefix" else tx
    return src.groupBy("tenant", dim).agg(F.count(F.lit(1)).alias("n"))


def running_totals_together(tx: DataFrame, dims: Sequence[str]) -> DataFrame:
    """``running_totals`` of several dimensions in one aggregate: tenant, dimension, value and n.

    Each login counts once for each dimension, so the topic is read and parsed once.
    """
    tx = tx.withColumn("prefix", idp_prefix("idp_identity")) if "prefix" in dims else tx
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    counted = tx.select("tenant", F.inline(values)).where((F.col("dimension") != "prefix") | prefix_passes(F.col("value")))
    return counted.groupBy("tenant", "dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def as_documents(totals: DataFrame, dim: str) -> DataFrame:
    """Totals as store documents: id is ``tenant_value`` (NULL if either is) and created_at is ISO text."""
    return totals.select(
        "tenant",
        dim,
        "n",
        document_id("tenant", dim).alias("id"),
        iso_timestamp(F.current_timestamp()).alias("created_at"),
    )


def new_tenants(tx: DataFrame) -> DataFrame:
    """Each tenant the first time it appears, however late; state keeps the seen set."""
    return tx.select("tenant").dropDuplicates(["tenant"])


def new_idps(wide: DataFrame) -> DataFrame:
    """Each (issuer, prefix) pair passing the issuer filter, the first time it appears."""
    kept = require_issuer(wide).select(F.col("Response_Issuer").alias("issuer"), "prefix")
    return kept.dropDuplicates(["issuer", "prefix"])
