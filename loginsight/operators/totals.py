"""All-time totals and distinct sets per tenant.

Every total is a plain ``groupBy().count()``: Spark aggregates each partition
before the shuffle, so a tenant holding a third of all messages costs one
partial row per task rather than a third of the data in one task. No
repartition by tenant is done first; that would defeat the partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginsight.config import EXCLUDED_PREFIXES
from loginsight.functions.columns import idp_prefix, month_columns
from loginsight.operators.filters import exclude_idp_prefixes, prefix_passes

# The five running-count dimensions: (dimension name, decoded column).
DIMENSIONS = (
    ("idp", "prefix"),
    ("auth_type", "auth_type"),
    ("instance_type", "instance_type"),
    ("attr_set", "attr_set"),
    ("auth_level", "auth_level"),
)


def distinct_tenants(tx: DataFrame) -> DataFrame:
    """Each tenant once, compared exactly; NULL is one row if it occurs."""
    return tx.select("tenant").distinct()


def distinct_idps(wide_kept: DataFrame) -> DataFrame:
    """Distinct (issuer, prefix) pairs of rows kept by the issuer filter."""
    return wide_kept.select("issuer", "prefix").distinct()


def count_by(tx: DataFrame, dim: str) -> DataFrame:
    """Logins per tenant and ``dim``; NULL is a group in either column."""
    return tx.groupBy("tenant", dim).agg(F.count(F.lit(1)).alias("n"))


def idp_totals(tx: DataFrame) -> DataFrame:
    """Logins per tenant and identity-provider prefix, test identities excluded."""
    return count_by(exclude_idp_prefixes(tx), "prefix")


def dimension_totals(tx: DataFrame, deny=EXCLUDED_PREFIXES) -> DataFrame:
    """The five totals in one long table from a single scan and one aggregate.

    Each login is unpivoted into one row per dimension; the idp row is dropped
    for test identities, exactly as ``idp_totals`` does.
    """
    prefix = idp_prefix("idp_identity")
    pairs = []
    for dim, col in DIMENSIONS:
        value = prefix if dim == "idp" else F.col(col)
        keep = prefix_passes(prefix, deny) if dim == "idp" else F.lit(True)
        pairs.append(F.struct(F.lit(dim).alias("dimension"), value.alias("value"), keep.alias("keep")))
    long = tx.select("tenant", F.explode(F.array(*pairs)).alias("d")).select("tenant", "d.*")
    return (
        long.where("keep")
        .groupBy("tenant", "dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_idp_totals(tx: DataFrame) -> DataFrame:
    """Logins per tenant, UTC calendar month and prefix; NULL event times are left out."""
    kept = exclude_idp_prefixes(tx).where(F.col("event_time").isNotNull())
    return (
        kept.withColumn("month_start", month_columns()["month_start"])
        .groupBy("tenant", "month_start", "prefix")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def total_count(msgs: DataFrame) -> DataFrame:
    """Number of messages, malformed and redelivered ones included."""
    return msgs.agg(F.count(F.lit(1)).alias("n"))
