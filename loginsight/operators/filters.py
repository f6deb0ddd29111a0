"""Row filters on decoded logins and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginsight.config import EXCLUDED_PREFIXES, FORECAST_CUTOFF
from loginsight.functions.columns import idp_prefix


def prefix_passes(prefix: Column, deny: Sequence[str] = EXCLUDED_PREFIXES) -> Column:
    """True for a non-NULL prefix outside ``deny``; the comparison is case-sensitive."""
    return prefix.isNotNull() & ~prefix.isin(*deny)


def exclude_idp_prefixes(tx: DataFrame, deny: Sequence[str] = EXCLUDED_PREFIXES,
                         identity: str = "idp_identity") -> DataFrame:
    """Drop test identities (and missing ones); adds the ``prefix`` column."""
    out = tx.withColumn("prefix", idp_prefix(identity))
    return out.where(prefix_passes(F.col("prefix"), deny))


def require_issuer(wide: DataFrame, deny: Sequence[str] = EXCLUDED_PREFIXES) -> DataFrame:
    """Wide logins passing the prefix filter that name an issuer (the empty issuer stays)."""
    out = exclude_idp_prefixes(wide, deny, identity="uniqueIdpIdentity")
    return out.where(F.col("Response_Issuer").isNotNull())


def after_cutoff(counts: DataFrame, cutoff: str = FORECAST_CUTOFF, col: str = "bucket") -> DataFrame:
    """Buckets strictly later than ``cutoff``; the midnight bucket of the cutoff is dropped."""
    return counts.where(F.col(col) > F.to_timestamp(F.lit(cutoff)))


def is_diagnostic(tag: Column) -> Column:
    """Collector diagnostics are tagged ``fluent`` or ``fluent.*`` (case-sensitive)."""
    return (tag == "fluent") | tag.startswith("fluent.")


def route_by_tag(df: DataFrame, tag: str = "tag") -> DataFrame:
    """Keep collector diagnostics out of the event stream."""
    return df.where(~is_diagnostic(F.col(tag)))
