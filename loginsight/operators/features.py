"""Model inputs: calendar features, degree-2 expansion and per-tenant scaling."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginsight.functions.columns import calendar_columns

CALENDAR = ("epoch_s", "hour", "weekday", "is_weekend")


def calendar_features(dense: DataFrame, ts: str = "bucket") -> DataFrame:
    cols = calendar_columns(ts)
    return dense.select("*", *[c.alias(name) for name, c in cols.items()])


def polynomial_terms(names) -> list:
    """Column expressions for every degree-2 product with a constant.

    For inputs (a, b, c, d) the order is 1, a, b, c, d, a², ab, ac, ad, b², bc,
    bd, c², cd, d²: 15 terms for four inputs, 10 for three. Inputs are cast
    to double first, since squared epoch seconds overflow 64-bit integers.
    """
    x = [F.col(n).cast("double") for n in names]
    terms = [F.lit(1.0)] + x
    for i, j in combinations_with_replacement(range(len(x)), 2):
        terms.append(x[i] * x[j])
    return terms


def polynomial_features(cal: DataFrame, names=CALENDAR) -> DataFrame:
    return cal.select("tenant", "bucket", F.array(*polynomial_terms(names)).alias("features"))


def standardize_features(poly: DataFrame, width: int = 15) -> DataFrame:
    """Zero mean and unit population variance per tenant and term.

    A term whose deviation is 0 is divided by 1, so constant terms give 0. The
    statistics come from an unordered window over the tenant's rows, which
    needs no join back and keeps the NULL tenant as its own group.
    """
    w = Window.partitionBy("tenant")
    scaled = []
    for j in range(width):
        v = F.col("features")[j]
        mean = F.avg(v).over(w)
        sd = F.stddev_pop(v).over(w)
        scaled.append((v - mean) / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return poly.select("tenant", "bucket", F.array(*scaled).alias("scaled"))
