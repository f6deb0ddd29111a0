"""Exact order statistics of integer columns without holding a group's values.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which one busy topic partition or a table of unique ids
can make arbitrarily large. Here each pass counts the values of every group
in a fixed number of equal-width buckets of its current range (an ordinary
partial aggregate), and the range narrows to the bucket holding the wanted
rank. Only ``groups x BUCKETS`` counts reach the driver per pass, and a 64-bit
range resolves in at most eight passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 256


def _lookup(values: dict, key: Column) -> Column:
    pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(int(v)).cast("bigint"))]
    return F.element_at(F.create_map(*pairs), key)


def _select_ranks(v: DataFrame, want: dict) -> dict:
    """Value of 0-based rank ``r`` per group; ``want`` maps group to (r, min, max)."""
    state = {g: list(t) for g, t in want.items()}
    found = {}
    while True:
        for g in [g for g, (_, lo, hi) in state.items() if lo == hi]:
            found[g] = state.pop(g)[1]
        if not state:
            return found
        width = {g: (hi - lo) // BUCKETS + 1 for g, (_, lo, hi) in state.items()}
        framed = v.select(
            "_g", "_v",
            _lookup({g: s[1] for g, s in state.items()}, F.col("_g")).alias("_lo"),
            _lookup({g: s[2] for g, s in state.items()}, F.col("_g")).alias("_hi"),
            _lookup(width, F.col("_g")).alias("_w"),
        ).where(F.col("_lo").isNotNull() & (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        counts = framed.groupBy("_g", F.expr("(_v - _lo) div _w").alias("_b")).count().collect()
        per_group: dict = {}
        for row in counts:
            per_group.setdefault(row["_g"], []).append((int(row["_b"]), int(row["count"])))
        for g, buckets in per_group.items():
            r, lo, hi = state[g]
            seen = 0
            for b, c in sorted(buckets):
                if seen + c > r:
                    state[g] = [r - seen, lo + b * width[g], min(hi, lo + (b + 1) * width[g] - 1)]
                    break
                seen += c


def floor_medians(df: DataFrame, value: str, by: str | None = None) -> dict:
    """Median of ``value`` per ``by`` group (or overall under key 0), rounded down.

    Equals ``floor(percentile(value, 0.5))``: the mean of the two middle values
    for an even count. NULL values are ignored; a group of only NULLs is absent.
    """
    key = F.col(by) if by else F.lit(0)
    v = df.select(key.alias("_g"), F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    stats = v.groupBy("_g").agg(
        F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    ).collect()
    low = _select_ranks(v, {r["_g"]: ((r["n"] - 1) // 2, r["lo"], r["hi"]) for r in stats})
    high = _select_ranks(v, {r["_g"]: (r["n"] // 2, r["lo"], r["hi"]) for r in stats})
    return {g: (low[g] + high[g]) // 2 for g in low}
