"""How many logins a live count would lose to its watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_SECONDS = 900


def _with_earlier_max(tx: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_before``: the column's maximum over all messages that arrived earlier.

    A single running maximum would need all messages in one task. So it is taken
    within each second of arrival, over the seconds of each day, and over the
    days; every window stays small, and each level hands on one row per part.
    """
    tx = tx.withColumns({"_second": F.unix_seconds("timestamp"), "_day": F.unix_date(F.to_date("timestamp"))})
    seconds = tx.groupBy("_day", "_second").agg(*[F.max(c).alias(c) for c in columns])
    days = seconds.groupBy("_day").agg(*[F.max(c).alias(c) for c in columns])

    def before(c: str, order: Sequence[str], part: Sequence[str] = ()) -> Column:
        w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.max(c).over(w)

    days = days.select("_day", *[before(c, ["_day"]).alias(f"{c}_d") for c in columns])
    seconds = seconds.select("_day", "_second", *[before(c, ["_second"], ["_day"]).alias(f"{c}_s") for c in columns])
    earlier = seconds.join(days, "_day").select(
        "_second", *[F.greatest(f"{c}_d", f"{c}_s").alias(f"{c}_e") for c in columns]
    )
    arrival = ["timestamp", "partition", "offset"]
    within = tx.withColumns({f"{c}_w": before(c, arrival, ["_second"]) for c in columns})
    return within.join(earlier, "_second").select(
        *[c for c in tx.columns if not c.startswith("_")],
        *[F.greatest(f"{c}_e", f"{c}_w").alias(f"{c}_before") for c in columns],
    )


def late_login_losses(tx: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Logins per tenant that counting with each watermark delay (in seconds) drops as late.

    ``tx`` holds ``tenant``, ``event_time`` and the arrival (``timestamp``,
    ``partition``, ``offset``); rows without an event time are ignored. A login is
    lost if its bucket had closed before it arrived. ``lost_guarded`` leaves
    messages dated after their own arrival out of the watermark, which shows the
    harm that mistyped future dates do.
    """
    timed = tx.where(F.col("event_time").isNotNull()).select(
        "tenant", "timestamp", "partition", "offset",
        F.unix_micros("event_time").alias("seen"),
        F.when(F.col("event_time") <= F.col("timestamp"), F.unix_micros("event_time")).alias("guarded"),
    )
    step = STEP_SECONDS * 1_000_000
    closes = F.floor(F.col("seen") / F.lit(step)) * step + step
    arrived = _with_earlier_max(timed, ["seen", "guarded"]).select(
        "tenant", (F.col("seen_before") - closes).alias("late"), (F.col("guarded_before") - closes).alias("late_guarded")
    )
    lost = [F.count_if(F.col(c) >= d * 1_000_000).alias(f"{c}_{d}") for d in delays for c in ("late", "late_guarded")]
    totals = arrived.groupBy("tenant").agg(F.count(F.lit(1)).alias("logins"), *lost)
    rows = F.array(*[
        F.struct(F.lit(d).cast("bigint").alias("delay_seconds"), F.col(f"late_{d}").alias("lost"),
                 F.col(f"late_guarded_{d}").alias("lost_guarded"))
        for d in delays
    ])
    return totals.select("tenant", "logins", F.explode(rows).alias("r")).select(
        "r.delay_seconds", "tenant", "logins", "r.lost", "r.lost_guarded"
    )
