"""Per-tenant count series: buckets, gap filling and trailing history.

Series operators work on counts, never on raw messages. A hot tenant's raw
rows are reduced by a partial aggregate first, so a window partitioned by
tenant holds at most one row per bucket of the tenant's time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginsight.config import DEFAULTS, WATERMARK_DELAY


def _interval(seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def bucket_counts(tx: DataFrame, step: str = "15 minutes", time_col: str = "event_time") -> DataFrame:
    """Logins per tenant and tumbling bucket.

    Buckets are half-open, aligned to the Unix epoch and labelled by their
    start; rows with a NULL time are dropped; NULL tenant is a group.
    """
    return (
        tx.where(F.col(time_col).isNotNull())
        .groupBy("tenant", F.window(time_col, step).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("tenant", F.col("w.start").alias("bucket"), "n")
    )


def closed_buckets(counts: DataFrame, max_event_time, step_seconds: int = 900,
                   delay: str = WATERMARK_DELAY) -> DataFrame:
    """Buckets a watermark of ``max_event_time - delay`` has closed.

    This is what an append-mode stream emits when the whole input arrives in
    one micro-batch.
    """
    wm = F.lit(max_event_time).cast("timestamp") - F.expr(f"INTERVAL {delay}")
    return counts.where(F.col("bucket") + _interval(step_seconds) <= wm)


def fill_gaps(counts: DataFrame, step_seconds: int = 900) -> DataFrame:
    """Dense series per tenant: every bucket from the first to the last counted one.

    Join-free: each counted bucket expands to itself plus the empty buckets up
    to the tenant's next counted bucket, found with ``lead``. Empty buckets get
    n = 0; nothing is added before the first or after the last bucket.
    """
    step = _interval(step_seconds)
    w = Window.partitionBy("tenant").orderBy("bucket")
    with_next = counts.withColumn("_next", F.lead("bucket").over(w))
    expanded = with_next.select(
        "tenant",
        "n",
        F.posexplode(
            F.sequence(F.col("bucket"), F.coalesce(F.col("_next") - step, F.col("bucket")), step)
        ).alias("i", "b"),
    )
    return expanded.select(
        "tenant",
        F.col("b").alias("bucket"),
        F.when(F.col("i") == 0, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n"),
    )


def previous_bucket(counts: DataFrame) -> DataFrame:
    """The tenant's previous counted bucket, or NULL for its first."""
    w = Window.partitionBy("tenant").orderBy("bucket")
    return counts.withColumn("prev_bucket", F.lag("bucket").over(w))


def series_order(dense: DataFrame) -> DataFrame:
    """1-based position of each bucket in its tenant's series."""
    w = Window.partitionBy("tenant").orderBy("bucket")
    return dense.withColumn("step_no", F.row_number().over(w).cast("bigint"))


def trailing_history(dense: DataFrame, retention_seconds: int = DEFAULTS.retention_seconds,
                     step_seconds: int = DEFAULTS.step_seconds) -> DataFrame:
    """Size and sum of the history ``[t - retention, t)`` of each dense bucket.

    The series is dense on the step grid, so the frame is the previous
    ``retention / step`` rows. It is computed from a running sum and a fixed
    lag of it, which is linear in the series length; a sliding range frame
    would re-aggregate every frame.
    """
    k = retention_seconds // step_seconds
    w = Window.partitionBy("tenant").orderBy("bucket")
    running = dense.withColumn("_pos", F.row_number().over(w) - 1).withColumn(
        "_cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    lagged = F.coalesce(F.lag("_cum", k + 1).over(w), F.lit(0))
    return (
        running.withColumn("history_n", F.least(F.col("_pos"), F.lit(k)).cast("bigint"))
        .withColumn("history_sum", (F.col("_cum") - F.col("n") - lagged).cast("bigint"))
        .withColumn("is_ready", F.col("history_n") >= DEFAULTS.min_history)
        .drop("_pos", "_cum")
    )


def tenant_history_arrays(dense: DataFrame, retention_seconds: int = DEFAULTS.retention_seconds) -> DataFrame:
    """The forecast state after each tenant's last bucket, as two arrays.

    Entries are the dense buckets later than ``last - retention`` up to and
    including the last one, so a group never holds more than
    ``retention / step`` entries whatever the data volume.
    """
    w = Window.partitionBy("tenant")
    last = F.max("bucket").over(w)
    kept = dense.withColumn("last_bucket", last).where(
        F.col("bucket") > F.col("last_bucket") - _interval(retention_seconds)
    )
    packed = kept.groupBy("tenant", "last_bucket").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("h")
    )
    return packed.select(
        "tenant",
        "last_bucket",
        F.col("h.bucket").alias("buckets"),
        F.col("h.n").alias("counts"),
    )


def walk_forward_mean(dense: DataFrame, retention_seconds: int = DEFAULTS.retention_seconds,
                      step_seconds: int = DEFAULTS.step_seconds,
                      min_history: int = DEFAULTS.min_history) -> DataFrame:
    """Walk-forward forecast and correction with the history mean as the model.

    At each dense bucket t whose history holds at least ``min_history`` points,
    the mean m of the history is the forecast for t and the correction for
    t - step. Rounding is half to even.
    """
    hist = trailing_history(dense, retention_seconds, step_seconds).where(
        F.col("history_n") >= min_history
    )
    m = F.greatest(F.lit(0), F.bround(F.col("history_sum") / F.col("history_n"), 0)).cast("bigint")
    rows = hist.select(
        "tenant",
        F.explode(
            F.array(
                F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("is_after_retrain")),
                F.struct((F.col("bucket") - _interval(step_seconds)).alias("bucket"),
                         F.lit(True).alias("is_after_retrain")),
            )
        ).alias("r"),
        m.alias("predicted"),
    )
    return rows.select("tenant", "r.bucket", "predicted", "r.is_after_retrain")
