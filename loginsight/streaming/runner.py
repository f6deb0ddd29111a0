"""Running streaming queries to completion, and what they read and dropped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

ARRIVED = "arrived"


def observed(tx: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``tx`` with a count, for each micro-batch, of the messages that have an event time."""
    return tx.observe(ARRIVED, F.count(time_col).alias("messages"))


class ArrivalLog(StreamingQueryListener):
    """Writes the observed number of messages of each committed micro-batch below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.rows = spark, path, []

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        seen = event.progress.observedMetrics.get(ARRIVED)
        if seen is not None:
            self.rows.append((str(event.progress.id), event.progress.batchId, seen["messages"]))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def save(self) -> None:
        self.spark.createDataFrame(self.rows, "query string, batch_id bigint, messages bigint").write.parquet(f"{self.path}/{uuid.uuid4().hex[:12]}")


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def late_messages(spark: SparkSession, arrivals: str, appended: DataFrame, checkpoint: str) -> int:
    """How many messages a stream of closed counts has dropped as late.

    These are the messages that arrived (the logs below ``arrivals``) and are counted
    neither in an appended bucket nor in one that the stream still keeps open.
    """
    log = spark.read.option("recursiveFileLookup", "true").parquet(arrivals).dropDuplicates(["query", "batch_id"])
    open_buckets = spark.read.format("statestore").load(checkpoint).select(F.sum("value.count").alias("n"))
    total = lambda df, c: df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]
    return total(log, "messages") - total(appended, "n") - total(open_buckets, "n")
