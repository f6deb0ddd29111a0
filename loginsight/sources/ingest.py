"""Incremental ingest of the login table into the transactions topic.

Each poll lands the rows past the saved id cursor, publishes them keyed by
tenant, then saves the new cursor. The landed rows are written under the
cursor they were polled from, so a retried poll replaces its own output, and
the cursor is saved only after the write: a rerun with the saved cursor lands
nothing twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loginsight.sources.database import records_as_tx, rows_after
from loginsight.sources.feeds import encode_events


class CursorIngest:
    def __init__(self, spark: SparkSession, state_dir: str, topic_dir: str, start_cursor: int = 0):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.topic_dir = topic_dir.rstrip("/")
        self.start_cursor = int(start_cursor)

    def cursor(self) -> int:
        """The last saved cursor, or the start cursor before the first poll."""
        try:
            row = self.spark.read.parquet(f"{self.state_dir}/cursor").agg(F.max("cursor")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.start_cursor
        return self.start_cursor if row is None or row[0] is None else int(row[0])

    def poll(self, records: DataFrame) -> DataFrame:
        """Land, publish and advance once; returns the landed rows."""
        cur = self.cursor()
        landed = records_as_tx(rows_after(records, cur))
        out = f"{self.topic_dir}/from_cursor={cur}"
        landed.write.mode("overwrite").parquet(f"{self.state_dir}/landed/from_cursor={cur}")
        kept = self.spark.read.parquet(f"{self.state_dir}/landed/from_cursor={cur}")
        encode_events(kept).write.mode("overwrite").option("compression", "gzip").parquet(out)
        top = kept.agg(F.max("id")).first()[0]
        if top is not None:
            self.spark.createDataFrame([(int(top),)], "cursor bigint").write.mode("append").parquet(
                f"{self.state_dir}/cursor"
            )
        return kept

    def run(self, read_records: Callable[[], DataFrame], interval_seconds: float = 60.0,
            polls: int | None = None) -> None:
        """Poll every ``interval_seconds``; ``polls`` bounds the loop when given."""
        done = 0
        while polls is None or done < polls:
            started = time.monotonic()
            self.poll(read_records())
            done += 1
            time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))
