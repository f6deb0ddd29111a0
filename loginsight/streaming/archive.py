"""An archive of the transactions topic in which every login is found once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginsight.operators.quarantine import with_reason
from loginsight.schemas import TX_COLUMNS, TX_FIELDS
from loginsight.streaming.sinks import put_once

_PLACE = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
_BATCH = T.StructField("batch_id", T.LongType())
LOGINS = T.StructType([T.StructField("day", T.DateType()), *_PLACE, *(T.StructField(name, typ) for _, name, typ in TX_FIELDS), _BATCH])
UNUSABLE = T.StructType([*_PLACE, T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("reason", T.StringType()), _BATCH])

# Logins of a batch that one task compares, about 50 MB.
LOGINS_PER_TASK = 250_000


class LoginArchive:
    """Sink for micro-batches of topic messages: a table of logins by day, and one of unusable messages.

    Messages with the same id are copies of one login, and the first to arrive stays.
    Messages without an id all stay. A batch is compared with the ids archived
    before it; as ids rise with time, Parquet statistics leave few files to read. A
    replayed batch changes nothing.

    Between its steps a batch keeps the decoded columns of its messages, and keys and
    values only of unusable ones: payloads are many times larger than what is read from
    them. Copies of a login meet in as many tasks as the size of the batch asks for.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, msgs: DataFrame, batch_id: int) -> None:
        read = with_reason(msgs, TX_FIELDS, ["timestamp", "partition", "offset", "key", "value"])
        read = read.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("key", "value")}).persist()
        try:
            unusable = read.where("reason IS NOT NULL").select("partition", "offset", "key", "value", "reason")
            put_once(unusable, f"{self.path}/unusable", f"batch_id={batch_id}")
            usable = read.where("reason IS NULL").select("timestamp", "partition", "offset", *TX_COLUMNS)
            new = self._first_copies(usable, batch_id).withColumn("day", F.to_date("event_time"))
            put_once(new.repartition("day", F.pmod("offset", F.lit(8))), f"{self.path}/logins", f"batch_id={batch_id}", by=["day"])
        finally:
            read.unpersist()

    def _first_copies(self, usable: DataFrame, batch_id: int) -> DataFrame:
        named = usable.where("id IS NOT NULL")
        low, high, count = named.agg(F.min("id"), F.max("id"), F.count("id")).first()
        tasks = max(int(usable.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // LOGINS_PER_TASK))
        first = named.repartition(tasks, "id").groupBy("id").agg(F.min(F.struct("timestamp", "partition", "offset", *[c for c in TX_COLUMNS if c != "id"])).alias("m"))
        first = first.select("id", "m.*")
        if batch_id and low is not None:
            before = self._table(usable.sparkSession, "logins", LOGINS).where(F.col("batch_id") < batch_id).where(F.col("id").between(low, high))
            first = first.join(before.select("id"), "id", "left_anti")
        return first.unionByName(usable.where("id IS NULL")).select("partition", "offset", *TX_COLUMNS)

    def _table(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def logins(self, spark: SparkSession) -> DataFrame:
        """Every login once; a filter on ``day`` reads only the files of that day."""
        return self._table(spark, "logins", LOGINS).select("day", "partition", "offset", *TX_COLUMNS)

    def unusable(self, spark: SparkSession) -> DataFrame:
        """Messages that cannot be counted, as they came, with the reason."""
        return self._table(spark, "unusable", UNUSABLE).drop("batch_id")
