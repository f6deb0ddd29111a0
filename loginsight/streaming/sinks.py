"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: a micro-batch replayed after a failure is
handed to the sink again with the same batch id. Every sink here puts a batch
in place under its id in one step and leaves it alone from then on, so a replay
repeats nothing, and a stream that reads the folder meets each file once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as its own kind of path."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def put_once(df: DataFrame, folder: str, name: str, compression: str = "snappy", by: Sequence[str] = ()) -> None:
    """Write ``df`` as the folder ``name`` below ``folder``, unless it is there already; in a folder for each value of ``by``.

    The rows are written aside and moved into place whole, in one rename, so the
    folder never holds part of them. Readers overlook the place aside.
    """
    spark = df.sparkSession
    files, target = _files(spark, f"{folder}/{name}")
    if files.exists(target):
        return
    aside = f"{folder}/_aside/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", compression).partitionBy(*by).parquet(aside)
    files.mkdirs(target.getParent())
    if not files.rename(_files(spark, aside)[1], target) and not files.exists(target):
        raise OSError(f"{aside} could not be moved to {target}")


class BatchAppendSink:
    """Append-only table: one folder per micro-batch, empty batches skipped."""

    def __init__(self, path: str, compression: str = "snappy"):
        self.path = path.rstrip("/")
        self.compression = compression

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if not df.isEmpty():
                put_once(df, self.path, f"batch_id={batch_id}", self.compression)
        finally:
            df.unpersist()

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        try:
            return spark.read.parquet(self.path).drop("batch_id")
        except AnalysisException as error:
            if schema is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)


class DocumentStore:
    """Upsert store: the latest document per key wins.

    Each micro-batch writes its changed documents under its batch id. Every
    ``merge_every`` batches the latest documents so far are merged into a base of
    their own, and readers take the newest base and the batches after it, so reads
    do not slow down as batches pile up. A base appears whole or not at all: while
    one is made, or if making it fails, readers go on with the one before. Keys are
    compared null-safely, so a NULL key is one document.
    """

    def __init__(self, path: str, keys: Sequence[str], merge_every: int = 100):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.merge_every = merge_every

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if not df.isEmpty():
                put_once(df, f"{self.path}/batches", f"batch_id={batch_id}")
        finally:
            df.unpersist()
        if (batch_id + 1) % self.merge_every == 0:
            self.merge(df.sparkSession, batch_id)

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Merge all batches up to ``batch_id`` into a base."""
        put_once(self._latest(spark, batch_id), f"{self.path}/merged", f"upto={batch_id}")

    def _latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        files, merged = _files(spark, f"{self.path}/merged")
        bases = [int(f.getPath().getName().split("=")[1]) for f in files.listStatus(merged) if "=" in f.getPath().getName()] if files.exists(merged) else []
        base = max((b for b in bases if upto is None or b <= upto), default=None)
        docs = spark.read.parquet(f"{self.path}/batches")
        if base is not None:
            docs = docs.where(F.col("batch_id") > base)
        if upto is not None:
            docs = docs.where(F.col("batch_id") <= upto)
        if base is not None:
            docs = docs.unionByName(spark.read.parquet(f"{self.path}/merged/upto={base}").withColumn("batch_id", F.lit(-1)))
        cols = [c for c in docs.columns if c != "batch_id"]
        latest = docs.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("d"))
        return latest.select(*[F.col(f"d.{c}").alias(c) for c in cols])

    def read(self, spark: SparkSession) -> DataFrame:
        return self._latest(spark)


class JdbcAppendSink:
    """Append micro-batches to a database table that has a ``batch_id`` column.

    Spark writes a batch to a staging table of its own. One transaction then deletes
    what the target holds of that batch and copies the staged rows, so a replayed
    batch replaces its rows.
    """

    def __init__(self, url: str, table: str, properties: Mapping[str, str] | None = None):
        self.url, self.table, self.properties = url, table, dict(properties or {})

    def staging(self, batch_id: int) -> str:
        return f"{self.table}_batch_{batch_id}"

    def statements(self, columns: Sequence[str], batch_id: int) -> list[str]:
        names = ", ".join(f'"{c}"' for c in columns)
        return [
            f"DELETE FROM {self.table} WHERE batch_id = {int(batch_id)}",
            f"INSERT INTO {self.table} ({names}, batch_id) SELECT {names}, {int(batch_id)} FROM {self.staging(batch_id)}",
            f"DROP TABLE {self.staging(batch_id)}",
        ]

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if df.isEmpty():
                return
            df.write.jdbc(self.url, self.staging(batch_id), mode="overwrite", properties=self.properties)
            self._run(df.sparkSession, self.statements(df.columns, batch_id))
        finally:
            df.unpersist()

    def _run(self, spark: SparkSession, statements: Sequence[str]) -> None:
        jvm = spark.sparkContext._jvm
        options = jvm.java.util.Properties()
        for key, value in self.properties.items():
            options.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, options)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.close()
