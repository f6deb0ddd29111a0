"""Tables of the corpus operators and cuts in their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginsight.session import shared_root, table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def settle(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and go on from there.

    Later steps read it again instead of repeating the work, and still find it
    when the executor that made it is lost.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
