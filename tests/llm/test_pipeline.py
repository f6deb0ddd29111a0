"""The whole corpus preparation on a small table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_document_comes_from_the_corpus_and_has_a_shard(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert set(docs.columns) < set(out.columns)
    assert out.select(docs.columns).exceptAll(docs.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(3)))).drop("k")).count() == 0
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.where("shard IS NULL OR shard NOT BETWEEN 0 AND 39").count() == 0
