"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginsight.llm import decontamination, language_id, mixing, near_duplicates, quality_classifier, quality_rules, repeated_lines, shards, surrogates
from loginsight.llm.storage import documents
from loginsight.session import table_path


def surrogates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace personal data in all documents by surrogates."""
    return surrogates.with_surrogates(documents(spark, tables_dir).select("doc_id", "text"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir), shingle_words=3, percent=85)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that occur in documents, and where."""
    return decontamination.benchmark_overlaps(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources with weights 5, 2 and 1 in turn, none over three epochs, to the size of the corpus."""
    return mixing.mixed_sizes(documents(spark, tables_dir), weights=(5, 2, 1), share=1.0, max_epochs=3)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repeats of every document and judge its distributions."""
    return quality_rules.quality_rules(documents(spark, tables_dir))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines found in five or more documents, and return a digest of what stays."""
    kept = repeated_lines.without_repeated_lines(documents(spark, tables_dir), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near equal size."""
    placed = shards.shard_positions(documents(spark, tables_dir), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from two thirds of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(3)) == 1
    model = language_id.fit_language_model(docs.where(~held_out).select("text", "lang"))
    return language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def quality_grades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document with a model learned from the rated ones.

    A rated document earns a grade for quality and one for not being toxic.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    ratings = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    return quality_classifier.graded(docs, quality_classifier.fit_grade_model(docs, ratings))
