"""Token totals that are kept up to date by signed changes.

A change to a document says how many tokens it has and had: an insert has no
previous count, a delete no new one, a recount both. Each batch of changes adds
one small table of differences by source, language and tokenizer version. The
totals are the sum over all batches, so no document is ever counted again.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "language", "tokenizer_version"]


def token_counts(docs: DataFrame, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """``docs`` with ``tokens`` in place of ``text``, by a rank file in ``folder`` (default: ``TOKENIZER_DIR``).

    A null or empty text has 0 tokens.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        ranks = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch["_text"]]
            rest = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sizes, pa.int64())], [*rest.schema.names, "tokens"])

    rows = docs.select(*(docs[c] for c in docs.columns if c.lower() not in ("text", "tokens")), docs["text"].cast("string").alias("_text"))
    return rows.mapInArrow(counted, rows.drop("_text").withColumn("tokens", F.lit(0).cast("long")).schema)


def commit_changes(changes: DataFrame, folder: str, batch: int) -> None:
    """Add a batch of changes to the totals in ``folder``, however often it is sent.

    ``changes`` has ``source``, ``language``, ``tokenizer_version``, ``tokens``
    (null for a delete) and ``previous_tokens`` (null for an insert). Null keys
    make groups of their own. A row with neither count changes nothing. The
    differences go into one file, so a commit is whole or absent. A batch
    that was committed before counts once.
    """
    here, before = F.col("tokens").isNotNull().cast("long"), F.col("previous_tokens").isNotNull().cast("long")
    difference = F.coalesce("tokens", F.lit(0)) - F.coalesce("previous_tokens", F.lit(0))
    totals = changes.groupBy(*KEYS).agg(F.sum(here - before).alias("documents"), F.sum(difference).cast("long").alias("tokens"))
    totals.coalesce(1).write.parquet(f"{folder}/batch={batch}/attempt={uuid.uuid4().hex}")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of every source, language and tokenizer version that has any."""
    schema = "source string, language string, tokenizer_version string, documents long, tokens long, batch long, attempt string"
    rows = spark.read.schema(schema).parquet(folder)
    first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    summed = rows.join(first, ["batch", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 OR tokens <> 0")
