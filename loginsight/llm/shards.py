"""Shard a corpus through fixed virtual slots.

A record's slot is a hash of its id and never changes. A small table maps slots
to shards, so that shards are balanced, grown or shrunk by editing the map and
moving only the slots that change. The map is kept by version: readers of an
older version still find their records.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginsight.llm.storage import settle
from loginsight.session import new_work_dir

SLOTS = 4096
#: Bytes that a record takes besides its text.
OVERHEAD = 16


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record by its ``doc_id``; without one, by its ``text``."""
    return F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(slots)).cast("int")


def record_size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long")


def _lookup(values: Sequence[int], slot: str | Column) -> Column:
    """The value of a slot; the list is one constant of the plan."""
    listed = F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
    return F.element_at(listed, ((F.col(slot) if isinstance(slot, str) else slot) + 1).cast("int"))


def balanced_map(weights: Sequence[int], shards: int) -> list[int]:
    """The shard of each slot, so that the shards' weights come out near equal."""
    heap = [(0, s) for s in range(shards)]
    out = [0] * len(weights)
    for slot in sorted(range(len(weights)), key=lambda k: (-weights[k], k)):
        load, shard = heap[0]
        out[slot] = shard
        heapq.heapreplace(heap, (load + weights[slot], shard))
    return out


def rebalanced_map(old: Sequence[int], weights: Sequence[int], shards: int, tolerance: float = 0.02) -> list[int]:
    """Edit a map for new weights or another number of shards, and move few slots.

    Slots of shards that are gone move first. Then the fullest shard gives its
    largest fitting slot to the emptiest one, until all lie within
    ``tolerance`` of the mean or no move helps.
    """
    out, load = list(old), [0] * shards
    for slot, shard in enumerate(old):
        if shard < shards:
            load[shard] += weights[slot]
    for slot in sorted((k for k, s in enumerate(old) if s >= shards), key=lambda k: (-weights[k], k)):
        out[slot] = min(range(shards), key=lambda s: (load[s], s))
        load[out[slot]] += weights[slot]
    mean = sum(load) / shards
    while max(load) > (1 + tolerance) * mean or min(load) < (1 - tolerance) * mean:
        full, empty = max(range(shards), key=lambda s: (load[s], -s)), min(range(shards), key=lambda s: (load[s], s))
        room = (load[full] - load[empty]) // 2
        fitting = [k for k, s in enumerate(out) if s == full and 0 < weights[k] <= room]
        if not fitting:
            break
        slot = max(fitting, key=lambda k: (weights[k], -k))
        out[slot] = empty
        load[full] -= weights[slot]
        load[empty] += weights[slot]
    return out


def store_map(spark: SparkSession, folder: str, version: int, shard_of: Sequence[int]) -> None:
    """Write a version of the map: one row a slot. A version is never changed afterwards."""
    rows = spark.range(len(shard_of)).select(F.col("id").cast("int").alias("slot"), _lookup(shard_of, "id").cast("int").alias("shard"))
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
    return [r["shard"] for r in rows]


def latest_version(spark: SparkSession, folder: str) -> int:
    return spark.read.parquet(folder).agg(F.max("version")).first()[0]


def slot_totals(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every slot of a table with ``virtual_slot`` and ``size``."""
    size, rows = [0] * slots, [0] * slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        size[r["virtual_slot"]], rows[r["virtual_slot"]] = r["size"], r["n"]
    return size, rows


def shard_positions(docs: DataFrame, shards: int = 40, folder: str | None = None) -> DataFrame:
    """Where each document lies: its shard and its place there.

    Returns ``doc_id``, ``size`` (bytes of the text and the record's overhead),
    ``text_crc32`` (null for a null text), ``shard``, ``slot`` (the row's place
    in its shard, without gaps from 0) and ``virtual_slot``. The shards' sizes
    are near equal. Rows that repeat a ``doc_id`` share a virtual slot and get
    places of their own. An empty table gives an empty result. The map is stored
    as version 1 in ``folder``, by default a new one below the shared folder.
    """
    spark = docs.sparkSession
    records = settle(docs.select("doc_id", record_size().alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), virtual_slot().alias("virtual_slot")))
    size, rows = slot_totals(records)
    folder = folder or new_work_dir(spark, "slot-map")
    store_map(spark, folder, 1, balanced_map(size, shards))
    shard_of = load_map(spark, folder, 1)
    start, filled = [0] * SLOTS, [0] * shards
    for slot, shard in enumerate(shard_of):
        start[slot] = filled[shard]
        filled[shard] += rows[slot]
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return records.select(
        "doc_id", "size", "text_crc32", _lookup(shard_of, "virtual_slot").cast("int").alias("shard"),
        (_lookup(start, "virtual_slot") + inside).alias("slot"), "virtual_slot",
    )


def rebalance(docs: DataFrame, folder: str, shards: int, tolerance: float = 0.02) -> int:
    """Edit the newest map in ``folder`` for what ``docs`` weigh now or for another number of shards.

    The edited map becomes the next version, whose number is returned. Few slots
    move, and an empty table moves none but those of shards that are gone.
    """
    spark = docs.sparkSession
    version = latest_version(spark, folder)
    old = load_map(spark, folder, version)
    weights, _ = slot_totals(_sized(docs), len(old))
    store_map(spark, folder, version + 1, rebalanced_map(old, weights, shards, tolerance))
    return version + 1


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(record_size().alias("size"), virtual_slot().alias("virtual_slot"))


def by_map(docs: DataFrame, folder: str, version: int) -> DataFrame:
    """``docs`` with ``shard`` and ``virtual_slot`` by a stored map, in place of columns so named."""
    shard_of = load_map(docs.sparkSession, folder, version)
    kept = [docs[c] for c in docs.columns if c.lower() not in ("shard", "virtual_slot")]
    return docs.select(*kept, _lookup(shard_of, virtual_slot()).cast("int").alias("shard"), virtual_slot().alias("virtual_slot"))


def with_shard(docs: DataFrame, shards: int = 40, folder: str | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``virtual_slot`` in place of columns so named; sizes near equal.

    The map is stored as version 1 in ``folder``, by default a new one below the
    shared folder; :func:`rebalance` edits it later. A row without an id goes by its
    text, and rows with equal ids share a shard. An empty table gives an empty result.
    """
    folder = folder or new_work_dir(docs.sparkSession, "slot-map")
    store_map(docs.sparkSession, folder, 1, balanced_map(slot_totals(_sized(docs))[0], shards))
    return by_map(docs, folder, 1)
