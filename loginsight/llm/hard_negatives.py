"""Find hard negatives: rows of another label that score close to an anchor's positives.

Anchors are compared with all rows in blocks, one matrix product for each slice
of rows. A task keeps only what can still count: its best rows of the anchor's
label, then, once an anchor's positives are known, its best rows below each of
them. What is left is packed into keys of anchor, descending score and id,
dealt out by anchor and sorted. One pass over that order opens a window at each
positive and hands out the negatives that fall into it; no anchor's pairs are
ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginsight.llm.storage import settle

#: Anchors compared in one pass over the rows; their vectors travel with the tasks.
BLOCK_ANCHORS = 4096
#: Rows of a task that are scored at once.
SLICE_ROWS = 512

_LEAST = np.iinfo(np.int64).min
_PAIRS = "anchor_id long, score long, is_negative boolean, id long"


def _usable(vectors: DataFrame, steps: int) -> DataFrame:
    """Rows that have an id, a label and a vector of finite components, these in whole steps of 1/``steps``."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    whole = F.transform("vector", lambda x: F.floor(x * steps).cast("double"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("vector", whole)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of equal length, in order of id."""
    size = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(size):
        rows = batch.filter(pa.array(size == length)).sort_by("id")
        for k in range(0, rows.num_rows, SLICE_ROWS):
            part = rows.slice(k, SLICE_ROWS)
            yield part["id"].to_numpy(), part["label"].to_numpy(), part["vector"].flatten().to_numpy().reshape(part.num_rows, int(length))


def _best(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` highest allowed scores of each line, smaller ids first among equals: line, score and id, in order of line.

    ``ids`` rise, so a score and a column make one number that sorts like score and id.
    Where few scores are allowed, only these are sorted.
    """
    width = score.shape[1]
    if np.count_nonzero(allowed) <= 4 * n * len(score):
        line, at = np.nonzero(allowed)
        value = score[line, at]
        order = np.lexsort((-value, line))
        order = order[np.arange(len(line)) - np.searchsorted(line, line) < n]
        return line[order], value[order], ids[at[order]]
    key = np.where(allowed, score * width + np.arange(width - 1, -1, -1), _LEAST)
    if width > n:
        key = np.partition(key, width - n, axis=1)[:, width - n :]
    line, at = np.nonzero(key != _LEAST)
    key = key[line, at]
    return line, key // width, ids[width - 1 - key % width]


def _raise_floor(floor: np.ndarray, line: np.ndarray, score: np.ndarray, n: int) -> None:
    """Raise the floor of each line that has got ``n`` scores to the least of these; none below it can still count."""
    full = np.flatnonzero(np.bincount(line, minlength=len(floor)) == n)
    floor[full] = score[np.searchsorted(line, full)[:, None] + np.arange(n)].min(axis=1)


class _Running:
    """The best pairs so far of every group, pruned now and then."""

    def __init__(self, n: int):
        self.n, self.rows, self.size, self.kept = n, [], 0, 0

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.rows.append((group, score, ids))
        self.size += len(group)
        if self.size > 2 * self.kept + 200_000:
            self.rows = [self.best()]
            self.size = self.kept = len(self.rows[0][0])

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        group, score, ids = (np.concatenate(x) for x in zip(*self.rows)) if self.rows else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((ids, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        keep = order[place < self.n]
        return group[place < self.n], score[keep], ids[keep]


def _windows(pairs: DataFrame, negatives: int, lower: int, upper: int) -> DataFrame:
    """Stream through each anchor's pairs from the highest score down and give every positive its negatives."""

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for a, score, is_negative, i in zip(*(c.to_pylist() for c in batch["key"].flatten())):
                score = -score
                if a != anchor:
                    anchor, windows = a, []
                if not is_negative:
                    windows.append([i, score, 0])
                    continue
                for w in windows:
                    if w[2] < negatives and lower * w[1] <= 100 * score <= upper * w[1]:
                        w[2] += 1
                        out.append((a, w[0], w[2], i, w[1], score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(zip(*out))], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    key = F.struct("anchor_id", (-F.col("score")).alias("falling_score"), "is_negative", "id").alias("key")
    dealt = pairs.select("anchor_id", key).repartition("anchor_id").sortWithinPartitions("key")
    return dealt.select("key").mapInArrow(streamed, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, steps: int = 256, positives: int = 5, negatives: int = 3, lower: int = 50, upper: int = 95) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` holds ``id``, ``label`` and ``vector``, an array of numbers; other
    columns are ignored. Each component is rounded down to a whole number of
    1/``steps``, and a score is the inner product of these numbers with the anchor's.
    Higher scores come first, among equals smaller ids. The positives of an anchor are
    its first ``positives`` other rows of the same label. For each, the first
    ``negatives`` rows of other labels are returned whose score is ``lower`` to
    ``upper`` per cent of the positive's: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Vectors are compared only with those of equal length.
    Rows that repeat an id count once, with the smallest label and vector. Anchors
    without positives, and empty tables, give no rows. Scores are exact below 2**53.
    """
    spark = vectors.sparkSession
    width = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    single = _usable(vectors, steps).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = settle(single.repartition(width, "id"))
    chosen = rows.where(is_anchor)
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    found = [_of_block(rows, chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k), positives, negatives, lower, upper) for k in range(blocks)]
    if not found:
        return _windows(spark.createDataFrame([], _PAIRS), negatives, lower, upper)
    if blocks > 1:
        found = [settle(x) for x in found]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _of_block(rows: DataFrame, block: DataFrame, positives: int, negatives: int, lower: int, upper: int) -> DataFrame:
    """Hard negatives of one block of anchors, about ``BLOCK_ANCHORS`` of them."""
    anchors = {}
    for batch in block.toArrow().combine_chunks().to_batches():
        size = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(size):
            part = batch.filter(pa.array(size == length)).sort_by("id")
            anchors[int(length)] = part["id"].to_numpy(), part["label"].to_numpy(), part["vector"].flatten().to_numpy().reshape(part.num_rows, int(length))

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Running(positives)
        for batch in batches:
            for ids, labels, vectors in _slices(batch):
                anchor, label, matrix = anchors.get(vectors.shape[1], (np.zeros(0, np.int64),) * 3)
                for one in np.intersect1d(label, labels):
                    own, others = np.flatnonzero(label == one), np.flatnonzero(labels == one)
                    score = (matrix[own] @ vectors[others].T).astype(np.int64)
                    line, value, found = _best(score, anchor[own][:, None] != ids[others], ids[others], positives)
                    best.add(anchor[own][line], value, found)
        group, score, ids = best.best()
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(score), pa.array(np.zeros(len(ids), bool)), pa.array(ids)], ["anchor_id", "score", "is_negative", "id"])

    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("falling_score"), "id"))), 1, positives)
    near = settle(rows.mapInArrow(closest, _PAIRS).groupBy("anchor_id").agg(ranked.alias("best")).select("anchor_id", F.inline("best")).selectExpr("anchor_id", "-falling_score AS score", "false AS is_negative", "id"))
    table = near.select("anchor_id", "score").distinct().toArrow()
    owner, bar = table["anchor_id"].to_numpy(), table["score"].to_numpy()
    order = np.lexsort((-bar, owner))
    owner, bar = owner[order], bar[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    windows = {}
    for length, (anchor, _, _) in anchors.items():
        own = np.flatnonzero(np.isin(owner, anchor))
        at = np.searchsorted(anchor, owner[own]), place[own]
        number, least, most = (np.full((len(anchor), positives), x) for x in (-1, np.iinfo(np.int64).max, _LEAST))
        number[at], least[at], most[at] = own, -(-lower * bar[own] // 100), upper * bar[own] // 100
        windows[length] = number, least, most

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, floors = _Running(negatives), {length: least.copy() for length, (_, least, _) in windows.items()}
        for batch in batches:
            for ids, labels, vectors in _slices(batch):
                length = vectors.shape[1]
                if length not in anchors:
                    continue
                _, label, matrix = anchors[length]
                number, _, most = windows[length]
                score, other = (matrix @ vectors.T).astype(np.int64), label[:, None] != labels
                for k, floor in enumerate(floors[length].T):
                    line, value, found = _best(score, other & (floor[:, None] <= score) & (score <= most[:, k, None]), ids, negatives)
                    best.add(number[line, k], value, found)
                    _raise_floor(floor, line, value, negatives)
        group, score, ids = best.best()
        pairs = np.stack([owner[group], score, ids])[:, np.lexsort((ids, score, owner[group]))]
        pairs = pairs[:, np.diff(pairs, axis=1, prepend=pairs[:, :1] - 1).any(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(np.ones(pairs.shape[1], bool)), pa.array(pairs[2])], ["anchor_id", "score", "is_negative", "id"])

    return _windows(near.unionByName(rows.mapInArrow(below, _PAIRS)), negatives, lower, upper)
