"""Grade documents by ordinal regression on graded ratings.

A cumulative-link model has one weight for each hashed feature of the text and a
rising row of thresholds, one between each two grades. The weights place a text
on a line, and the thresholds cut that line into grades. So ratings of all
grades teach the same weights, and the model gives a probability for "at least
this grade" as well as an expected grade.

Features are the words that occur in a text, what its words begin with, and how its
characters follow each other by kind: small and capital letters, digits, spaces and
single marks. Beginnings tell related and compound words that are seldom twice the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginsight.llm import kernels as K
from loginsight.llm.linear import Ftrl, Rows

WORD_BITS, SHAPES = 17, 1 << 12
#: Word beginnings of so many bytes are features, hashed to so many bits.
BEGINNINGS, BEGINNING_BITS = (4, 5, 6, 7), 16
FEATURES = (1 << WORD_BITS) + SHAPES + (1 << BEGINNING_BITS) + 1
BEGINNING_WEIGHT = 10
#: Rated documents that the model is fitted on.
MAX_EXAMPLES = 12_000
EPOCHS, BATCH = 6, 32

_KIND = np.array([97 if chr(b).islower() or b >= 0x80 else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else 32 if b in (9, 10, 11, 12, 13) else b for b in range(256)], np.uint32)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray


def _counted(codes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``text * SHAPES + shape`` codes, which come ordered by text, and how often each occurs."""
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = 256 * SHAPES
    cuts = np.searchsorted(codes // SHAPES, np.arange(0, texts + 256, 256))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        n = np.bincount(codes[a:b] - k * step)
        found.append(np.flatnonzero(n) + k * step)
        counts.append(n[n > 0])
    return np.concatenate(found), np.concatenate(counts)


def _beginnings(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hashed beginning and its share of the text's words, for all beginnings of words."""
    starts, ends, bounds = K.word_spans(data, at, K.NON_ALPHANUMERIC)
    owner, codes = np.repeat(np.arange(len(at) - 1), np.diff(bounds)), []
    for size in BEGINNINGS:
        long = ends - starts >= size
        hashes = K.span_hashes(data, starts[long], starts[long] + size) >> np.uint64(64 - BEGINNING_BITS)
        codes.append(owner[long] << BEGINNING_BITS | hashes.astype(np.int64))
    code, n = np.unique(np.concatenate(codes), return_counts=True)
    text = code >> BEGINNING_BITS
    return text, code & ((1 << BEGINNING_BITS) - 1), n / np.diff(bounds)[text]


def text_features(column: pa.Array) -> Rows:
    """Words that occur (1 each), the square roots of the shares of shapes and word beginnings, and the share of words that repeat the last one."""
    data, at = K.text_buffer(column)
    index, value, length = [], [], []
    for i, j in K.slices(at):
        part, begin = data[at[i] : at[j]], at[i : j + 1] - at[i]
        hashes, bounds = K.words(part, begin, K.NON_ALPHANUMERIC)
        owner = np.repeat(np.arange(j - i), np.diff(bounds))
        words = np.unique(owner << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        again = np.bincount(owner[1:], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]), j - i) / np.maximum(np.diff(bounds), 1)
        kind = _KIND[part]
        size = max(0, len(kind) - 2)
        shape = ((kind[:size] * np.uint32(0x9E3779B1) + kind[1 : size + 1]) * np.uint32(0x85EBCA6B) + kind[2:]) * np.uint32(0xC2B2AE35) >> np.uint32(20)
        text = np.repeat(np.arange(j - i), np.diff(begin))
        within = text[:size] == text[2:]
        code, n = _counted(text[:size][within] * SHAPES + shape[within], j - i)
        starting, beginning, share = _beginnings(part, begin)
        rows = np.concatenate((words >> WORD_BITS, code // SHAPES, starting, np.arange(j - i)))
        order = np.argsort(rows, kind="stable")
        index.append(np.concatenate((words & ((1 << WORD_BITS) - 1), (1 << WORD_BITS) + code % SHAPES, (1 << WORD_BITS) + SHAPES + beginning, np.full(j - i, FEATURES - 1)))[order])
        value.append(np.concatenate((np.ones(len(words)), 3 * np.sqrt(n / np.maximum(np.diff(begin), 1)[code // SHAPES]), BEGINNING_WEIGHT * np.sqrt(share), 3 * again))[order])
        length.append(np.bincount(rows, minlength=j - i))
    rows = Rows.of(index, value)
    return Rows(np.concatenate(([0], np.cumsum(np.concatenate(length or [np.zeros(0, np.int64)])))), rows.index, rows.value)


def _at_least(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade or a better one, from grade 0 (always 1) on."""
    above = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -40, 40)))
    return np.concatenate((np.ones((len(score), 1)), above), 1)


def fit_rows(rows: Rows, grade: np.ndarray, grades: int, seed: int = 5) -> GradeModel:
    weights = Ftrl((FEATURES,), 1.0, 4.0, 0.01)
    thresholds = np.linspace(-1.0, 1.0, grades - 1) if grades > 2 else np.zeros(grades - 1)
    rng = np.random.Generator(np.random.PCG64(seed))
    for epoch in range(EPOCHS):
        order = rng.permutation(len(grade))
        for k in range(0, len(order), BATCH):
            batch = order[k : k + BATCH]
            owner, index, value = rows.take(batch)
            tail = np.concatenate((_at_least(np.bincount(owner, weights.weights[index] * value, len(batch)), thresholds), np.zeros((len(batch), 1))), 1)
            y, each = grade[batch], np.arange(len(batch))
            upper, lower = tail[each, y], tail[each, y + 1]
            weights.step(np.bincount(index, (upper + lower - 1)[owner] * value, FEATURES))
            chance = np.maximum(upper - lower, 1e-9)
            rise = np.bincount(y, upper * (1 - upper) / chance, grades + 1) - np.bincount(y + 1, lower * (1 - lower) / chance, grades + 1)
            thresholds = np.sort(thresholds - 0.3 / (1 + epoch) / BATCH * rise[1:grades])
    return GradeModel(weights.weights.astype(np.float32), thresholds)


def fit_grade_model(docs: DataFrame, ratings: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 5) -> GradeModel | None:
    """Fit on the texts of ``docs`` and ``ratings`` (``doc_id``, ``grade`` from 0 on).

    About ``max_examples`` ratings are chosen by a hash of their id. Ratings
    without an id, a grade or a text are left out. ``None`` without two grades.
    """
    ratings = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL AND grade >= 0").select(F.col("doc_id").alias("_rated"), F.col("grade").cast("int").alias("_grade"))
    part = min(1.0, max_examples / max(1, ratings.count()))
    chosen = ratings.where(F.pmod(F.xxhash64(F.lit(seed), "_rated"), F.lit(1_000_000)) < part * 1_000_000)
    examples = docs.where("text IS NOT NULL").join(F.broadcast(chosen), docs["doc_id"] == F.col("_rated")).select(F.col("_grade").alias("grade"), F.col("text").cast("string").alias("text"))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch["text"])
            packed = [(rows.index[a:b].astype(np.int32).tobytes(), rows.value[a:b].astype(np.float16).tobytes()) for a, b in zip(rows.begin[:-1], rows.begin[1:])]
            yield pa.RecordBatch.from_arrays([batch["grade"], *(pa.array([p[k] for p in packed], pa.binary()) for k in (0, 1))], ["grade", "features", "value"])

    found = examples.mapInArrow(featured, "grade int, features binary, value binary").collect()
    found.sort(key=lambda r: (r["features"], r["grade"]))
    grade = np.array([r["grade"] for r in found], np.int64)
    if len(np.unique(grade)) < 2:
        return None
    rows = Rows.of([np.frombuffer(r["features"], np.int32) for r in found], [np.frombuffer(r["value"], np.float16) for r in found])
    return fit_rows(rows, grade, int(grade.max()) + 1, seed)


def graded(docs: DataFrame, model: GradeModel | None, least: int | None = None) -> DataFrame:
    """The expected grade of every document and whether it is selected.

    Returns for each row ``doc_id``, ``expected_grade``, ``at_least`` (array of
    the probabilities of grade 1, 2, ... or better) and ``kept``: whether grade
    ``least`` (by default the best) or better is likelier than not. A null or
    empty text has no words to judge by: null grade and probabilities, and not
    kept. Without a model nothing can be told and all are kept, with nulls.
    Equal texts are graded alike. An empty table gives an empty result.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    schema = "doc_id long, expected_grade double, at_least array<double>, kept boolean"
    if model is None:
        return rows.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("array<double>").alias("at_least"), F.lit(True).alias("kept"))
    chosen = len(model.thresholds) if least is None else least

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch["text"])
            owner, index, value = found.take(np.arange(len(found)))
            tail = _at_least(np.bincount(owner, model.weights[index] * value, len(found)), model.thresholds)
            known = np.diff(K.text_buffer(batch["text"])[1]) > 0
            tails = [t if k else None for t, k in zip(tail[:, 1:].tolist(), known)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(tail[:, 1:].sum(1), mask=~known), pa.array(tails, pa.list_(pa.float64())), pa.array(known & (tail[:, chosen] > 0.5))],
                ["doc_id", "expected_grade", "at_least", "kept"],
            )

    return rows.mapInArrow(scored, schema)
