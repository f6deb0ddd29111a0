"""Identify the language of texts by their character n-grams.

The model is a sparse multinomial logistic regression on TF-IDF weights of
hashed runs of one to three letters. Document frequencies come from all labelled
documents; the regression is fitted on a bounded sample of them, and a
temperature then makes its probabilities honest on examples it has not seen.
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

BUCKETS = 1 << 14
#: Labelled documents that the regression is fitted on, all languages together.
MAX_EXAMPLES = 6000
UNKNOWN = "und"
EPOCHS, BATCH = 4, 32

#: Lower case below U+0250, with a space for what is not a letter; letters above count as they are.
_FOLD = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x250)], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, rows: Rows) -> np.ndarray:
        return _softmax(_scores(rows, np.arange(len(rows)), self.weights, self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(1, keepdims=True))
    return out / out.sum(1, keepdims=True)


def _scores(rows: Rows, chosen: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    owner, index, value = rows.take(chosen)
    part = weights[index] * value[:, None]
    return np.stack([np.bincount(owner, part[:, c], len(chosen)) for c in range(weights.shape[1])], 1) + bias


def gram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's number, and text, bucket and count of every n-gram found."""
    data, at = K.text_buffer(column)
    for i, j in K.slices(at, 1 << 18):
        for i in range(i, j, 256):
            last = min(j, i + 256)
            part = data[at[i] : at[last]]
            letters = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            starts = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))[at[i : last + 1] - at[i]]
            folded = np.where(letters < 0x250, _FOLD[np.minimum(letters, 0x24F)], letters)
            owner = np.repeat(np.arange(last - i), np.diff(starts))[: len(folded)]
            counts = np.zeros((last - i) * BUCKETS, np.int64)
            gram = np.zeros(len(folded), np.uint32)
            for n in range(min(3, len(folded))):
                size = len(folded) - n
                gram = (gram[:size] + folded[n:] + np.uint32(n)) * np.uint32(0x9E3779B1)
                whole = (owner[:size] == owner[n:]) & (folded[n:] != 32) & (folded[:size] != 32)
                counts += np.bincount(owner[:size][whole] * BUCKETS + (gram[whole] >> np.uint32(18)), minlength=len(counts))
            found = np.flatnonzero(counts)
            yield i, found // BUCKETS, found % BUCKETS, counts[found]


def _weighted(column: pa.Array, rarity: np.ndarray) -> Rows:
    """TF-IDF rows of unit length."""
    indexes, values = [], []
    lengths = np.zeros(len(column), np.int64)
    for first, owner, bucket, count in gram_counts(column):
        value = (1 + np.log(count)) * rarity[bucket]
        norm = np.sqrt(np.bincount(owner, value * value))
        indexes.append(bucket)
        values.append(value / np.maximum(norm[owner], 1e-9))
        lengths[first : first + owner.max(initial=-1) + 1] = np.bincount(owner)
    rows = Rows.of(indexes, values)
    return Rows(np.concatenate(([0], np.cumsum(lengths))), rows.index, rows.value)


def _rarity(labelled: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all labelled documents."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for _, _, bucket, _ in gram_counts(batch["text"]):
                total[:-1] += np.bincount(bucket, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    total = np.zeros(BUCKETS + 1)
    for r in labelled.select("text").mapInArrow(seen, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[r[0]] = r[1]
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def _chosen(labelled: DataFrame, shares: dict[str, float], seed: int) -> DataFrame:
    """Each text once, from every language the given share, however small it is."""
    limits = F.create_map(*(x for lang, share in shares.items() for x in (F.lit(lang), F.lit(int(min(1.0, share) * 2**62)))))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 2)
    return labelled.where(place < limits[F.col("lang")]).select("text", "lang").distinct()


def fit_language_model(labelled: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 5) -> LanguageModel | None:
    """Fit on ``text`` and ``lang``; ``None`` if no row has both.

    Each language adds about the same number of examples, as far as it has them,
    and about ``max_examples`` together. They are chosen by a hash of the text, and
    a text that repeats is one example.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    rarity = _rarity(labelled)
    quota = max(1, max_examples // len(languages))
    chosen = _chosen(labelled, {lang: quota / counts[lang] for lang in languages}, seed)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _weighted(batch["text"], rarity)
            packed = [(rows.index[a:b].astype(np.uint16).tobytes(), rows.value[a:b].astype(np.float32).tobytes()) for a, b in zip(rows.begin[:-1], rows.begin[1:])]
            yield pa.RecordBatch.from_arrays([batch["lang"], *(pa.array([p[k] for p in packed], pa.binary()) for k in (0, 1))], ["lang", "buckets", "value"])

    examples = chosen.mapInArrow(featured, "lang string, buckets binary, value binary").collect()
    examples.sort(key=lambda r: (r["buckets"], r["lang"]))
    rows = Rows.of([np.frombuffer(r["buckets"], np.uint16) for r in examples], [np.frombuffer(r["value"], np.float32) for r in examples])
    label = np.array([languages.index(r["lang"]) for r in examples], np.int64)
    return _fit(languages, rarity, rows, label, seed)


def _fit(languages: list[str], rarity: np.ndarray, rows: Rows, label: np.ndarray, seed: int) -> LanguageModel:
    order = np.random.Generator(np.random.PCG64(seed)).permutation(len(label))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    weights, bias = Ftrl((BUCKETS, len(languages)), 0.5, 0.02, 0.01), Ftrl((len(languages),), 0.1, 0.0, 0.0)
    for _ in range(EPOCHS):
        for k in range(0, len(train), BATCH):
            batch = train[k : k + BATCH]
            error = _softmax(_scores(rows, batch, weights.weights, bias.weights))
            error[np.arange(len(batch)), label[batch]] -= 1
            owner, index, value = rows.take(batch)
            gradient = np.stack([np.bincount(index, error[owner, c] * value, BUCKETS) for c in range(len(languages))], 1)
            weights.step(gradient)
            bias.step(error.sum(0))
    temperature = 1.0
    if len(held):
        scores = _scores(rows, held, weights.weights, bias.weights)
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(held)), label[held]] + 1e-12).mean()
        temperature = min(np.geomspace(0.2, 5, 60).tolist(), key=loss)
    return LanguageModel(languages, rarity, weights.weights, bias.weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict ``lang_pred`` and its probability ``score`` from ``text`` alone.

    All columns of ``docs`` but those two and ``text`` stay. A text that is null
    or has no letter is ``und`` with score 0, and so is every text without a
    model. Equal texts get equal answers. An empty table gives an empty result.
    """
    others = [docs[c] for c in docs.columns if c.lower() not in ("text", "lang_pred", "score")]
    rows = docs.select(*others, F.coalesce(docs["text"].cast("string"), F.lit("")).alias("_text"))
    if model is None:
        return rows.drop("_text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    rows = rows.withColumn("_letters", F.col("_text").rlike(r"\p{L}"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            chance = model.probabilities(_weighted(batch["_text"], model.rarity))
            known = batch["_letters"].to_numpy(zero_copy_only=False)
            best = np.where(known, chance.argmax(1), len(model.languages))
            kept = batch.drop_columns(["_text", "_letters"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(names[best], pa.string()), pa.array(np.where(known, chance.max(1, initial=0.0), 0.0))], [*kept.schema.names, "lang_pred", "score"]
            )

    schema = rows.drop("_text", "_letters").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(predicted, schema)
