"""Find benchmark items in training documents, with some words replaced or not.

A spaced seed is a fixed mask over a run of words: it hashes the words at its
marked places and ignores the others. A copy with replaced words still shares
the hash wherever the replaced words fall on ignored places. Equal hashes give a
hit; around it, the document and the item are then compared word by word.

The benchmark is read in blocks of bounded size, each sent to all executors, so
the documents are scanned in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginsight.llm import kernels as K

#: Marked (1) and ignored (0) places, and the least and most words of the items they are for.
#: Whatever eighth of an item's words is replaced, one of its masks still fits beside them.
MASKS = (
    ("110101100111", 20, None), ("111010011011", 20, None), ("11011100101011", 20, None), ("11111111", 20, None),
    ("11111011", 10, 19), ("1100011111", 10, 19), ("11011", 8, 9),
)
#: Words of the benchmark that one scan of the documents looks for.
BLOCK_WORDS = 1_000_000
#: A replaced word costs as much as two found ones gain.
MISMATCH = -2


@dataclass
class Seeds:
    """A block of benchmark items and the sorted seed hashes of each mask."""

    words: np.ndarray
    begin: np.ndarray
    ids: np.ndarray
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    masks: list[np.ndarray]
    filters: list[np.ndarray]


def _seed_hashes(words: np.ndarray, mask: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - int(mask[-1]))
    out = np.zeros(n, np.uint64)
    for place in mask:
        out += words[place : place + n]
        out *= np.uint64(K._BASE)
    return out ^ (out >> np.uint64(31))


def _seeds(words: np.ndarray, begin: np.ndarray, ids: np.ndarray, min_words: int) -> Seeds:
    """``min_words``: items that no mask is for are sought as a whole if they have as many words."""
    size = np.diff(begin)
    owner = np.repeat(np.arange(len(size)), size)
    seeds = Seeds(words, begin, ids, [], [], [], [])
    masks = [(np.flatnonzero([c == "1" for c in m]), low, high or len(words)) for m, low, high in MASKS]
    shortest = min(low for _, low, _ in masks)
    masks += [(np.arange(n), n, n) for n in np.unique(size[(size >= min_words) & (size < shortest)]).tolist()]
    for mask, low, high in masks:
        hashes = _seed_hashes(words, mask)
        places = np.flatnonzero(owner[: len(hashes)] == owner[int(mask[-1]) :])
        places = places[(size[owner[places]] >= low) & (size[owner[places]] <= high)]
        # Words that an item repeats count where it has them first.
        order = np.lexsort((places, owner[places], hashes[places]))
        one, item = hashes[places][order], owner[places][order]
        order = order[np.r_[True, (one[1:] != one[:-1]) | (item[1:] != item[:-1])][: len(order)]]
        seeds.hashes.append(hashes[places][order])
        seeds.places.append(places[order])
        seeds.masks.append(mask)
        known = np.zeros(1 << max(16, (32 * len(places)).bit_length()), bool)
        known[(seeds.hashes[-1] & np.uint64(len(known) - 1)).astype(np.int64)] = True
        seeds.filters.append(known)
    return seeds


def _blocks(benchmark: DataFrame, min_words: int) -> Iterator[Seeds]:
    rows, size = [], 0
    for row in benchmark.select(F.col("item_id"), F.col("text")).where("text IS NOT NULL").toLocalIterator():
        rows.append(row)
        size += len(row["text"]) // 6
        if size >= BLOCK_WORDS:
            yield _block(rows, min_words)
            rows, size = [], 0
    if rows:
        yield _block(rows, min_words)


def _block(rows: list, min_words: int) -> Seeds:
    data, at = K.text_buffer(pa.array([r["text"] for r in rows], pa.string()))
    words, begin = K.words(data, at, K.NON_ALPHANUMERIC)
    return _seeds(words, begin, np.array([-1 if r["item_id"] is None else r["item_id"] for r in rows], np.int64), min_words)


def _overlaps(words: np.ndarray, bounds: np.ndarray, seeds: Seeds, min_words: int) -> list[tuple[int, int, int, int, int]]:
    """Text, item, first word, length and equal words of the best overlap of each text and item."""
    lines: set[tuple[int, int, int]] = set()
    for mask, known, hashes, places in zip(seeds.masks, seeds.filters, seeds.hashes, seeds.places):
        found = _seed_hashes(words, mask)
        at = np.flatnonzero(known[(found & np.uint64(len(known) - 1)).astype(np.int64)])
        left, right = np.searchsorted(hashes, found[at]), np.searchsorted(hashes, found[at], "right")
        at, left, n = at[right > left], left[right > left], (right - left)[right > left]
        if not len(at):
            continue
        start = np.repeat(at, n)
        place = places[np.repeat(left - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())]
        text = np.searchsorted(bounds, start, "right") - 1
        inside = start + int(mask[-1]) < bounds[text + 1]
        text, place, start = text[inside], place[inside], start[inside]
        # Where a text repeats a few words over and over, the first hit of the run stands for all.
        order = np.lexsort((start, place))
        text, place, start = text[order], place[order], start[order]
        again = (place[1:] == place[:-1]) & (text[1:] == text[:-1]) & (start[1:] - start[:-1] <= int(mask[-1]) + 1)
        first = np.r_[True, ~again][: len(start)]
        text, place, start = text[first], place[first], start[first]
        item = np.searchsorted(seeds.begin, place, "right") - 1
        lines.update(zip(text.tolist(), item.tolist(), (start - place).tolist()))
    best: dict[tuple[int, int], tuple[int, int, int, int, int]] = {}
    for text, item, shift in lines:
        low = max(int(bounds[text]), int(seeds.begin[item]) + shift)
        high = min(int(bounds[text + 1]), int(seeds.begin[item + 1]) + shift)
        same = words[low:high] == seeds.words[low - shift : high - shift]
        equal, size = int(same.sum()), int(seeds.begin[item + 1] - seeds.begin[item])
        whole = equal >= size - size // 8
        if whole:
            begin, end = int(same.argmax()), len(same) - int(same[::-1].argmax())
        else:
            total = np.concatenate(([0], np.cumsum(np.where(same, 1, MISMATCH))))
            lowest = np.minimum.accumulate(total)
            end = int(np.argmax(total - lowest))
            begin = int(np.flatnonzero(total[: end + 1] == lowest[end])[-1])
            equal = int(same[begin:end].sum())
        if (whole or equal >= min_words) and equal > best.get((text, item), (0,) * 5)[4]:
            best[text, item] = text, item, low + begin - int(bounds[text]), end - begin, equal
    return list(best.values())


def _scan(column: pa.Array, seeds: Seeds, min_words: int) -> list[tuple[int, int, int, int, int]]:
    data, at = K.text_buffer(column)
    out = []
    for i, j in K.slices(at):
        words, bounds = K.words(data[at[i] : at[j]], at[i : j + 1] - at[i], K.NON_ALPHANUMERIC)
        out += [(i + text, *rest) for text, *rest in _overlaps(words, bounds, seeds, min_words)]
    return out


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, shortest_item: int = 5) -> DataFrame:
    """The benchmark items that each document holds, word for word or with replaced words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters and digits,
    A-Z as a-z. An item overlaps if seven eighths of its words occur in their places, or
    a stretch with ``min_words`` equal words of which at least two of three are equal.
    Items of fewer than 8 words must occur whole, and those with fewer than
    ``shortest_item`` are ignored.

    Returns a row for each document and item: ``doc_id``, ``item_id``,
    ``first_word``, ``n_words`` (length of the overlap in the document) and
    ``n_equal``. Null and empty texts overlap with nothing, and a row that is
    repeated returns its rows again. A null ``item_id`` comes back as -1. An empty
    table on either side gives an empty result.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"

    def scan(seeds: Seeds) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.array(_scan(batch["text"], seeds, min_words), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows[:, 0])), pa.array(seeds.ids[rows[:, 1]]), *(pa.array(rows[:, k]) for k in (2, 3, 4))],
                    ["doc_id", "item_id", "first_word", "n_words", "n_equal"],
                )

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(found, schema)

    out = docs.sparkSession.createDataFrame([], schema)
    for k, seeds in enumerate(_blocks(benchmark, shortest_item)):
        out = out.unionByName(scan(seeds)) if k else scan(seeds)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, shortest_item: int = 5) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns stay.

    What counts is told in ``benchmark_overlaps``. Rows with a null or empty text stay,
    and so do all rows if the benchmark is empty.
    """

    def scan(part: DataFrame, seeds: Seeds) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row[0] for row in _scan(batch["text"], seeds, min_words)]] = False
                yield batch.filter(pa.array(keep))

        return part.mapInArrow(clean, part.schema)

    for seeds in _blocks(benchmark, shortest_item):
        docs = scan(docs, seeds)
    return docs
