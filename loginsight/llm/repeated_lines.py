"""Drop lines that many documents share, and keep each in one of them.

Only hashes of long lines are sorted, never texts. They are dealt out by ranges
of hash and document, with a secondary sort by document and position, so that
even a line found in every document spreads over many tasks. Each task streams
through its runs of equal hashes. A run that crosses into other ranges is
counted from the first and last run of every range, two small rows each. What
comes back is a compressed bitmap of the lines that each document keeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginsight.llm import kernels as K
from loginsight.llm.storage import settle

_KEY = ["line_hash", "line_hash_2"]


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with ``text_key``, which tells rows of one ``doc_id`` apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line of at least ``min_chars`` code points of documents that have an id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = K.text_buffer(batch["text"])
            ids, keys = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text_key"].to_numpy()
            for i, j in K.slices(at):
                part = data[at[i] : at[j]]
                starts, ends, points, bounds = K.lines(part, at[i : j + 1] - at[i])
                long = np.flatnonzero(points >= min_chars)
                owner = np.repeat(np.arange(i, j), np.diff(bounds))[long]
                one = K.span_hashes(part, starts[long], ends[long])
                two = K.span_hashes(part, starts[long], ends[long], K.mix(K.UNCASED))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(ids[owner]), pa.array(keys[owner]), pa.array((long - bounds[owner - i]).astype(np.int32))],
                    [*_KEY, "doc_id", "text_key", "line"],
                )

    return _keyed(docs).where("doc_id IS NOT NULL").mapInArrow(hashed, "line_hash long, line_hash_2 long, doc_id long, text_key long, line int")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Whole runs of equal hashes: rows, each run's first row, its documents and its largest document."""

    def closed(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        one, two, ids = (table[c].to_numpy() for c in (*_KEY, "doc_id"))
        new = np.ones(len(one), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        fresh = new.copy()
        fresh[1:] |= ids[1:] != ids[:-1]
        first = np.flatnonzero(new)
        return table, first, np.add.reduceat(fresh.astype(np.int64), first), ids[first]

    open_run: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two = batch["line_hash"].to_numpy(), batch["line_hash_2"].to_numpy()
        other = np.flatnonzero((one != one[-1]) | (two != two[-1]))
        if len(other) or open_run and (open_run[-1]["line_hash"][-1].as_py(), open_run[-1]["line_hash_2"][-1].as_py()) != (one[0], two[0]):
            last = int(other[-1]) + 1 if len(other) else 0
            yield closed(pa.Table.from_batches([*open_run, batch.slice(0, last)]).combine_chunks())
            open_run = []
            batch = batch.slice(last)
        open_run.append(batch)
    if open_run:
        yield closed(pa.Table.from_batches(open_run).combine_chunks())


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last run of a range: hashes, documents, largest document."""
    first = last = None
    for table, begin, n, largest in _runs(batches):
        row = lambda k: (table["line_hash"][int(begin[k])].as_py(), table["line_hash_2"][int(begin[k])].as_py(), int(n[k]), int(largest[k]))
        first, last = first or row(0), row(-1)
    rows = [first] if first == last else [first, last]
    if first:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [*_KEY, "n", "largest"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to keep, for each document that loses any.

    A line counts without the white space at its ends and with A-Z as a-z. If it
    has at least ``min_chars`` code points and occurs in at least ``min_docs``
    documents, only the largest ``doc_id`` that holds it keeps it. Returns
    ``doc_id``, ``text_key`` (xxhash64 of the text) and ``keep``: a zlib-packed
    bitmap with a 1 for each line that stays. Lines past its end stay too.
    """
    dealt = line_hashes(docs, min_chars).repartitionByRange(*_KEY, "doc_id")
    dealt = settle(dealt.sortWithinPartitions(*_KEY, F.desc("doc_id"), "text_key", "line"))
    across: dict[tuple[int, int], tuple[int, int, int]] = {}
    for r in dealt.mapInArrow(_edges, "line_hash long, line_hash_2 long, n long, largest long").collect():
        ranges, n, largest = across.get((r[0], r[1]), (0, 0, r[3]))
        across[r[0], r[1]] = ranges + 1, n + r[2], max(largest, r[3])
    across = {k: v for k, v in across.items() if v[0] > 1}

    def dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begin, n, largest in _runs(batches):
            one, two = table["line_hash"].to_numpy()[begin], table["line_hash_2"].to_numpy()[begin]
            for k in {0, len(begin) - 1}:
                if (whole := across.get((int(one[k]), int(two[k])))) is not None:
                    n[k], largest[k] = whole[1:]
            length = np.diff(np.append(begin, table.num_rows))
            gone = np.repeat(n >= min_docs, length) & (table["doc_id"].to_numpy() != np.repeat(largest, length))
            yield from table.select(["doc_id", "text_key", "line"]).filter(pa.array(gone)).to_batches()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for gone in batch["gone"]:
                keep = np.ones((max(gone.as_py()) // 8 + 1) * 8, bool)
                keep[gone.values.to_numpy()] = False
                maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(maps, pa.binary())], ["doc_id", "text_key", "keep"])

    rows = dealt.mapInArrow(dropped, "doc_id long, text_key long, line int")
    return rows.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("gone")).mapInArrow(packed, "doc_id long, text_key long, keep binary")


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Texts without the lines that many documents share.

    Returns one row for each input row: ``doc_id``, ``text`` (the lines that
    stay, joined by newlines), ``n_lines`` (before) and ``n_dropped``. Other
    columns of ``docs`` are ignored. A null or empty text is one empty line, and
    its text comes back empty. A row without a ``doc_id`` loses nothing and
    counts for no line. Rows that repeat a ``doc_id`` count as one document. An
    empty table gives an empty result.
    """

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = K.text_buffer(batch["text"])
            n = np.searchsorted(np.flatnonzero(data == 10), at)
            n = np.diff(n) + 1
            changed, texts, first = np.zeros(len(n), np.int64), [], 0
            for k in np.flatnonzero(batch["keep"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                keep = np.unpackbits(np.frombuffer(zlib.decompress(batch["keep"][k].as_py()), np.uint8), bitorder="little")
                rows = batch["text"][k].as_py().split("\n")
                stay = [x for i, x in enumerate(rows) if i >= len(keep) or keep[i]]
                changed[k] = len(rows) - len(stay)
                texts += [batch["text"].slice(first, k - first), pa.array(["\n".join(stay)], batch["text"].type)]
                first = k + 1
            texts.append(batch["text"].slice(first))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.concat_arrays(texts), pa.array(n), pa.array(changed)], ["doc_id", "text", "n_lines", "n_dropped"])

    maps = keep_bitmaps(docs, min_chars, min_docs)
    joined = _keyed(docs).join(maps, ["doc_id", "text_key"], "left").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "keep")
    return joined.mapInArrow(applied, "doc_id long, text string, n_lines long, n_dropped long")
