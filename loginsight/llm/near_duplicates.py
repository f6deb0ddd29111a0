"""Near-duplicate documents by MinHash and an LSH forest.

Every document gets a signature: the minima of 128 hash functions over its
word shingles. The forest looks at the distinct shingle sets in several orders,
each sorted by another sequence of signature values. Sets that share a long
enough prefix of an order are neighbours there. The depth adapts to the region:
where more than ``REGION`` sets share a prefix, its members go on to longer
prefixes, in so many more orders that a pair at the threshold is still found.
Sets that are crowded even there, as those with much text in common may be, are
also matched by their rarest shingles, of which two linked sets share at least one.

Neighbours become links only after their full shingle sets are compared. That
happens in two rounds. The first takes each set's nearest neighbour in each
region, which joins most groups of copies. The second compares all neighbours
that are not yet in one component where they lie, so no link that joins two
components is lost, yet the pairs within a large group are never all made.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginsight.llm import kernels as K
from loginsight.llm.components import connected_components
from loginsight.llm.storage import settle

SIGNATURE = 128
#: Prefix lengths, from the shortest on.
DEPTHS = (5, 10)
#: A region with more sets than this is searched at the next depth.
REGION = 4096
#: The chance to miss a pair exactly at the threshold in all orders of a depth.
MISS = 1e-3

_FACTORS = np.random.Generator(np.random.PCG64(77)).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _missed(depth: int, similarity: float, orders: int) -> float:
    """The chance that a pair shares the prefix of none of so many orders.

    All orders draw on the same signature, so it is the mean over how many values agree.
    """
    total = 0.0
    for equal in range(SIGNATURE + 1):
        chance = math.comb(SIGNATURE, equal) * similarity**equal * (1 - similarity) ** (SIGNATURE - equal)
        total += chance * (1 - math.comb(equal, depth) / math.comb(SIGNATURE, depth)) ** orders
    return total


def _orders(depth: int, similarity: float) -> np.ndarray:
    """Which signature values each order begins with, a row an order."""
    n = next(n for n in range(1, 10_000) if _missed(depth, similarity, n) <= MISS)
    rng = np.random.Generator(np.random.PCG64(depth))
    rounds = [rng.permutation(SIGNATURE)[: SIGNATURE // depth * depth].reshape(-1, depth) for _ in range(1 + n * depth // SIGNATURE)]
    return np.concatenate(rounds + [rng.permutation(SIGNATURE)[:depth][None] for _ in range(n)])[:n]


def _set_key(shingles: np.ndarray) -> np.int64:
    """One number for a whole set of shingles."""
    return K.mix(shingles + np.uint64(len(shingles))).sum().view(np.int64)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` and ``signature`` (128 x 16 bits) of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = K.text_buffer(batch["text"])
            n, key, minima = np.zeros(len(at) - 1, np.int64), np.zeros(len(at) - 1, np.int64), np.zeros((len(at) - 1, SIGNATURE), np.uint16)
            for i, j in K.slices(at):
                hashes, bounds = K.words(data[at[i] : at[j]], at[i : j + 1] - at[i])
                sets, begin = K.shingle_sets(hashes, bounds, shingle_words)
                n[i:j] = np.diff(begin)
                for k in np.flatnonzero(np.diff(begin)):
                    one = sets[begin[k] : begin[k + 1]]
                    least = (one[:256, None] * _FACTORS).min(0)
                    for more in range(256, len(one), 256):
                        np.minimum(least, (one[more : more + 256, None] * _FACTORS).min(0), out=least)
                    minima[i + k] = K.mix(least) >> np.uint64(48)
                    key[i + k] = _set_key(one)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.array(key), pa.array([m.tobytes() for m in minima], pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, signature binary"
    )


def _prefixes(sets: DataFrame, depth: int, similarity: float) -> DataFrame:
    orders = _orders(depth, similarity)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signature = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SIGNATURE)
            ids = batch["id"]
            for order, places in enumerate(orders):
                region = np.full(len(signature), depth * 1_000_003 + order, np.uint64)
                for place in places:
                    region = K.mix(region + signature[:, place])
                yield pa.RecordBatch.from_arrays([pa.array(region.view(np.int64)), ids], ["region", "id"])

    return sets.select("id", "signature").mapInArrow(prefixes, "region long, id long")


def _regions(sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame | None]:
    """``region`` and ``id`` of all sets that have neighbours, and the ids that are crowded at every depth.

    Each region has its own depth. One that is crowded at the last is dealt into parts.
    """
    found = None
    for depth in DEPTHS:
        last = depth == DEPTHS[-1]
        members = _prefixes(sets, depth, similarity)
        sizes = members.groupBy("region").count().where("count > 1")
        members = settle(members.join(sizes, "region"))
        part = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / REGION))
        full = members.withColumn("region", F.when(F.col("count") > REGION, F.xxhash64("region", part)).otherwise(F.col("region"))) if last else members.where(F.col("count") <= REGION)
        found = full if found is None else found.unionByName(full)
        crowded = settle(members.where(F.col("count") > REGION).select("id").distinct())
        if crowded.isEmpty():
            return found.select("region", "id"), None
        sets = sets.join(crowded, "id", "left_semi")
    return found.select("region", "id"), crowded


def _rare_regions(crowded: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Regions in which every two linked sets of ``crowded`` meet: those that share one of their rarest shingles.

    Sets that share ``percent`` % of their union have more shingles in common than
    either has outside its rarest ones. Where more than ``REGION`` sets have a rare
    shingle, they are dealt into parts, and every two parts make a region.
    """
    words = shingles.join(crowded, "id", "left_semi").select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counted = words.join(words.groupBy("shingle").count(), "shingle")
    place = F.row_number().over(Window.partitionBy("id").orderBy("count", "shingle"))
    rare = counted.withColumn("place", place).where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")).select("shingle", "id")
    rare = settle(rare)
    parts = rare.groupBy("shingle").count().where("count > 1").select("shingle", F.ceil(F.col("count") / REGION).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = rare.join(parts, "shingle").select("id", "shingle", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    return dealt.select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "id")


def _stream_regions(members: DataFrame, compare: Callable[[pa.Table, np.ndarray], tuple[list[int], list[int]]]) -> DataFrame:
    """Pairs of ids ``a`` < ``b`` that ``compare`` finds among the rows of each region.

    ``compare`` gets a region's rows and signatures and returns row numbers.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[pa.RecordBatch], final: bool) -> tuple[list[pa.RecordBatch], pa.RecordBatch]:
            table = pa.Table.from_batches(rows).combine_chunks()
            region, ids = table["region"].to_numpy(), table["id"].to_numpy()
            cuts = [0, *(np.flatnonzero(region[1:] != region[:-1]) + 1).tolist(), len(region)]
            # The last region may go on in the next batch.
            whole = len(cuts) - 1 if final else len(cuts) - 2
            signature = np.frombuffer(b"".join(table["signature"].slice(0, cuts[whole]).to_pylist()), np.uint16).reshape(-1, SIGNATURE)
            left, right = [], []
            for i, j in zip(cuts[:whole], cuts[1 : whole + 1]):
                one, two = compare(table.slice(i, j - i), signature[i:j])
                left += [i + x for x in one]
                right += [i + x for x in two]
            a, b = ids[np.array(left, np.int64)], ids[np.array(right, np.int64)]
            pair = pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            return table.slice(cuts[whole]).to_batches(), pair

        rows: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                rows, pair = out([*rows, batch], False)
                yield pair
        if rows:
            yield out(rows, True)[1]

    return members.repartition("region").sortWithinPartitions("region", "id").mapInArrow(pairs, "a long, b long").distinct()


def _alike(i: int, rest: np.ndarray, n: np.ndarray, signature: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which of the rows ``rest`` may be linked to row ``i`` by their sizes and signatures, and how alike they look."""
    least = similarity - 4.5 * math.sqrt(similarity * (1 - similarity) / SIGNATURE)
    rest = rest[np.minimum(n[rest], n[i]) >= similarity * np.maximum(n[rest], n[i]) - 1e-6]
    alike = (signature[rest] == signature[i]).mean(1)
    return rest[alike >= least], alike[alike >= least]


def _nearest(regions: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Each set and its most similar neighbour in each region."""

    def compare(table: pa.Table, signature: np.ndarray) -> tuple[list[int], list[int]]:
        n = table["n"].to_numpy()
        best, partner = np.zeros(len(n)), np.full(len(n), -1)
        for i in range(len(n) - 1):
            rest, alike = _alike(i, np.arange(i + 1, len(n)), n, signature, similarity)
            closer = alike > best[rest]
            best[rest[closer]], partner[rest[closer]] = alike[closer], i
            if len(rest) and alike.max() > best[i]:
                best[i], partner[i] = alike.max(), rest[alike.argmax()]
        return np.flatnonzero(partner >= 0).tolist(), partner[partner >= 0].tolist()

    return _stream_regions(regions.join(sets.select("id", "n", "signature"), "id"), compare)


def _bridges(regions: DataFrame, sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different ``component`` in one region, as many as it takes to join what is linked.

    Full sets are compared where they lie together, so that no pair is ever
    written that is not a link.
    """

    def compare(table: pa.Table, signature: np.ndarray) -> tuple[list[int], list[int]]:
        n, component = table["n"].to_numpy(), table["component"].to_numpy().copy()
        lists = table["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        begin, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        left, right = [], []
        for i in range(len(n) - 1):
            rest, alike = _alike(i, np.flatnonzero(component[i + 1 :] != component[i]) + i + 1, n, signature, percent / 100)
            rest, own = rest[np.argsort(-alike, kind="stable")], values[begin[i] : begin[i + 1]]
            while len(rest):
                some, rest = rest[:64], rest[64:]
                other = np.concatenate([values[begin[k] : begin[k + 1]] for k in some])
                found = own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other
                common = np.add.reduceat(found.astype(np.int64), np.cumsum(n[some]) - n[some])
                for k in some[100 * common >= percent * (n[i] + n[some] - common)].tolist():
                    if component[k] != component[i]:
                        left.append(i)
                        right.append(k)
                        component[component == component[k]] = component[i]
                rest = rest[component[rest] != component[i]]
        return left, right

    members = regions.join(sets, "id")
    mixed = members.groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("region")
    return _stream_regions(members.join(mixed, "region", "left_semi").join(shingles, "id"), compare)


def shingle_table(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` (the set's key) and ``shingles`` (array of hashes) of every document."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = K.text_buffer(batch["text"])
            for i, j in K.slices(at):
                hashes, bounds = K.words(data[at[i] : at[j]], at[i : j + 1] - at[i])
                sets, begin = K.shingle_sets(hashes, bounds, shingle_words)
                keys = [_set_key(sets[a:b]) for a, b in zip(begin[:-1], begin[1:])]
                lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), lists], ["id", "shingles"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(shingles, "id long, shingles array<long>")


def _linked(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share ``percent`` % of their union."""
    both = pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        shingles.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    common = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"), (F.size("left") + F.size("right")).alias("both"))
    return common.where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` % of their union.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are parted by ASCII white space, and A-Z count as a-z. A text with
    fewer than ``shingle_words`` words is one shingle. Returns one row for each
    input row: ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether that is the
    document itself).

    A null or empty text has no shingles and is linked with nothing. Rows that
    repeat a ``doc_id`` are each grouped by their own text. A row
    without a ``doc_id`` is never a representative: it joins the component of
    equal texts, else its component is null, and it is kept only then. An empty
    table gives an empty result.
    """
    similarity = percent / 100
    sketched = settle(sketches(docs, shingle_words))
    whole = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = whole.groupBy("set_hash").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s"))
    sets = settle(equal.select(F.col("set_hash").alias("id"), "s.doc_id", F.col("s.n_shingles").alias("n"), "s.signature"))
    regions, crowded = _regions(sets, similarity)
    near = sets.select("id", "doc_id").join(regions.select("id").distinct(), "id", "left_semi")
    shingles = shingle_table(docs.join(near.select("doc_id"), "doc_id", "left_semi"), shingle_words)
    shingles = settle(shingles.groupBy("id").agg(F.max("shingles").alias("shingles")))
    first = settle(connected_components(_linked(_nearest(regions, sets, similarity), shingles, percent)))
    joined = sets.select("id", "n", "signature").join(first.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    if crowded is not None:
        regions = regions.unionByName(_rare_regions(crowded, shingles, percent))
    more = _bridges(regions, joined, shingles, percent)
    stars = first.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(stars.unionByName(more))
    by_set = sets.select("id", "doc_id").join(final.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = by_set.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = by_set.join(smallest, "component").select(F.col("id").alias("set_hash"), "component_id")
    out = sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash")).join(by_set, "set_hash", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; all columns stay.

    The row with the smallest ``doc_id`` stays, one without a ``doc_id`` only if
    all are. Rows are told apart by ``doc_id`` and text together, so a unique text
    stays even if its ``doc_id`` is also that of a copy. Of rows that repeat both,
    one stays. Rows without any word are not compared and all stay.
    """
    columns, row = docs.columns, F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words, percent).where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.max("component_id").alias("_group"), F.count("*").alias("_n"))
    members = settle(groups.join(docs.select(row.alias("_row"), "doc_id").distinct(), "_row"))
    first = members.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first")).select("_first._row", F.lit(True).alias("_stays"))
    changed = settle(members.join(first, "_row", "left").where("_stays IS NULL OR _n > 1").select("_row", "_stays"))
    keyed = docs.withColumn("_row", row)
    single = keyed.join(changed, "_row", "left_anti").select(columns)
    # Maps have no hash; all other columns decide which of several rows stays.
    rest = F.xxhash64(*(f.name for f in docs.schema if "map<" not in f.dataType.simpleString()))
    repeated = keyed.join(changed.where("_stays"), "_row", "left_semi").groupBy("_row").agg(F.min_by(F.struct(*columns), rest).alias("_one"))
    return single.unionByName(repeated.select("_one.*"))
