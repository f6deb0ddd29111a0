"""Mix the sources of a corpus to target weights by capped water-filling.

Every source gets a share of the wanted words by its weight, but no more than
``max_epochs`` times what it has. What a capped source cannot take is shared out
among the others by weight, until no target is above its cap.

A target is then met by whole repetitions of the source and a seeded part of it.
That part is one cut per source through the seeded order of its documents, so
the decision about a document needs only its id and its source's row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginsight.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
#: The seeded order is cut in a histogram of so many cells first.
CELL_BITS = 12
#: Rows of the per-source table that may be sent to every executor.
MAX_BROADCAST_SOURCES = 100_000


def _place(seed: int) -> Column:
    """A document's place in the seeded order: 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def _cell(place: Column) -> Column:
    return F.shiftright(place, 63 - CELL_BITS).cast("int")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give ``weights`` in turn, again and again, to sources in code-point order, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))


def capped_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size`` and ``weight``.

    With the water at level L, a source takes ``min(cap, L * weight)``. L rises
    from an uncapped start until the targets hold the total or all are capped.
    A weight that is null, zero or below takes nothing.
    """
    cap, weight = F.col("source_size") * float(max_epochs), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level = 0.0
    while True:
        full = (weight > 0) & (cap <= level * weight)
        capped, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        rise = (total - (capped or 0.0)) / free if free else float("inf")
        if rise <= level or not free:
            break
        level = rise
    target = F.when(weight == 0, 0.0).when(cap <= level * weight, cap).otherwise(level * weight) if level else F.lit(0.0)
    return sources.withColumn("target", target.cast("double"))


def _cuts(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``whole`` repetitions and the ``cut`` up to which one more is taken."""
    size = F.col("source_size")
    targets = targets.withColumn("whole", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("int"))
    targets = settle(targets.withColumn("part", F.col("target") - F.col("whole") * size))
    placed = sized.withColumn("place", _place(seed)).withColumn("cell", _cell(F.col("place")))
    along = Window.partitionBy("source").orderBy("cell")
    cells = placed.groupBy("source", "cell").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(along) - F.col("words"))
    parts = targets.where("part > 0").select(F.col("source").alias("of"), "part")
    same = F.col("source").eqNullSafe(F.col("of"))
    cut_cells = cells.join(parts, same).where("before <= part AND part < before + words").select("of", F.col("cell").alias("at"), "before", "part")
    within = Window.partitionBy("of").orderBy("place")
    inside = placed.join(cut_cells, same & (F.col("cell") == F.col("at"))).withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
    taken = inside.groupBy("of").agg(
        F.coalesce(F.max(F.when(F.col("middle") <= F.col("part"), F.col("place"))), F.shiftleft(F.first("at").cast("long"), 63 - CELL_BITS) - 1).alias("cut")
    )
    # The sum of a source's sizes in another order may round a full part just above it: then all is taken.
    return targets.join(taken, same, "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.when(F.col("part") > 0, F.lit((1 << 63) - 1)), F.lit(-1)).alias("cut")
    )


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """One row a source: ``source``, ``source_size``, ``target``, ``whole``, ``cut``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Sizes are words parted by
    ASCII white space. The mix holds ``share`` times the words of the corpus.
    """
    sized = settle(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    return plan_for_sizes(sized, weights, share, max_epochs, seed)


def plan_for_sizes(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    """``mixing_plan`` of ``doc_id``, ``source`` and ``size``."""
    sources = settle(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    return settle(_cuts(sized, capped_targets(sources, total, max_epochs), seed))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17, name: str = "copies") -> DataFrame:
    """Add how often the mix takes each document, and keep the columns of ``docs``."""
    rows = plan.select(F.col("source").alias("_mix_source"), F.col("whole").alias("_mix_whole"), F.col("cut").alias("_mix_cut"))
    if rows.count() <= MAX_BROADCAST_SOURCES:
        rows = F.broadcast(rows)
    joined = docs.join(rows, docs["source"].eqNullSafe(F.col("_mix_source")), "left")
    return joined.select(*(docs[c] for c in docs.columns), (F.col("_mix_whole") + (_place(seed) <= F.col("_mix_cut")).cast("int")).alias(name))


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and
    ``taken`` (words taken, repeats counted). A null or empty text has size 0
    and takes nothing. A null source is a source of its own. Rows that repeat a
    ``doc_id`` in one source are taken equally often. An empty table gives an
    empty result. Runs with one seed agree, whatever the order of the rows.
    """
    sized = settle(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    plan = plan_for_sizes(sized, weights, share, max_epochs, seed)
    copies = with_copies(sized, plan, seed)
    totals = plan.select(F.col("source").alias("of"), "source_size", "target")
    if totals.count() <= MAX_BROADCAST_SOURCES:
        totals = F.broadcast(totals)
    return copies.join(totals, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies"
    )


def mix(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as its source's target asks, all columns kept."""
    plan = mixing_plan(docs, weights, share, max_epochs, seed)
    often = with_copies(docs, plan, seed, "_mix_copies").where("_mix_copies > 0")
    return often.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(docs.columns)
