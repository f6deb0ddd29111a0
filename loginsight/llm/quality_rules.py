"""Quality rules for documents, in built-in functions only.

Besides a few plain counts, a document is judged by how far its characters and
its common words are distributed from what is usual in its language: the
Jensen-Shannon distance between its histogram and the language's mean histogram
over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginsight.llm.storage import settle

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
#: Classes of characters that are counted; all others make a class of their own.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": "0-9", "mark": r"""!?"'()\[\]{}/\\_=+@~^`\-""", "stop": ".,;:", "symbol": "#*$%&|<>"}
#: So many of the most common words of each language are counted one by one; all other words make one more class.
N_COMMON = 20
#: To find them, words are first counted in so many groups; only those of the largest groups are then counted one by one.
WORD_GROUPS, LARGEST_GROUPS = 4096, 60
#: A word of fewer documents says nothing about its language.
MIN_WORD_DOCS = 10
#: A histogram of fewer characters or words says too little.
MIN_CHARS, MIN_WORDS = 200, 50
#: The distance, from 0 to 1, from which on a document's characters are rejected.
MAX_CHARACTER_DISTANCE = 0.27
#: The same for words, as a share of the distance of a text without any common word. That
#: one depends on how many words of the language are common ones, so no fixed limit fits all.
MAX_WORD_SHARE = 0.92
MAX_BROADCAST_LANGUAGES = 10_000


def _count_class(members: str) -> Column:
    return F.regexp_count("_text", F.lit(f"[{members}]"))


def _with_words(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumn("_trimmed", F.btrim("_text", F.lit(SPACES)))
    return docs.withColumn("_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("_trimmed", f"{SPACE}+")))


def _found_words(docs: DataFrame, *more: str) -> DataFrame:
    """Each word of each document once, with its language and its group by hash."""
    found = _with_words(docs).select("lang", *more, F.explode(F.array_distinct("_words")).alias("word"))
    return found.withColumn("group", F.pmod(F.xxhash64("word"), F.lit(WORD_GROUPS)))


def _most_common(found: DataFrame) -> DataFrame:
    """The words of each language with the highest counts (``_common``), and the count of the last if the list is full (``_least``)."""
    ranked = found.groupBy("lang", "word").count().where(F.col("count") >= MIN_WORD_DOCS).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    )
    listed = ranked.where(F.col("rank") <= N_COMMON).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "count"))).alias("w"))
    return listed.select("lang", F.col("w.word").alias("_common"), F.get("w", F.lit(N_COMMON - 1))["count"].alias("_least"))


def common_words(docs: DataFrame) -> DataFrame:
    """The words found in most documents of each language (``_common``), the most common first.

    Most words are rare, and to count each of them would shuffle about as much as the
    text holds. So words are counted in groups first, and then one by one in the largest
    groups only. No word is found more often than its group adds up to: if the next group is
    smaller than the last common word's count, no common word is missing. In a
    language where it is not, all words are counted one by one.

    Counts are added up in each task before they are shuffled, so a language that
    holds most documents needs no task of its own.
    """
    docs = docs.select("text", "lang")
    sizes = _found_words(docs).groupBy("lang", "group").count().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "group")))
    largest = F.col("rank") <= LARGEST_GROUPS
    groups = settle(sizes.where(F.col("rank") <= LARGEST_GROUPS + 1).groupBy("lang").agg(F.collect_list(F.when(largest, F.col("group"))).alias("_groups"), F.max(F.when(~largest, F.col("count"))).alias("_next")))
    common = settle(_most_common(_found_words(_join_language(docs, groups), "_groups").where(F.array_contains("_groups", F.col("group")))))
    unsure = F.col("_next") >= F.greatest("_least", F.lit(MIN_WORD_DOCS))
    flat = settle(_join_language(groups, common).select("lang", unsure.alias("_flat")).where("_flat"))
    if not flat.isEmpty():
        common = _join_language(common, flat).where("_flat IS NULL").drop("_flat").unionByName(_most_common(_found_words(_join_language(docs, flat).where("_flat"))))
    return common.select("lang", "_common")


def _join_language(docs: DataFrame, languages: DataFrame) -> DataFrame:
    """``docs`` with the columns of its language's row, if there is one."""
    languages = languages.withColumnRenamed("lang", "_lang")
    if languages.count() <= MAX_BROADCAST_LANGUAGES:
        languages = F.broadcast(languages)
    return docs.join(languages, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")


def _with_histograms(docs: DataFrame) -> DataFrame:
    """Add the text's words and the shares of character classes (``_c0`` ...) and common words (``_w0`` ...)."""
    docs = _with_words(docs).withColumn("_common", F.coalesce("_common", F.array().cast("array<string>")))
    docs = docs.withColumns({
        "_hits": F.filter("_words", lambda w: F.contains(F.col("_common_text"), w) & F.array_contains("_common", w)), "_chars": F.char_length("_text"), **{f"_n_{name}": _count_class(members) for name, members in CHARACTER_CLASSES.items()},
    })
    docs = docs.withColumn("_found", F.transform("_common", lambda c: F.size("_hits") - F.size(F.array_remove("_hits", c))))
    counted = [F.col(f"_n_{name}") for name in CHARACTER_CLASSES]
    rest = F.col("_chars") - sum(counted[1:], counted[0])
    shares = {f"_c{k}": F.when(F.col("_chars") >= MIN_CHARS, n / F.col("_chars")) for k, n in enumerate([*counted, rest])}
    found = [F.coalesce(F.get("_found", F.lit(k)), F.lit(0)) for k in range(N_COMMON)]
    other = F.size("_words") - sum(found[1:], found[0])
    return docs.withColumns(shares | {f"_w{k}": F.when(F.size("_words") >= MIN_WORDS, n / F.size("_words")) for k, n in enumerate([*found, other])})


CHARACTER_SHARES = [f"_c{k}" for k in range(len(CHARACTER_CLASSES) + 1)]
WORD_SHARES = [f"_w{k}" for k in range(N_COMMON + 1)]


def language_references(shares: DataFrame) -> DataFrame:
    """Each language's mean histograms over all its documents that are long enough."""
    return shares.groupBy("lang").agg(*(F.avg(c).alias(f"{c}_mean") for c in [*CHARACTER_SHARES, *WORD_SHARES]))


def _distance(shares: list[str]) -> Column:
    """Jensen-Shannon distance to the reference; null where either side has no histogram."""
    total = F.lit(0.0)
    for c in shares:
        p, q = F.col(c), F.col(f"{c}_mean")
        middle = (p + q) / 2
        total = total + F.when(p > 0, p * F.log2(p / middle)).when(p.isNotNull(), 0.0) + F.when(q > 0, q * F.log2(q / middle)).when(q.isNotNull(), 0.0)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _distance_without_common_words() -> Column:
    """The word distance of a text that has none of its language's common words."""
    rest = F.col(f"{WORD_SHARES[-1]}_mean")
    total = (1 - rest) + F.log2(2 / (1 + rest)) + F.when(rest > 0, rest * F.log2(2 * rest / (1 + rest))).otherwise(0.0)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows that occur twice or more in the text.

    The windows' hashes are sorted together with their places, as one number
    each, so that equal windows come to lie side by side.
    """
    n = F.size("_words")
    docs = docs.withColumn(
        "_windows",
        F.when(n < 3, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
        ),
    )
    docs = docs.withColumn("_bits", F.length(F.bin(F.size("_windows"))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.expr("array_sort(transform(_windows, (h, i) -> shiftleft(h, _bits) | CAST(i AS BIGINT)))")
    docs = docs.withColumn("_placed", F.when(repeated, placed).otherwise(F.array().cast("array<bigint>")))
    place = "CAST({} & (shiftleft(1L, _bits) - 1) AS INT)"
    beside = " OR ".join(
        f"(shiftright(p, _bits) = shiftright(get(_placed, k {d} 1), _bits) AND get(_windows, {place.format('p')}) = get(_windows, {place.format(f'get(_placed, k {d} 1)')}))" for d in "-+"
    )
    docs = docs.withColumn("_again", F.expr(f"sort_array(transform(filter(_placed, (p, k) -> {beside}), p -> {place.format('p')}))"))
    steps = F.expr("aggregate(transform(_again, (q, k) -> least(3, coalesce(get(_again, k + 1) - q, 3))), 0L, (total, step) -> total + step)")
    return docs.withColumn("n_repeat_words", steps)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of :func:`quality_rules` and its histograms."""
    # Most words are no part of the common ones' text, which is quicker to see than that none equals them.
    common = settle(common_words(docs).withColumn("_common_text", F.array_join("_common", " ")))
    out = _with_repeats(_with_histograms(_join_language(docs, common)))
    out = out.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return out.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.char_length(F.array_join("_words", "")).cast("long"), "n_symbols": F.col("_n_symbol").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })


def judged(counts: DataFrame, references: DataFrame) -> DataFrame:
    """Add distances and verdicts to a measured table."""
    out = _join_language(counts, references)
    out = out.withColumns({"character_distance": _distance(CHARACTER_SHARES), "word_distance": _distance(WORD_SHARES)})
    out = out.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    strange_words = (F.col("word_distance") > 0) & (F.col("word_distance") > MAX_WORD_SHARE * _distance_without_common_words())
    far = (F.coalesce("character_distance", F.lit(0.0)) > MAX_CHARACTER_DISTANCE) | F.coalesce(strange_words, F.lit(False))
    return out.withColumn("kept", ~F.col("base_failed") & ~far)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Count, compare and judge every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    Returns for each row ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or over
    half of them in repeated windows), ``kept``, ``character_distance`` and
    ``word_distance``.

    A null or empty text has no words and fails. A distance is null, and rejects
    nothing, where the text is too short for a histogram. The word distance is 0 in
    a language whose documents have no word in common often enough. Documents
    without a language are compared with each other. Repeated rows are judged alike. An empty table gives an empty result.
    """
    return _verdicts(docs).drop("row_key", "lang")


def _verdicts(docs: DataFrame) -> DataFrame:
    counts = measured(docs.select("doc_id", "text", "lang")).select("doc_id", "lang", _row_key(), *COUNTS, *CHARACTER_SHARES, *WORD_SHARES)
    counts = settle(counts)
    return judged(counts, language_references(counts)).select("doc_id", *COUNTS, "base_failed", "kept", "character_distance", "word_distance", "row_key", "lang")


def _row_key() -> Column:
    """All that a verdict depends on, as one number."""
    return F.xxhash64("text", "lang").alias("row_key")


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep; all columns stay.

    Rows with a null or empty text go. Repeated rows stay or go together. An empty
    table gives an empty result.
    """
    failed = _verdicts(docs).where("NOT kept").select(F.col("row_key").alias("_failed_key"), F.col("doc_id").alias("_failed_id")).distinct()
    same = (F.xxhash64(docs["text"], docs["lang"]) == F.col("_failed_key")) & docs["doc_id"].eqNullSafe(F.col("_failed_id"))
    return docs.join(failed, same, "left_anti")
