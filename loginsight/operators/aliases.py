"""Readable, stable aliases for tenant names.

Aliases are built from two small fixed word lists (adjectives and surnames).
Word choice is a salted hash of the tenant name, so the same salt and tenant
give the same alias on any run and cluster with no shared state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginsight.functions.columns import normalize_alias

SUFFIX_CHARS = 10
# Word lists up to this many words are broadcast; longer ones are joined by a shuffle.
MAX_BROADCAST_WORDS = 1_000_000


def list_sizes(words: DataFrame) -> dict[str, int]:
    """Distinct words per list, one small row per list."""
    rows = words.dropDuplicates(["list_name", "word_no"]).groupBy("list_name").count().collect()
    return {name: int(n) for name, n in rows}


def _small(df: DataFrame, size: int) -> DataFrame:
    """``df`` marked for broadcast when its counted size is within the bound."""
    return F.broadcast(df) if size <= MAX_BROADCAST_WORDS else df


def indexed_words(words: DataFrame, list_name: str) -> DataFrame:
    """One list as (idx, word_no, word) with idx running 0..n-1 in word_no order."""
    w = Window.partitionBy("list_name").orderBy("word_no")
    return (
        words.where(F.col("list_name") == list_name)
        .dropDuplicates(["list_name", "word_no"])
        .select((F.row_number().over(w) - 1).alias("idx"), "word_no", "word")
    )


def alias_name(words: DataFrame) -> DataFrame:
    """Every (left, right) word pair and its alias name.

    The output is by definition the product of the two lists; both come from
    the fixed word table, so the product has a fixed size. The right list is
    broadcast when its counted size is within ``MAX_BROADCAST_WORDS``.
    """
    left = words.where(F.col("list_name") == "left").select(
        F.col("word_no").alias("left_no"), F.col("word").alias("left_word")
    ).dropDuplicates(["left_no"])
    right = words.where(F.col("list_name") == "right").select(
        F.col("word_no").alias("right_no"), F.col("word").alias("right_word")
    ).dropDuplicates(["right_no"])
    right_size = list_sizes(words).get("right", 0)
    return left.crossJoin(_small(right, right_size)).select(
        "left_no", "right_no", normalize_alias("left_word", "right_word").alias("name")
    )


def pseudonymize_tenants(tenants: DataFrame, words: DataFrame, salt: str,
                         deny: Sequence[str] = ()) -> DataFrame:
    """Replace each non-NULL tenant with ``adjective_surname_suffix``.

    A salted SHA-256 of the tenant picks the two words and gives the suffix. If
    the pair is denied, the hash picks one of all allowed names instead, so a
    deny list changes no other tenant's alias and drops no tenant; denying every
    name is an error. Should two tenants share both name and suffix, theirs get a
    longer one. A tenant that is repeated gets one row.
    """
    deny = [d for d in deny if d]
    sizes = list_sizes(words)
    n_left, n_right = sizes.get("left", 0), sizes.get("right", 0)
    if not n_left or not n_right:
        raise ValueError("both word lists must be non-empty")

    def pick(first: int, n: int) -> Column:
        return F.pmod(F.conv(F.substring("h", first, 12), 16, 10).cast("bigint"), F.lit(n))

    h = F.sha2(F.concat(F.lit(salt), F.lit("\u0001"), F.col("tenant")), 256)
    hashed = tenants.where(F.col("tenant").isNotNull()).select("tenant").distinct().withColumn("h", h)
    lw = _small(indexed_words(words, "left").select(F.col("idx").alias("l"), F.col("word").alias("lw")), n_left)
    rw = _small(indexed_words(words, "right").select(F.col("idx").alias("r"), F.col("word").alias("rw")), n_right)
    named = (
        hashed.withColumns({"l": pick(1, n_left), "r": pick(13, n_right)})
        .join(lw, "l").join(rw, "r")
        .select("tenant", "h", normalize_alias("lw", "rw").alias("name"))
    )
    if deny:
        allowed = alias_name(words).where(~F.col("name").isin(*deny)).select("name").distinct()
        n_allowed = allowed.count()
        if not n_allowed:
            raise ValueError("the deny list leaves no alias name")
        numbered = allowed.select((F.row_number().over(Window.orderBy("name")) - 1).alias("k"), F.col("name").alias("other"))
        denied = F.col("name").isin(*deny)
        named = named.withColumn("k", F.when(denied, pick(1, n_allowed))).join(
            _small(numbered, n_allowed), "k", "left"
        ).select("tenant", "h", F.coalesce("other", "name").alias("name"))
    short = F.substring("h", 25, SUFFIX_CHARS)
    shared = F.count(F.lit(1)).over(Window.partitionBy("name", short)) > 1
    suffix = F.when(shared, F.substring("h", 25, 40)).otherwise(short)
    return named.select("tenant", F.concat("name", F.lit("_"), suffix).alias("alias"))


def anonymized_logins(records: DataFrame, words: DataFrame, salt: str, deny: Sequence[str] = ()) -> DataFrame:
    """The login table with tenants renamed to aliases and personal identities masked.

    ``User_Id`` becomes NULL, as it would give the tenant away. An identity keeps
    its first four characters, which name the provider, and nine asterisks stand
    for the rest. NULL names and identities stay NULL; every row stays.
    """
    tenant = records.select(F.col("User_Name").alias("tenant"))
    renamed = pseudonymize_tenants(tenant, words, salt, deny)
    identity = F.col("uniqueIdpIdentity")
    masked = F.when(F.char_length(identity) > 4, F.concat(F.substring(identity, 1, 4), F.lit("*" * 9))).otherwise(identity)
    changed = {"User_Name": F.col("alias"), "User_Id": F.lit(None).cast("bigint"), "uniqueIdpIdentity": masked}
    return records.join(renamed, records["User_Name"] == renamed["tenant"], "left").select(
        *[changed.get(c, F.col(c)).alias(c) for c in records.columns]
    )
