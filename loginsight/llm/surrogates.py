"""Replace personal data by surrogates, in built-in functions only.

Every distinct entity of the corpus gets one surrogate of its kind, made from a
keyed hash: the same entity reads the same in all documents, and without the key
nobody can tell what it was. Surrogates keep the format: separators, length,
letter case, a name's script and gender. All surrogates are checked against each
other and against the real entities; whatever collides is made anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginsight.llm.storage import settle

#: Forms of address tell a name, and most of them its gender.
MALE = ("Mr", "Herr", "Señor", "Monsieur", "Господин")
FEMALE = ("Mrs", "Ms", "Frau", "Señora", "Madame", "Госпожа")
EITHER = ("Dr", "Prof")
_TITLES = rf"(?:(?:{'|'.join(MALE + FEMALE + EITHER)})\.? )+"
_NAME = rf"(?<!\p{{L}}){_TITLES}\p{{Lu}}\p{{L}}+(?:[ -]\p{{Lu}}\p{{L}}+){{0,2}}"
_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
_SECRET = r"(?<![0-9A-Za-z])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?<![\d-])\d{3}-\d{2,3}-\d{4}(?![\d-])"
_CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
ENTITY = "|".join((_EMAIL, _ADDRESS, _SECRET, _PHONE, _CARD))
#: Quick to look for, and part of every entity.
SIGN = rf"[@0-9]|{_TITLES}\p{{Lu}}"

SYLLABLES = {"latin": "ba be da do fe ga ka le li ma mi na ne pa ra re sa ta ve vi".split(), "cyrillic": "ба бе да до фе га ка ле ли ма ми на не па ра ре са та ве ви".split()}
ENDINGS = {("latin", True): "na", ("latin", False): "ro", ("cyrillic", True): "на", ("cyrillic", False): "ро"}


def _kind(raw: Column) -> Column:
    """``name``, ``email``, ``address`` (of a network), ``secret`` or ``number``."""
    return (
        F.when(raw.contains("@"), "email").when(raw.rlike(r"^[\p{L} -]+$"), "name").when(raw.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
        .when(raw.rlike(r"^([0-9a-f]{32,}|[0-9A-F]{32,})$"), "secret").otherwise("number")
    )


def _words(name: Column) -> Column:
    return F.split(name, "[ -]")


def _pattern(text: Column) -> Column:
    """What to replace in a text: all entities, and every word of a name that follows a form of address somewhere in it."""
    names = F.regexp_extract_all(text, F.lit(_NAME), F.lit(0))
    words = F.flatten(F.transform(names, lambda n: _words(F.regexp_replace(n, f"^{_TITLES}", ""))))
    forms = F.array_join(F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(w, F.initcap(w), F.upper(w))))), "|")
    return F.when(forms == "", ENTITY).otherwise(F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), forms, F.lit(")(?:[ -](?:"), forms, F.lit(r")){0,3}(?!\p{L})")))


def _surrogate(key: str) -> Column:
    """The surrogate of ``plain`` of a ``kind``, at its ``attempt``; also in plain form."""
    bits = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "plain", F.col("attempt").cast("string")), 512)
    drawn = lambda i: F.conv(F.substring(F.col("bits"), F.pmod(i * 3, F.lit(126)) + 1, F.lit(3)), 16, 10).cast("int")
    # After a few attempts a short entity may have no free surrogate of its length, so it grows.
    longer = F.greatest(F.col("attempt") - 3, F.lit(0))
    shape = F.when(F.col("kind") == "email", F.concat(F.repeat(F.lit("a"), longer), "plain")).when(F.col("kind") == "number", F.concat("plain", F.repeat(F.lit("0"), longer))).otherwise(F.col("plain"))
    letters = lambda of: F.when(F.col("kind") == "secret", F.substring(F.lit("abcdef"), drawn(of) % 6 + 1, F.lit(1))).otherwise(F.chr(drawn(of) % 26 + 97))
    last = F.length(shape) - F.when(F.col("kind") == "email", F.length(F.substring_index("plain", ".", -1)) + 1).otherwise(0)
    # The first digit of a number tells its kind, and an email's last part its region.
    swapped = F.array_join(
        F.transform(
            F.split(shape, ""),
            lambda c, i: F.when((i >= last) | ((i == 0) & (F.col("kind") == "number")), c).when(c.rlike(r"\p{N}"), (drawn(i) % 10).cast("string")).when(c.rlike(r"\p{L}"), letters(i)).otherwise(c),
        ),
        "",
    )
    address = F.concat_ws(".", *((drawn(F.lit(k)) % 254 + 1).cast("string") for k in range(4)))
    title = F.substring_index("plain", " ", 1)
    script = F.when(F.col("plain").rlike(r" \p{IsCyrillic}"), "cyrillic").otherwise("latin")
    syllables = F.create_map(*(x for s, all_ in SYLLABLES.items() for x in (F.lit(s), F.array(*map(F.lit, all_)))))[script]
    ending = F.create_map(*(x for (s, female), end in ENDINGS.items() for x in (F.lit(f"{s}{female}".lower()), F.lit(end))))[F.concat(script, title.isin(*FEMALE).cast("string"))]
    word = lambda n: F.initcap(F.concat(F.array_join(F.transform(F.sequence(F.lit(0), F.least(F.col("attempt"), F.lit(8)) + 2), lambda i: F.element_at(syllables, drawn(i + n * 12) % 20 + 1)), ""), ending))
    name = F.concat_ws(" ", title, word(0))
    made = F.when(F.col("kind") == "address", address).when(F.col("kind") == "name", name).otherwise(swapped)
    return bits, made


def _entities(found: DataFrame, key: str) -> DataFrame:
    """``raw`` and its ``surrogate`` for every distinct way to write an entity.

    Each word of a name has a surrogate of its own, so that parts of a name agree
    with the whole. Its gender is that of the form of address it follows anywhere.
    """
    named = found.select(F.explode("names").alias("name"))
    female = F.arrays_overlap(F.split(F.regexp_replace("name", r"\.", ""), " "), F.array(*map(F.lit, FEMALE)))
    gender = named.select(female.alias("female"), F.explode(_words(F.regexp_replace("name", f"^{_TITLES}", ""))).alias("unit")).groupBy(F.initcap("unit").alias("word")).agg(F.max("female").alias("female"))
    raw = found.select(F.explode("entities").alias("raw")).distinct().withColumn("kind", _kind(F.col("raw")))
    digits = F.regexp_replace("raw", r"\D", "")
    raw = raw.where((F.col("kind") != "number") | F.col("raw").rlike(r"^[+(]") | (F.length(digits) < 13) | F.call_function("luhn_check", digits))
    units = raw.select("raw", "kind", F.posexplode(F.when(F.col("kind") == "name", _words(F.col("raw"))).otherwise(F.array("raw"))).alias("at", "unit"))
    units = units.join(gender, (F.col("kind") == "name") & (F.initcap("unit") == F.col("word")), "left")
    plain = (
        F.when(F.col("kind") == "number", F.regexp_replace("unit", r"\D", "")).when(F.col("kind") == "address", F.col("unit"))
        .when(F.col("kind") == "name", F.concat(F.when(F.col("female"), "Mrs ").otherwise("Mr "), F.initcap("unit"))).otherwise(F.lower("unit"))
    )
    units = settle(units.withColumn("plain", plain).drop("word", "female"))
    real = units.select("kind", "plain").distinct()
    bits, made = _surrogate(key)
    open_, done = real.withColumn("attempt", F.lit(0)), None
    while True:
        tried = settle(open_.withColumn("bits", bits).withColumn("made", made).drop("bits"))
        taken = real.select("kind", F.col("plain").alias("made"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", "made"))
        taken = taken.distinct().withColumn("taken", F.lit(True))
        turn = F.row_number().over(Window.partitionBy("kind", "made").orderBy("plain"))
        tried = settle(tried.withColumn("turn", turn).join(taken, ["kind", "made"], "left"))
        good = F.col("taken").isNull() & (F.col("turn") == 1)
        new = tried.where(good).select("kind", "plain", "made")
        done = new if done is None else done.unionByName(new)
        open_ = tried.where(~good).select("kind", "plain", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            break
    digits = lambda i: F.length(F.regexp_replace(F.substring("unit", F.lit(1), i + 1), r"\D", ""))
    refilled = F.array_join(F.transform(F.split("unit", ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring("made", digits(i), F.lit(1))).otherwise(c)), "")
    rest = F.substr("made", F.length("plain") + 1)
    made = F.when(F.col("kind") == "name", F.regexp_replace("made", r"^\p{L}+ ", "")).otherwise(F.col("made"))
    written = F.when(F.col("kind") == "number", F.concat(refilled, rest)).when(F.col("unit") == F.upper("unit"), F.upper(made)).otherwise(made)
    parts = units.join(done, ["kind", "plain"]).groupBy("raw", "kind").agg(F.array_sort(F.collect_list(F.struct("at", written.alias("part")))).alias("parts"))
    between = F.when(F.col("kind") == "name", F.regexp_extract_all("raw", F.lit("[ -]"), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return parts.select("raw", F.array_join(F.zip_with("parts.part", between, lambda part, gap: F.concat(part, F.coalesce(gap, F.lit("")))), "").alias("surrogate"))


def _private(text: Column) -> Column:
    return F.coalesce(text.rlike(SIGN) & text.rlike(f"{ENTITY}|{_NAME}"), F.lit(False))


def with_surrogates(docs: DataFrame, key: str = "change-me") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_replaced``.

    Replaced are names after a form of address, and the words of such a name wherever
    else the text has them; email and network addresses; phone numbers; card numbers,
    if their check digit is right; and secrets in hexadecimal digits. All columns stay,
    but for one already named ``n_replaced``. ``key`` decides the surrogates and
    must be kept secret. A null or empty text stays as it is. Repeated rows and
    entities get the same surrogates. An empty table gives an empty result.
    """
    columns = [docs[c] for c in docs.columns if c.lower() != "n_replaced"]
    kept = [c for c in docs.columns if c.lower() != "n_replaced"]
    texts = docs.where(_private(docs["text"])).select(F.xxhash64("text").alias("text_key"), "text").withColumn("pattern", _pattern(F.col("text")))
    names = F.regexp_extract_all("text", F.lit(_NAME), F.lit(0))
    found = texts.select("text_key", F.struct("pattern", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("entities"), names.alias("names")).alias("all"))
    found = settle(found.groupBy("text_key").agg(F.max("all").alias("all")).select("text_key", "all.*"))
    table = _entities(found, key)
    each = found.select("text_key", "pattern", F.posexplode("entities").alias("at", "raw")).join(table, "raw", "left")
    new = F.struct("at", F.coalesce("surrogate", "raw").alias("surrogate"))
    lists = each.groupBy("text_key", "pattern").agg(F.array_sort(F.collect_list(new)).alias("_new"), F.count("surrogate").alias("_n")).withColumnsRenamed({"text_key": "_text_key", "pattern": "_pattern"})
    private = docs.where(_private(docs["text"])).select(*columns).join(lists, F.xxhash64("text") == F.col("_text_key"), "left")
    pieces = F.zip_with(F.split("text", F.col("_pattern"), -1), "_new", lambda piece, new: F.concat(piece, F.coalesce(new["surrogate"], F.lit(""))))
    replaced = private.withColumn("_done", F.array_join(pieces, "")).select(*(F.col("_done").alias(c) if c.lower() == "text" else F.col(c) for c in kept), F.col("_n").alias("n_replaced"))
    clean = docs.where(~_private(docs["text"])).select(*columns, F.lit(0).cast("long").alias("n_replaced"))
    return clean.unionByName(replaced)
