"""Turn trees of replies into conversations, one for each branch from the first message to a last reply.

Branches are found by iterative self-joins that double their reach: each round
joins the table of ancestors with itself, so a branch of a thousand replies takes
ten rounds. Only ids pass through these joins; texts are joined once, to the
branches that were chosen.

A conversation is a list of pieces, some of them to be learnt. Joined, they read

    <turn>role
    text</turn>

for each message. A ``<turn`` or ``</turn`` inside a role or text gets a backslash
after its ``<`` (one more if it has some already), and a newline inside a role
becomes ``<turn n>``; reading undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginsight.llm.storage import settle

_BEGIN, _END, _NEWLINE = "<turn>", "</turn>\n", "<turn n>"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations: each answers the one before it.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Rows count by
    turn, nulls first, equal turns by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("message_id", place)
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.select(F.col("conv_id").cast("long").alias("tree_id"), "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def branches(links: DataFrame) -> DataFrame:
    """Every message of every branch: ``tree``, ``leaf_id``, ``message_id`` and ``height`` above the leaf.

    ``links`` holds ``tree``, ``message_id`` and ``parent_id``, a row for each message.
    Branches that lead into a circle of replies have no first message and are left out.
    """
    keys = ["tree", "message_id"]
    above = links.select("tree", F.col("message_id").alias("parent_id"))
    reach = [settle(links.join(above, ["tree", "parent_id"], "left_semi").select(*keys, F.col("parent_id").alias("up")))]
    messages = links.count()
    while True:
        further = reach[-1].select("tree", F.col("message_id").alias("up"), F.col("up").alias("top"))
        longer = settle(reach[-1].join(further, ["tree", "up"]).select(*keys, F.col("top").alias("up")))
        if longer.isEmpty() or 2 ** len(reach) >= messages:
            break
        reach.append(longer)
    answered = reach[0].select("tree", F.col("up").alias("message_id"))
    leaves = links.select(keys).join(answered, keys, "left_anti").join(longer, keys, "left_anti")
    rows = leaves.select("tree", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    for k, ups in reversed(list(enumerate(reach))):
        here = F.struct("message_id", "height")
        there = F.struct(F.col("up").alias("message_id"), (F.col("height") + 2**k).alias("height"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        rows = rows.join(ups, keys, "left").select("tree", "leaf_id", F.inline(both))
    return rows


def reply_conversations(messages: DataFrame, learn: tuple[str, ...] = ("assistant",), top: int | None = None) -> DataFrame:
    """One conversation for each branch of every tree of replies.

    ``messages`` holds ``tree_id``, ``message_id``, ``parent_id`` (the message it answers),
    ``role``, ``text`` and ``score``; other columns are ignored. A tree's branches are
    ranked by the mean score of their messages, among equals by the id of the last one;
    with ``top``, only that many branches of each tree come back.

    Returns ``tree_id``, ``leaf_id`` (the branch's last message), ``rank`` (from 1), ``score``
    and ``pieces``: texts with ``learn``, true for the texts of the roles to be learnt.

    A null role or text is empty, a null score 0, and messages with a null ``tree_id`` are
    one tree. A message that answers none that exists begins a conversation. Messages
    without an id, and those that lead into a circle of replies, are left out. Of
    messages with the same id in a tree the first by parent, role, text and score
    counts. An empty table gives an empty result.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    order = Window.partitionBy("tree", "message_id").orderBy("parent_id", "role", "text", "score")
    rows = messages.where("message_id IS NOT NULL").select(
        filled("tree_id").alias("tree"), F.col("message_id").cast("long").alias("message_id"), F.col("parent_id").cast("long").alias("parent_id"),
        filled("role").alias("role"), filled("text").alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    ).withColumn("repeat", F.row_number().over(order)).where("repeat = 1")
    rows = settle(rows)
    found = settle(branches(rows.select("tree", "message_id", "parent_id")))
    scored = found.join(rows.select("tree", "message_id", "score"), ["tree", "message_id"]).groupBy("tree", "leaf_id").agg(F.round(F.avg("score"), 9).alias("score"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf_id")))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    piece = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("learn"))
    no = F.lit(False)
    turn = F.array(
        piece(F.concat(F.lit(_BEGIN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(_NEWLINE)), F.lit("\n")), no),
        piece(escaped(F.col("text")), F.col("role").isin(*learn)), piece(F.lit(_END), no),
    )
    said = found.join(rows.select("tree", "message_id", turn.alias("turn")), ["tree", "message_id"]).join(ranked, ["tree", "leaf_id"])
    turns = F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("place"), "turn")))
    joined = said.groupBy("tree", "leaf_id", "rank", "score").agg(turns.alias("turns"))
    tree_id = F.when(F.col("tree") != "", F.col("tree")).cast("long")
    return joined.select(tree_id.alias("tree_id"), "leaf_id", "rank", "score", F.flatten("turns.turn").alias("pieces"))


def read_turns(text: Column) -> Column:
    """Role and text of every message of a formatted conversation."""
    parts = F.split(text, _END)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substr(part, F.length(role) + 2)
        role = F.replace(F.substr(role, F.lit(len(_BEGIN) + 1)), F.lit(_NEWLINE), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(said).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as sizes and hashes.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each role and text, a newline
    after either), ``loss_chars`` and ``loss_sha256`` (of all text to be learnt) and
    ``formatted_chars``.
    """
    learnt = F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: unescaped(p["text"]))
    read = conversations.select(F.col("tree_id").alias("conv_id"), F.array_join("pieces.text", "").alias("formatted"), F.array_join(learnt, "").alias("learnt"))
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
