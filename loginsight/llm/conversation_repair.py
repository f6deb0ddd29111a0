"""Repair damaged conversations with the cheapest edits that make their turns alternate.

Conversations are dealt to tasks whole and sorted by turn. A task streams
through its rows and carries, from one Arrow batch to the next, the cheapest way
to reach each state of the wanted order of roles: an optional system turn, then
pairs of a user and an assistant turn. Per row it keeps one byte for each state.
When a conversation ends, these bytes are followed back and its rows go out with
their edits. Rows and bytes of a giant conversation wait on the task's disk, as
in a sort that spills, so memory stays bounded.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Waiting rows and bytes of one conversation that stay in memory.
HELD_BYTES = 32 << 20
_OUT_ROWS = 10_000

SCHEMA = "conv_id long, step long, edit string, turn long, role string, text string, fault string, missing_before long, follows boolean"

#: Role initials that may come next in each state, and the state they lead to:
#: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that continues each state.
_WANTED = ("user", "user", "assistant", "user")
_COMPLETE = (0, 3)
_EDITS = ("D", "K", "R", "IK", "IR")
_NAMES = {"D": "delete", "K": "keep", "R": "rerole", "I": "insert"}
_COST = {"D": 3, "K": 0, "R": 2, "I": 2}


@lru_cache
def _moves(initial: str, must_go: bool, truncated: bool) -> tuple[tuple[int, int, int, int], ...]:
    """Ways past one row: state before, number of the edit, cost, state after.

    A turn inserted before a deleted one could as well be inserted after it, so
    that order is left out; so are longer inserts, which only lead back.
    """
    out = []
    for state in range(len(_NEXT)):
        out.append((state, 0, _COST["D"], state))
        for edit in () if must_go else (1, 2, 3, 4):
            at, cost = state, int(truncated) + sum(_COST[e] for e in _EDITS[edit])
            if edit > 2:
                at = _NEXT[at][_WANTED[at][0]]
            to = _NEXT[at].get(initial) if _EDITS[edit][-1] == "K" else _NEXT[at][_WANTED[at][0]]
            if to is not None:
                out.append((state, edit, cost, to))
    return tuple(out)


class _Conversation:
    """One conversation's waiting rows, and the cheapest edits up to its last row."""

    def __init__(self):
        self.batches, self.size, self.file, self.writer = [], 0, None, None
        self.back = tempfile.SpooledTemporaryFile(HELD_BYTES)
        self.rows = 0
        #: Per state that can be reached: cost, and place among the edit strings so far.
        self.best = {0: (0, 0)}

    def add(self, batch: pa.RecordBatch, initials: list[str], faults: list[str | None]) -> None:
        trail = bytearray()
        for initial, fault in zip(initials, faults):
            found: dict[int, tuple[int, int, str, int]] = {}
            for state, edit, cost, to in _moves(initial if initial in ("s", "u", "a") else "", fault in ("blank", "duplicate"), fault == "truncated"):
                if state in self.best:
                    before, place = self.best[state]
                    way = (before + cost, place, _EDITS[edit], state * 8 + edit)
                    if to not in found or way < found[to]:
                        found[to] = way
            order = sorted((way[1:3], to) for to, way in found.items())
            self.best = {to: (found[to][0], k) for k, (_, to) in enumerate(order)}
            trail += bytes(found[to][3] if to in found else 0 for to in range(4))
        self.back.write(trail)
        self.rows += batch.num_rows
        self.size += batch.nbytes
        self.batches.append(batch)
        if self.size > HELD_BYTES:
            if self.writer is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, batch.schema)
            for held in self.batches:
                self.writer.write_batch(held)
            self.batches, self.size = [], 0

    def _held(self) -> Iterator[pa.RecordBatch]:
        if self.writer is not None:
            self.writer.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
            self.file.close()
        yield from self.batches

    def repaired(self) -> Iterator[tuple]:
        """The rows with their edits, and inserted rows, in order."""
        ends = []
        for state, (cost, place) in self.best.items():
            added = ""
            at = state
            while at not in _COMPLETE:
                at, added = _NEXT[at][_WANTED[at][0]], added + "I"
            ends.append((cost + len(added) * _COST["I"], place, added, state))
        state = min(ends)[3]
        last = min(ends)[2]
        for end in range(self.rows, 0, -(1 << 16)):
            start = max(0, end - (1 << 16))
            self.back.seek(4 * start)
            part = bytearray(self.back.read(4 * (end - start)))
            for k in range(len(part) - 4, -1, -4):
                way = part[k + state]
                part[k] = way % 8
                state = way // 8
            self.back.seek(4 * start)
            self.back.write(part)
        self.back.seek(0)
        state = step = 0
        for batch in self._held():
            chosen = self.back.read(4 * batch.num_rows)[::4]
            columns = [batch[c].to_pylist() for c in ("turn", "role", "text", "fault", "missing_before", "follows")]
            for edit, turn, role, text, *notes in zip(chosen, *columns):
                for letter in _EDITS[edit]:
                    step += 1
                    if letter == "I":
                        yield step, "insert", None, _WANTED[state], "", None, 0, True
                    else:
                        role = _WANTED[state] if letter == "R" else role
                        yield step, _NAMES[letter], turn, role, text, *notes
                    if letter != "D":
                        state = _NEXT[state][role[0] if letter == "K" else _WANTED[state][0]]
        for _ in last:
            step += 1
            yield step, "insert", None, _WANTED[state], "", None, 0, True
            state = _NEXT[state][_WANTED[state][0]]
        self.back.close()


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversation after conversation; each one's rows lie together, by turn."""
    fields = [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("missing_before", pa.int64()), ("follows", pa.bool_())]
    rows: list[tuple] = []

    def full() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [name for name, _ in fields])
        rows.clear()
        return out

    def finished() -> Iterator[pa.RecordBatch]:
        for row in open_one.repaired():
            rows.append((open_id, *row))
            if len(rows) >= _OUT_ROWS:
                yield full()

    open_id, open_one = None, None
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        initials, faults = batch["initial"].to_pylist(), batch["fault"].to_pylist()
        start = 0
        while start < len(ids):
            end = start + 1
            while end < len(ids) and ids[end] == ids[start]:
                end += 1
            if open_one is None or ids[start] != open_id:
                if open_one is not None:
                    yield from finished()
                open_id, open_one = ids[start], _Conversation()
            open_one.add(batch.slice(start, end - start), initials[start:end], faults[start:end])
            start = end
    if open_one is not None:
        yield from finished()
    if rows:
        yield full()


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn with the edit that repairs its conversation, and the turns inserted.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Rows count by turn, nulls first, equal turns by role and text; a
    null role or text is empty, and rows with a null ``conv_id`` are one conversation.
    Each row's ``fault`` is the first that applies: ``blank`` (nothing but white
    space), ``duplicate`` (role and text of an earlier row) or ``truncated`` (the last
    character that is no white space is none of ``.!?``).

    The edits with the least cost make the first letters of the roles read
    ``(s?(ua)+)?``: ``keep`` costs 0, ``rerole`` (to user or assistant) 2, ``delete`` 3
    and ``insert`` (an empty user or assistant turn) 2. Blank and duplicate rows must
    go; a truncated one that stays costs 1 more. Among equally cheap ways the one
    wins whose edits, as letters D, I, K and R, sort first.

    Returns ``conv_id``, ``step`` (from 1), ``edit``, ``turn``, ``role`` (after the edit),
    ``text``, ``fault``, ``missing_before`` (turn numbers that are missing before this
    row) and ``follows`` (false if the role's first letter may not follow that of the row
    before). Deleted rows are in it; leave them out to get the repaired text. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text")
    ).withColumn("text_key", F.sha2("text", 256))
    dealt = rows.repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_key")
    body = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(body == "", "blank").when(F.col("seen") > 1, "duplicate").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(in_order), initial)
    gap = F.greatest(F.col("turn") - F.lag("turn").over(in_order) - 1, F.lit(0))
    judged = dealt.withColumn("seen", seen).select(
        "conv_id", "turn", "role", "text", "text_key", initial.alias("initial"), fault.alias("fault"),
        F.coalesce(gap, F.lit(0)).cast("long").alias("missing_before"), F.coalesce(pair.isin("su", "ua", "au") | F.lag("role").over(in_order).isNull(), F.lit(False)).alias("follows"),
    )
    return judged.sortWithinPartitions("conv_id", "turn", "role", "text_key").drop("text_key").mapInArrow(_stream, SCHEMA)


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_conversations``.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` rows,
    ``illegal`` (rows whose role may not follow), ``cost``, ``audit`` (the edits' first
    letters in order) and ``repaired_sha256`` of the repaired turns, each as
    ``role:text``, joined by newlines.
    """
    count = lambda condition: F.count(F.when(condition, 1))
    edit, stays = F.col("edit"), F.col("edit") != "delete"
    price = F.when(edit == "delete", 3).when(edit == "keep", 0).otherwise(2) + F.when(stays & (F.col("fault") == "truncated"), 1).otherwise(0)
    line = F.when(stays, F.concat("role", F.lit(":"), "text"))
    steps = F.array_sort(F.collect_list(F.struct("step", F.upper(F.substring("edit", 1, 1)).alias("letter"), line.alias("line"))))
    told = repaired.groupBy("conv_id").agg(
        F.sum("missing_before").alias("gaps"), *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(~F.col("follows")).alias("illegal"), F.sum(price).cast("long").alias("cost"), steps.alias("steps"),
    )
    return told.withColumns({
        "audit": F.array_join("steps.letter", ""),
        "repaired_sha256": F.sha2(F.array_join("steps.line", "\n"), 256),
    }).drop("steps")
