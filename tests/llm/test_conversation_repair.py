"""Repair of made-up damaged conversations, against a search of all edit scripts."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from loginsight.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, step string, edit int"
BLANK = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        body = text.rstrip(BLANK)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and repaired lines of the best of all scripts with up to two inserts in a row."""
    best = None

    def grow(k, cost, edits, roles, lines):
        nonlocal best
        if best and cost > best[0]:
            return
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits, lines), (cost, edits, lines))
        if len(edits) < 2 or edits[-2:] != "II":
            for role in ("user", "assistant"):
                grow(k, cost + 2, edits + "I", roles + role[0], [*lines, f"{role}:"])
        if k < len(rows):
            _, role, text = rows[k]
            grow(k + 1, cost + 3, edits + "D", roles, lines)
            if marks[k] not in ("blank", "duplicate"):
                more = int(marks[k] == "truncated")
                grow(k + 1, cost + more, edits + "K", roles + (role[:1] or "?"), [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    grow(k + 1, cost + more + 2, edits + "R", roles + new[0], [*lines, f"{new}:{text}"])

    marks = faults(rows)
    grow(0, 0, "", "", [])
    return best


def summaries(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return {r.conv_id: r for r in R.repair_summary(R.repaired_conversations(df)).collect()}


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    marks, turns = faults(rows), [t for t, _, _ in rows if t is not None]
    cost, edits, lines = cheapest(rows)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return gaps, marks.count("blank"), marks.count("duplicate"), marks.count("truncated"), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", "Ok. \t", None, "é. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    out = []
    for conv in range(150):
        for k in range(rng.randrange(1, 6)):
            out.append((conv if conv else None, rng.choice([k, k, k, 2 * k, None]), rng.choice(roles), rng.choice(texts)))
    return out


def test_repairs_are_the_cheapest(spark, rows):
    found = summaries(spark, rows)
    assert len(found) == 150
    for conv, row in found.items():
        assert tuple(row)[1:] == expected([r[1:] for r in rows if r[0] == conv]), conv


def test_a_long_conversation_that_waits_on_disk(spark, monkeypatch):
    monkeypatch.setattr(R, "HELD_BYTES", 20_000)
    rows = [(7, k, "user" if k % 2 == 0 or k == 50_001 else "assistant", f"Turn {k}.") for k in range(90_000)]
    rows += [(8, 0, "user", "Hello."), (8, 1, "assistant", "x" * 3_000_000 + ".")]
    found = R.repaired_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).where("edit <> 'keep'").collect()
    assert [(r.conv_id, r.turn, r.edit, r.role) for r in found] == [(7, 50_001, "rerole", "assistant")]


def test_empty_table(spark):
    assert summaries(spark, []) == {}
