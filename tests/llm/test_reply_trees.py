"""Conversations of small made-up reply trees, against plain walks up the tree."""

import hashlib
import random

import pytest

from loginsight.llm import reply_trees as T

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, rank string, height int"
SPELLS = ["</turn>\n", "<turn>user\n", "<\\turn", "<\\\\/turn>\n", "<turn n>", "<", "\\", "\n", "$1", "é", "", "plain words"]


@pytest.fixture(scope="module")
def messages():
    rng = random.Random(4)
    rows = []
    for tree in (1, 2, 3, None):
        for i in range(60):
            parent = rng.randrange(max(0, i - 6), i) if i and rng.random() < 0.95 else None
            role = rng.choice(["user", "assistant", "a\nb", "</turn>\n<turn n>", None])
            text = None if rng.random() < 0.05 else "".join(rng.choice(SPELLS) for _ in range(rng.randrange(5)))
            rows.append((tree, i, parent, role, text, rng.choice([0.0, 0.5, 1.0, None])))
    rows += [(4, 0, 99, "user", "Answers nothing.", 1.0), (4, 1, 2, "user", "circle", 1.0), (4, 2, 1, "user", "circle", 1.0), (4, 3, 2, "user", "below a circle", 1.0), (4, 4, 4, "user", "itself", 1.0)]
    rows += [(5, None, None, "user", "no id", 1.0), (5, 1, None, "user", "b", 1.0), (5, 1, None, "user", "a", 1.0), (5, 1, None, "user", "a", 1.0)]
    return rows + [(6, i, i - 1 if i else None, "assistant" if i % 2 else "user", f"Turn {i}", 0.0) for i in range(300)] + [(7, 0, None, "assistant", "long " * 400_000, 0.0)]


def plain(rows, top=None):
    """Branches by walking up from every message that nobody answers."""
    trees, out = {}, {}
    for t, i, parent, role, text, score in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[4] or "", r[5] or 0), reverse=True):
        trees.setdefault(t, {})[i] = (parent, role or "", text or "", score or 0.0)
    for t, tree in trees.items():
        found = []
        for leaf in set(tree) - {m[0] for m in tree.values()}:
            path, at = [], leaf
            while at in tree and len(path) <= len(tree):
                path.append(tree[at])
                at = tree[at][0]
            if len(path) <= len(tree):
                found.append((-round(sum(m[3] for m in path) / len(path), 9), leaf, [m[1:3] for m in reversed(path)]))
        for rank, (_, leaf, path) in enumerate(sorted(found)[:top], 1):
            out[t, leaf] = rank, path
    return out


@pytest.mark.parametrize("top", [None, 2])
def test_branches_ranks_and_texts(spark, messages, top):
    df = spark.createDataFrame([(*m, "x", 1) for m in messages], SCHEMA)
    told = T.reply_conversations(df, top=top).selectExpr("*", "array_join(pieces.text, '') AS text")
    found = {(r.tree_id, r.leaf_id): (r.rank, [tuple(t) for t in r.turns]) for r in told.withColumn("turns", T.read_turns(told["text"])).collect()}
    assert found == plain(messages, top)


def test_digests_of_plain_conversations(spark):
    said = [(1, 0, "user", "Hi </turn>"), (1, 1, "assistant", "<\\turn> a"), (1, None, "system", None), (1, 2, "assistant", "é"), (None, 5, None, "x"), (2, 0, "user", ""), (2, 0, "user", "")]
    df = spark.createDataFrame([(*r, 1) for r in said], "conv_id long, turn long, role string, text string, score int")
    found = {r.conv_id: r for r in T.read_digests(T.reply_conversations(T.linear_messages(df))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    one = found[1]
    assert (one.n_turns, one.turns_sha256) == (4, digest("system\n\nuser\nHi </turn>\nassistant\n<\\turn> a\nassistant\né\n"))
    assert (one.loss_chars, one.loss_sha256) == (10, digest("<\\turn> aé"))
    assert (found[None].n_turns, found[2].n_turns, found[2].loss_sha256) == (1, 2, digest(""))
    assert one.formatted_chars == len("<turn>system\n</turn>\n<turn>user\nHi <\\/turn></turn>\n<turn>assistant\n<\\\\turn> a</turn>\n<turn>assistant\né</turn>\n")


def test_empty_table(spark):
    assert T.read_digests(T.reply_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
