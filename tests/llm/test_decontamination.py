"""Benchmark items with replaced and repeated words, against a comparison at every shift."""

import random
import time

from loginsight.llm import decontamination as D

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def overlaps(text, item, min_words=12):
    """Equal words of the best alignment that counts, by trying every shift; 0 if none does."""
    best = 0
    for shift in range(-len(item) + 1, len(text)):
        same = [text[k + shift] == word for k, word in enumerate(item) if 0 <= k + shift < len(text)]
        total = equal = stretch = 0
        for one in same:
            total, equal = (total + 1, equal + 1) if one else (total - 2, equal)
            total, equal = (0, 0) if total <= 0 else (total, equal)
            stretch = max(stretch, equal)
        whole = sum(same)
        best = max(best, whole if whole >= len(item) - len(item) // 8 else stretch if stretch >= min_words else 0)
    return best


def test_every_copy_with_an_eighth_replaced_is_found(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(3000)}"
    items = {n: [word() for _ in range(n)] for n in range(5, 45)}
    docs, planted = [], {}
    for n, item in items.items():
        for copy in range(12):
            text = list(item)
            for k in rng.sample(range(n), min(n // 8, 2) if copy else 0):
                text[k] = "other"
            key = len(docs)
            planted[key] = n
            docs.append((key, " ".join([*(word() for _ in range(30)), *text, *(word() for _ in range(20))])))
    found = D.benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(n, " ".join(i)) for n, i in items.items()], ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(planted.items())
    texts = dict(docs)
    for r in found:
        assert r.n_equal == overlaps(texts[r.doc_id].split(), items[r.item_id])


def test_repeated_words_do_not_stall(spark):
    items = [(1, "zero " * 400), (2, "one two " * 200), (3, "a b c d e f g h i j k l m " * 20), (4, "zero " * 30 + "end")]
    docs = [(1, "zero " * 100_000), (2, "two one " * 50_000), (3, "a b c d e f g h i j k l m " * 8000), (4, "Nothing of this."), (5, "start " + "zero " * 50 + "end")]
    began = time.time()
    found = {(r.doc_id, r.item_id): r.n_equal for r in D.benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()}
    assert time.time() - began < 20
    assert found == {(1, 1): 400, (1, 4): 30, (2, 2): 400, (3, 3): 260, (5, 1): 50, (5, 4): 31}
