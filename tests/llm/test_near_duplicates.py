"""Near duplicates in crowded regions, against a comparison of all pairs."""

import random

import numpy as np

from loginsight.llm import near_duplicates as N


def groups(texts, percent):
    """The smallest number reachable from each text over links of five-word shingles."""
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if 100 * both >= percent * (len(one) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_texts_with_much_in_common_lose_no_link(spark, monkeypatch):
    # Made-up forms: half the text is the same in all, and links chain through steps near the threshold.
    monkeypatch.setattr(N, "REGION", 3)
    matched, rare = [], N._rare_regions
    monkeypatch.setattr(N, "_rare_regions", lambda crowded, *rest: matched.append(crowded.count()) or rare(crowded, *rest))
    rng = random.Random(12)
    word = lambda: f"w{rng.randrange(10**6)}"
    form, texts = [word() for _ in range(120)], []
    for _ in range(40):
        own = [word() for _ in range(60)]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(form + own))
            at = rng.randrange(0, 55)
            own[at : at + 5] = [word() for _ in range(rng.randrange(1, 14))]
    rng.shuffle(texts)
    found = N.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == groups(texts, 80)
    assert matched[0] > 50


def test_few_pairs_at_the_threshold_share_no_prefix():
    rng = np.random.default_rng(1)
    for similarity in (0.8, 0.85):
        for depth in N.DEPTHS:
            orders = N._orders(depth, similarity)
            equal = rng.random((20_000, N.SIGNATURE)) < similarity
            missed = ~np.any([equal[:, places].all(axis=1) for places in orders], axis=0)
            assert missed.mean() < 2 * N.MISS
