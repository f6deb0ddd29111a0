"""Corpus operators on small made-up rows, against plain versions of the same rules."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loginsight.llm import decontamination, language_id, mixing, near_duplicates, quality_classifier, quality_rules, repeated_lines, shards, surrogates, token_totals

SCHEMA = "doc_id long, text string, lang string, source string, size string, Target int"
SPACES = " \t\n\x0b\x0c\r"


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}x" for _ in range(n))


def corpus(spark):
    """Copies, near copies, shared lines, odd white space, nulls, an id that repeats, and a long text."""
    rng = random.Random(3)
    shared = "This line is found in many documents of the set, long enough."
    rows = []
    for i in range(60):
        text = sentence(rng, 80)
        if i % 4 == 0:
            text = shared.upper() + " \n" + text + "\n  " + shared
        rows.append((i, text, ["en", "de", None][i % 3], ["a", "b", None][i % 3]))
    rows += [(100 + k, rows[5][1], "en", "a") for k in range(6)]
    rows += [(110 + k, rows[7][1] + f" tail{k}", "en", "a") for k in range(6)]
    rows += [(200, None, "en", "a"), (201, "", "en", "b"), (202, " \t\n", None, None), (203, "Élan\x0bvital", "fr", "b"), (None, rows[5][1], "en", "a"), (3, rows[3][1], "en", "a")]
    rows.append((300, sentence(rng, 30_000, 10**9), "en", "b"))
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_near_duplicates_equal_exact_components(docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]

    def shingles(text):
        w = words(lower(text or ""))
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = Counter((rows[k][0], len(sets[k]), smallest[group[k]], rows[k][0] == smallest[group[k]]) for k in range(len(rows)))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs, 3, 85).collect())) == expected
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_crowded_regions_keep_their_groups(spark, monkeypatch):
    """Many more alike texts than a region holds still fall into their own groups."""
    monkeypatch.setattr(near_duplicates, "REGION", 16)
    rng = random.Random(5)
    base = sentence(rng, 300).split()
    rows = []
    for group in range(30):
        own = base[:]
        own[group * 10] = f"g{group}"
        rows += [(30 * k + group, " ".join([*own, f"end{k}"])) for k in range(6)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 99).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i % 30) for i, _ in rows}


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 5 in ids and not ids & set(range(100, 106)) and 200 in ids


def test_repeated_and_missing_ids_lose_no_text_and_keep_no_copy(spark):
    rng = random.Random(8)
    a, b, c, d = (sentence(rng, 100) for _ in range(4))
    rows = [(1, a), (2, a + " tail"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, d + " tail"), (None, a), (4, ""), (4, "")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = Counter((r.doc_id, r.text.removesuffix(" tail")) for r in kept.collect())
    assert found == Counter([(1, a), (2, b), (3, c), (None, d), (4, ""), (4, "")])


def test_repeated_lines_equal_a_plain_version(docs, empty):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            if i is not None and len(key := lower(line.strip(SPACES))) >= 40:
                holders[key].add(i)
    expected = Counter()
    for i, text in rows:
        lines = text.split("\n")
        stay = [x for x in lines if i is None or len(h := holders[lower(x.strip(SPACES))]) < 5 or max(h) == i]
        expected[i, "\n".join(stay), len(lines), len(lines) - len(stay)] += 1
    found = Counter(map(tuple, repeated_lines.without_repeated_lines(docs).collect()))
    assert found == expected and any(k[3] for k in expected)
    assert repeated_lines.without_repeated_lines(empty).count() == 0


def test_quality_counts_equal_a_plain_version(docs, empty):
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    found = Counter(r[:6] for r in quality_rules.quality_rules(docs).collect())
    expected = Counter()
    for (i, text), n in texts.items():
        w = words(text)
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        seen, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            covered |= {k, k + 1, k + 2} if seen[window] > 1 else set()
        lines = [x for x in text.split("\n") if words(x)]
        expected[i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)] += n
    assert found == expected
    assert quality_rules.quality_rules(empty).count() == 0
    assert quality_rules.passing(docs).columns == docs.columns


def test_symbols_and_capitals_are_far_from_their_language(spark):
    rng = random.Random(1)
    common = "the of and to in is that for it with".split()
    text = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=6)) for _ in range(120)) + "."
    rows = [(i, text(), "en") for i in range(50)] + [(90, "!!! ".join(text().upper().split()), "en"), (91, "%%% ".join(text().split()), "en")]
    kept = {r.doc_id for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(50))


def test_texts_without_common_words_are_rejected(spark):
    rng = random.Random(2)
    common = "the of and to in is that for it with".split()
    text = lambda share: " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices("abcdefgh", k=6)) for _ in range(200)) + "."
    rows = [(i, text(0.25), "en") for i in range(50)] + [(90, text(0), "en"), (91, text(0), "en")]
    kept = {r.doc_id for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(50))


def test_common_words_of_any_language_come_from_the_corpus(spark):
    # A made-up language, and a few texts of one that is too rare to judge.
    rng = random.Random(4)
    common = "ve na ko mi ra tu sel dom pri".split()
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    text = lambda share: " ".join(rng.choice(common) if rng.random() < share else word() for _ in range(200)) + "."
    rows = [(i, text(0.3), "xx") for i in range(60)] + [(90, text(0), "xx")] + [(100 + i, text(0), "yy") for i in range(3)] + [(200, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang: set(r._common) for r in quality_rules.common_words(frame).collect()} == {"xx": set(common)}
    assert {r.doc_id for r in quality_rules.quality_rules(frame).where("NOT kept").collect()} == {90, 200}


def test_rare_words_are_not_counted_one_by_one(spark, monkeypatch):
    # Made-up texts: "xx" has 20 common words, in "yy" all words are equally frequent, and some texts have no language.
    rng = random.Random(6)
    common = [f"c{k}" for k in range(25)]
    text = lambda: " ".join([w for w in common if rng.random() < 0.9] + [f"r{rng.randrange(5000)}" for _ in range(60)])
    rows = [(text(), lang) for lang in ("xx", None) for _ in range(200)] + [(" ".join(f"f{k}" for k in range(100)), "yy")] * 200 + [(None, "zz")]
    expected = {}
    for lang in ("xx", "yy", None):
        counts = Counter(w for t, other in rows if other == lang for w in set(t.split()))
        expected[lang] = sorted((w for w in counts if counts[w] >= 10), key=lambda w: (-counts[w], w))[:20]
    counted, most_common = [], quality_rules._most_common

    def observed(found):
        counted.append({(r.lang, r.word) for r in found.select("lang", "word").distinct().collect()})
        return most_common(found)

    monkeypatch.setattr(quality_rules, "_most_common", observed)
    frame = spark.createDataFrame(rows, "text string, lang string")
    assert {r.lang: r._common for r in quality_rules.common_words(frame).collect()} == expected
    largest, flat = counted
    assert len([w for lang, w in largest if lang == "xx"]) < 500
    assert {lang for lang, _ in flat} == {"yy"}


def test_parts_of_common_words_are_not_counted_as_common(spark):
    # Made-up texts: "th" and "he" are parts of "the", and one language has no common word.
    text = " ".join(["the"] * 30 + ["th", "he", "e", "of"] * 10)
    rows = [(i, text, "en") for i in range(12)] + [(20, "the " * 60, "yy"), (21, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    share = {r.doc_id: [r[f"_w{k}"] for k in range(5)] for r in quality_rules.measured(frame).collect()}
    assert share[0] == [10 / 70, 10 / 70, 10 / 70, 10 / 70, 30 / 70]
    assert share[20] == [0] * 5 and share[21] == [None] * 5
    plan = quality_rules.measured(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(_common_text" in plan


def test_replaced_words_do_not_hide_a_benchmark_item(spark, docs, empty):
    rng = random.Random(9)
    item = sentence(rng, 40).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "only six words in this item"), (9, None), (10, "the of")], "item_id long, text string")
    more = spark.createDataFrame(
        [(900, f"start {' '.join(changed)} end"), (901, sentence(rng, 200)), (902, "Here: only six words, in this ITEM."), (903, None), (904, "the of the of")], "doc_id long, text string"
    )
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(more, benchmark).collect()}
    assert set(found) == {(900, 7), (902, 8)}
    assert found[900, 7].n_equal == sum(a == b for a, b in zip(item, changed))
    assert {r.doc_id for r in decontamination.without_benchmark(more, benchmark).collect()} == {901, 903, 904}
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_mix_meets_capped_targets(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 3}" if i % 50 else None) for i in range(3000)]
    mixed = mixing.mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5, 2, 1))
    by = {r["source"]: r for r in mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = sum(r["size"] for r in by.values())
    assert sum(r["target"] for r in by.values()) == pytest.approx(total)
    assert by[None]["target"] == 3 * by[None]["size"]
    free = total - by[None]["target"]
    assert [by[f"s{k}"]["target"] for k in range(3)] == pytest.approx([free * w / 8 for w in (5, 2, 1)])
    assert all(abs(r["taken"] - r["target"]) <= 7 for r in by.values())
    assert mixed.where("taken > 3 * size").count() == 0
    assert mixing.mixed_sizes(empty).count() == 0
    assert mixing.mix(docs).columns == docs.columns


def test_shards_are_balanced_and_places_have_no_gaps(docs, empty):
    placed = shards.shard_positions(docs, shards=4).toPandas()
    assert len(placed) == docs.count()
    for _, part in placed.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert shards.shard_positions(empty).count() == 0
    assert shards.with_shard(docs, 4).where("shard IS NULL").count() == 0


def test_growing_moves_few_slots():
    rng = random.Random(2)
    weights = [rng.randrange(50, 150) for _ in range(shards.SLOTS)]
    old = shards.balanced_map(weights, 40)
    new = shards.rebalanced_map(old, weights, 41)
    assert sum(a != b for a, b in zip(old, new)) < shards.SLOTS / 25
    load = np.bincount(new, weights, 41)
    assert load.max() < 1.05 * load.mean() and load.min() > 0.9 * load.mean()


def test_a_stored_map_is_edited_for_more_documents_and_shards(spark, tmp_path):
    folder = str(tmp_path / "map")
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit(9).alias("Shard"))
    first = shards.with_shard(rows, 4, folder)
    grown = rows.unionByName(rows.withColumn("doc_id", F.col("doc_id") + 20_000))
    assert shards.rebalance(grown, folder, 5) == 2 == shards.latest_version(spark, folder)
    second = shards.by_map(grown, folder, 2)
    sizes = {r["shard"]: r["count"] for r in second.groupBy("shard").count().collect()}
    assert set(sizes) == set(range(5)) and max(sizes.values()) < 1.05 * min(sizes.values())
    moved = first.select("doc_id", F.col("shard").alias("old")).join(second, "doc_id").where("shard <> old")
    assert moved.where("shard <> 4").count() < 400 and moved.count() < 20_000 / 4
    assert first.columns == ["doc_id", "text", "shard", "virtual_slot"]
    assert shards.load_map(spark, folder, 1) != shards.load_map(spark, folder, 2)


def test_surrogates_keep_identity_and_format(spark, empty):
    # Made-up personal data.
    rows = [(1, "Mrs. Anna Smith, a.smith@mail.example.com, +1 (017) 555-7713"), (2, "To Mrs Anna Smith: 10.20.30.40 or 4845168114407329."), (3, None), (4, "Nothing here in 2024.")]
    out = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    first = re.fullmatch(r"Mrs\. (\w+a \w+a), (\w\.\w{5}@\w{4}\.\w{7}\.com), \+1 \(\d{3}\) \d{3}-\d{4}", out[1].text)
    assert first and "Smith" not in out[1].text and out[2].text.startswith(f"To Mrs {first[1]}: ")
    assert re.search(r": \d+(\.\d+){3} or 4\d{15}\.$", out[2].text) and "10.20.30.40" not in out[2].text
    assert out[3].text is None and out[4].text == rows[3][1]
    assert [out[k].n_replaced for k in (1, 2, 3, 4)] == [3, 3, 0, 0]
    assert surrogates.with_surrogates(empty).count() == 0


def test_colliding_surrogates_are_made_anew(spark):
    rows = [(i, f"Herr {'ABCDEFGHIJ'[i % 10]}{'abcdefghijklmnopqrst'[i // 10]}x") for i in range(200)]
    out = surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key")
    assert out.select("text").distinct().count() == 200


def test_token_totals_count_a_batch_once(spark, tmp_path):
    keys = "source string, language string, tokenizer_version string, tokens long, previous_tokens long"
    frame = lambda *rows: spark.createDataFrame(rows, keys)
    token_totals.commit_changes(frame(("a", "en", "v", 10, None), ("a", "en", "v", 5, None), (None, "en", "v", 3, None)), str(tmp_path), 1)
    change = frame(("a", "en", "v", None, 5), ("a", "en", "v", 12, 10), (None, "en", "v", None, 3), ("a", "en", "v", None, None))
    for _ in range(2):
        token_totals.commit_changes(change, str(tmp_path), 2)
    assert [tuple(r) for r in token_totals.token_totals(spark, str(tmp_path)).collect()] == [("a", "en", "v", 1, 12)]


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    parts = {"x": ["the", "ing", "wor"], "y": ["sch", "ung", "ein"], "z": ["que", "aux", "oir"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))
    rows = [(i, text("xyz"[i % 3]), "xyz"[i % 3]) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(frame.where("doc_id < 200"))
    test = frame.where("doc_id >= 200").unionByName(spark.createDataFrame([(900, None, None), (901, "12 !?", None), (902, "", None)], frame.schema))
    out = {r.doc_id: r for r in language_id.identify_languages(test, model).collect()}
    assert all(out[i].lang_pred == lang and 0 <= out[i].score <= 1 for i, _, lang in rows[200:])
    assert {out[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert language_id.fit_language_model(empty) is None
    assert language_id.identify_languages(frame, None).where("lang_pred = 'und'").count() == 300


def test_examples_of_a_language_stay_near_their_share(spark):
    texts = spark.range(200_000).select(F.concat(F.lit("text "), "id").alias("text"), F.lit("x").alias("lang"))
    copies = spark.range(50_000).select(F.lit("a copy").alias("text"), F.lit("y").alias("lang"))
    both = texts.unionByName(copies)
    assert 120 < language_id._chosen(both, {"x": 1e-3, "y": 1.0}, 5).count() < 290
    assert language_id._chosen(both, {"x": 1e-12, "y": 1e-12}, 5).count() == 0


def test_grades_rise_with_the_ratings(spark, empty):
    rng = random.Random(5)
    marks = {0: "awful poor", 1: "plain", 2: "fine"}
    rows = [(i, sentence(rng, 30) + " " + marks[i % 3], i % 3) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_classifier.fit_grade_model(frame, frame.where("doc_id < 600").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) >= 0).all()
    out = quality_classifier.graded(frame.where("doc_id >= 600"), model).toPandas()
    means = out.groupby(out.doc_id % 3).expected_grade.mean()
    assert means[0] < means[1] < means[2]
    assert (out.kept == (out.doc_id % 3 == 2)).mean() > 0.95
    blank = quality_classifier.graded(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert [(r.expected_grade, r.kept) for r in blank] == [(None, False)] * 2
    assert quality_classifier.fit_grade_model(empty, frame.select("doc_id", "grade").limit(0)) is None


def test_grades_see_what_words_begin_with():
    """Words that never come twice still tell the grade by their common beginning."""
    rng = random.Random(6)
    ending = lambda: "".join(rng.choices("abcdefgh", k=8))
    texts = [" ".join([sentence(rng, 30), *(("grimm" if i % 2 else "".join(rng.choices("imgr", k=5))) + ending() for _ in range(3))]) for i in range(800)]
    rows = quality_classifier.text_features(pa.array(texts))
    grade = np.arange(800) % 2
    end = rows.begin[600]
    model = quality_classifier.fit_rows(quality_classifier.Rows(rows.begin[:601], rows.index[:end], rows.value[:end]), grade[:600], 2)
    owner, index, value = rows.take(np.arange(600, 800))
    found = np.bincount(owner, model.weights[index] * value, 200) > model.thresholds[0]
    assert (found == grade[600:]).mean() > 0.95
