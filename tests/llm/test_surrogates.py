"""Surrogates of made-up personal data."""

import re

from loginsight.llm import surrogates


def replaced(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.text, r.n_replaced) for r in surrogates.with_surrogates(df, "key").orderBy("doc_id").collect()]


def test_names_agree_throughout_a_text(spark):
    out = replaced(spark, [
        "Mrs Anna Smith called. Anna Smith and Smith agreed; Mrs Smith left. Smithson stayed.", "Mr JOHN SMITH and Dr. Paul Miller, then Miller.",
        "Herr Müller-Lüdenscheidt, Lüdenscheidt.", "Smith without an address.", "Госпожа Анна Иванова, Иванова.",
    ])
    full = re.fullmatch(r"Mrs (\w+) (\w+) called\. \1 \2 and \2 agreed; Mrs \2 left\. Smithson stayed\.", out[0][0])
    assert full and not {"Anna", "Smith"} & set(full.groups())
    two = re.fullmatch(r"Mr ([A-Z]+) ([A-Z]+) and Dr\. (\w+) (\w+), then \4\.", out[1][0])
    assert two and two[2] == full[2].upper() and "Miller" not in out[1][0]
    assert re.fullmatch(r"Herr (\w+)-(\w+), \2\.", out[2][0]) and "denscheidt" not in out[2][0]
    assert out[3] == ("Smith without an address.", 0)
    assert re.fullmatch(r"Госпожа ([а-яА-Я]+на) ([а-яА-Я]+на), \2\.", out[4][0])
    assert [n for _, n in out] == [4, 3, 2, 0, 2]


def test_numbers_that_tell_nobody_stay(spark):
    texts = ["Years 2019 2020 2021 2022 and 4845168114407328.", "Call 017-555-7713 or 123-45-6789.", "Card 4845 1681 1440 7329."]
    out = replaced(spark, texts)
    assert out[0] == (texts[0], 0)
    assert re.fullmatch(r"Call 0\d\d-\d{3}-\d{4} or 1\d\d-\d\d-\d{4}\.", out[1][0]) and "7713" not in out[1][0] and "6789" not in out[1][0]
    assert re.fullmatch(r"Card 4\d{3} \d{4} \d{4} \d{4}\.", out[2][0]) and out[2][0] != texts[2]


def test_short_addresses_never_run_out(spark):
    texts = [f"{chr(97 + i % 26)}@{chr(97 + i // 26)}.de" for i in range(400)]
    out = [text for text, _ in replaced(spark, texts)]
    assert len(set(out)) == 400 and not set(out) & set(texts)
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.de", text) for text in out)


def test_long_text(spark):
    text = "word " * 500_000 + "Mr Miller wrote to a.b@example.org. " + "Miller " * 20_000
    (out, n), = replaced(spark, [text])
    assert "Miller" not in out and "a.b@" not in out and out.startswith("word " * 500_000) and n > 2
