"""Operating reports: against their reference SQL on whole tables, and small cases made up for the tests."""

import datetime as dt
import glob
import itertools
import json
import os
import random
import string
import threading
from collections import Counter

import duckdb
import pytest
from message_rows import messages_df

from loginsight.config import DEFAULTS
from loginsight.plans.streams import run_stream
from loginsight.sources.topic import stream_topic
from loginsight.streaming.archive import LoginArchive
from loginsight.streaming.sinks import put_once

MEAN = DEFAULTS.with_(model="mean")
MIDNIGHT = dt.datetime(2024, 12, 1)


def login(number, day, **more):
    return json.dumps({"id": number, "Date": f"2024-12-{day:02}T08:00:00Z", "User_Name": "a", **more})


def test_archive_grows_by_new_logins_only(spark, tmp_path):
    topic, checkpoint = str(tmp_path / "topic"), str(tmp_path / "checkpoint")
    archive = LoginArchive(str(tmp_path / "archive"))
    arrivals = [
        [login(1, 1), login(2, 2), login(1, 3), login(None, 1), login(None, 1), "[]"],
        [login(2, 4), login(3, 2, Type="oidc"), '{"id": 4}'],
        [],
    ]
    for values in arrivals:
        if values:
            messages_df(spark, values).coalesce(1).write.mode("append").parquet(topic)
        run_stream(stream_topic(spark, topic), archive, checkpoint)
    rows = archive.logins(spark).collect()
    assert sorted((r.id or 0, r.day.day) for r in rows) == [(0, 1), (0, 1), (1, 1), (2, 2), (3, 2)]
    assert Counter(r.reason for r in archive.unusable(spark).collect()) == {"not_object": 1, "no_tenant": 1}
    before = sorted(glob.glob(f"{archive.path}/**/*.parquet", recursive=True))
    archive(messages_df(spark, [login(9, 9)]), 1)
    assert sorted(glob.glob(f"{archive.path}/**/*.parquet", recursive=True)) == before
    files = archive.logins(spark).where("day = DATE '2024-12-01'")
    assert "PartitionFilters: [isnotnull(day" in files._jdf.queryExecution().toString()


def test_archive_keeps_no_payloads_between_steps(spark, tmp_path, monkeypatch):
    # Random letters, made up for the test, that no compression makes small.
    letters = random.Random(4)
    more = ["".join(letters.choices(string.ascii_letters, k=20_000)) for _ in range(50)]
    kept = []

    def put(df, folder, name, **how):
        put_once(df, folder, name, **how)
        kept.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    monkeypatch.setattr("loginsight.streaming.archive.put_once", put)
    before = sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    archive = LoginArchive(str(tmp_path / "archive"))
    archive(messages_df(spark, [login(k, 1, Response=text) for k, text in enumerate(more)] + ["[1]"]), 0)
    assert 0 < max(kept) - before < 100_000
    assert archive.logins(spark).count() == 50
    assert [bytes(r.value) for r in archive.unusable(spark).collect()] == [b"[1]"]
