"""Jobs over whole tables, against the same rules in plain Python."""

import datetime as dt
import json
import os

import pytest
from loginsight.plans import batch
from loginsight.sources.topic import scan_from_offsets


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reading_starts_at_the_offset_of_each_partition(spark):
    msgs = spark.createDataFrame([(p, o) for p in range(3) for o in range(5, 10)], "partition int, offset bigint")
    got = {tuple(r) for r in scan_from_offsets(msgs, {0: 7, 1: 20}).collect()}
    assert got == {(0, 7), (0, 8), (0, 9), *((2, o) for o in range(5, 10))}
    assert scan_from_offsets(msgs, {}).count() == 15


def test_issuers_and_prefixes_are_listed_once(spark, small):
    want = set()
    for row in spark.read.parquet(f"{small}/login_messages.parquet").select("value").collect():
        try:
            message = json.loads(bytes(row.value))
        except ValueError:
            continue
        if isinstance(message, dict) and message.get("Response_Issuer") is not None and message.get("uniqueIdpIdentity") is not None:
            want.add((message["Response_Issuer"], message["uniqueIdpIdentity"][:4]))
    want = {w for w in want if w[1] not in ("UII_", "TENV")}
    got = [tuple(r) for r in batch.distinct_idps_job(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == want
