"""Whole-table checks on the odd tables against plain-Python recomputation."""

import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from loginsight.plans import batch as B

DATE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$")


def py_decode(value):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError, AttributeError):
        return None
    return obj if isinstance(obj, dict) else None


def py_time(text):
    if not isinstance(text, str) or not DATE.match(text):
        return None
    t = text.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    m = re.search(r"([+-]\d{2})(\d{2})$", t)
    if m and ":" not in t[-6:]:
        t = t[: m.start()] + f"{m.group(1)}:{m.group(2)}"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.UTC).replace(tzinfo=None)
    return v


def py_str(obj, k):
    v = obj.get(k) if obj else None
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def decoded(odd):
    values = pq.read_table(os.path.join(odd, "login_messages.parquet"), columns=["value"]).column(0).to_pylist()
    return [py_decode(v) for v in values]


def test_total_count(spark, odd, decoded):
    assert B.total_count_job(spark, odd).first().n == len(decoded)


def test_bucket_counts_whole_table(spark, odd, decoded):
    want = collections.Counter()
    for o in decoded:
        t = py_time(py_str(o, "Date"))
        if t is not None:
            epoch = int(t.replace(tzinfo=dt.UTC).timestamp()) // 900 * 900
            want[(py_str(o, "User_Name"), dt.datetime.fromtimestamp(epoch, dt.UTC).replace(tzinfo=None))] += 1
    got = {(r.tenant, r.bucket): r.n for r in B.bucket_counts_job(spark, odd).collect()}
    assert got == dict(want)


def test_idp_totals_whole_table(spark, odd, decoded):
    want = collections.Counter()
    for o in decoded:
        ident = py_str(o, "uniqueIdpIdentity")
        if ident is None or ident[:4] in ("UII_", "TENV"):
            continue
        want[(py_str(o, "User_Name"), ident[:4])] += 1
    got = {(r.tenant, r.prefix): r.n for r in B.idp_totals_job(spark, odd).collect()}
    assert got == dict(want)


def test_fill_gaps_keeps_totals(spark, odd):
    dense = B.fill_gaps_job(spark, odd).groupBy("tenant").sum("n").collect()
    sparse = B.bucket_counts_job(spark, odd).groupBy("tenant").sum("n").collect()
    assert {r[0]: r[1] for r in dense} == {r[0]: r[1] for r in sparse}
