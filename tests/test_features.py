"""Column functions and series features on small made-up rows with the expected values written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loginsight.functions import columns
from loginsight.operators import features, series

SUNDAY = dt.datetime(2024, 12, 1, 23, 45)
MONDAY = dt.datetime(2024, 12, 2, 0, 0)
LATER = dt.datetime(2024, 12, 2, 0, 30)


@pytest.fixture(scope="module")
def counts(spark):
    rows = [("a", MONDAY, 2), ("a", SUNDAY, 1), (None, LATER, 4), ("a", LATER, 3)]
    return spark.createDataFrame(rows, "tenant string, bucket timestamp, n bigint")


def test_text_and_month_columns(spark):
    row = spark.createDataFrame([("a", "b", None, SUNDAY)], "x string, y string, gone string, t timestamp").select(
        columns.document_id("x", "y").alias("id"), columns.document_id("x", "gone").alias("no_id"),
        columns.iso_timestamp("t").alias("iso"), *[c.alias(k) for k, c in columns.month_columns("t").items()]).first()
    assert tuple(row) == ("a_b", None, "2024-12-01T23:45:00.000Z", dt.datetime(2024, 12, 1), 2024, 12)


def test_predictions_round_half_to_even_and_stop_at_zero(spark):
    values = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-3.0,), (None,)], "x double")
    assert [r[0] for r in values.select(columns.clamp_prediction("x")).collect()] == [0, 2, 2, 0, None]


def test_order_and_previous_bucket(counts):
    found = {(r.tenant, r.bucket): (r.prev_bucket, r.step_no) for r in series.series_order(series.previous_bucket(counts)).collect()}
    assert found == {("a", SUNDAY): (None, 1), ("a", MONDAY): (SUNDAY, 2), ("a", LATER): (MONDAY, 3), (None, LATER): (None, 1)}


def test_history_arrays_leave_out_what_is_too_old(counts):
    found = {r.tenant: (r.last_bucket, r.buckets, r.counts) for r in series.tenant_history_arrays(counts, 2700).collect()}
    assert found == {"a": (LATER, [MONDAY, LATER], [2, 3]), None: (LATER, [LATER], [4])}


def test_calendar_terms_and_their_scale(counts):
    calendar = features.calendar_features(counts)
    found = {(r.tenant, r.bucket): (r.hour, r.weekday, r.is_weekend) for r in calendar.collect()}
    assert found["a", SUNDAY] == (23, 6, 1) and found["a", MONDAY] == (0, 0, 0)
    terms = features.polynomial_features(calendar, ("hour", "weekday"))
    assert terms.where(F.col("bucket") == F.lit(SUNDAY)).first().features == [1, 23, 6, 529, 138, 36]
    scaled = {(r.tenant, r.bucket): r.scaled for r in features.standardize_features(terms, 6).collect()}
    assert scaled["a", SUNDAY] == pytest.approx([0] + [2**0.5] * 5)
    assert scaled["a", MONDAY] == pytest.approx([0] + [-(0.5**0.5)] * 5) and scaled[None, LATER] == [0] * 6
