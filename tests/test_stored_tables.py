"""Jobs that read or write stored tables, on small made-up rows with the expected rows written out."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from loginsight.functions.decode import decode_transactions
from loginsight.operators import filters
from loginsight.sources.ingest import CursorIngest

A, B, C = (dt.datetime(2024, 12, 2, 8, m) for m in (0, 15, 30))
DENSE = "tenant string, bucket timestamp, n bigint"
STORED = "Date timestamp, User_Name string, TransactionsCount bigint"
RECORDS = (
    "id bigint, Date timestamp, InstanceCode string, InstanceType string, User_Id bigint, User_Name string, "
    "Type string, AttrSet string, Response_Assertion_AuthnContextClassRef string, uniqueIdpIdentity string"
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def record(number, tenant="a", when=A):
    return (number, when, "i1", "PUB", 7, tenant, "saml", None, "https://level.test/L2", "ABCDx")


def test_polls_land_each_login_once_and_publish_it_whole(spark, tmp_path):
    ingest = CursorIngest(spark, f"{tmp_path}/state", f"{tmp_path}/topic", start_cursor=1)
    first = spark.createDataFrame([record(1), record(2), record(10**10, None)], RECORDS)
    assert {r.id for r in ingest.poll(first).collect()} == {2, 10**10} and ingest.cursor() == 10**10
    assert ingest.poll(first).count() == 0
    late = ingest.poll(first.union(spark.createDataFrame([record(10**10 + 1, "Città", B)], RECORDS)))
    topic = spark.read.parquet(f"{tmp_path}/topic")
    assert [r.id for r in late.collect()] == [10**10 + 1] and topic.count() == 3
    decoded = {(r.tenant, r.event_time) for r in decode_transactions(topic, columns=("tenant", "event_time")).collect()}
    assert decoded == {("a", A), (None, A), ("Città", B)}
    assert {r.key for r in topic.collect()} == {"a", None, "Città"}


def test_an_unreadable_cursor_is_an_error(spark, tmp_path):
    (tmp_path / "cursor").mkdir()
    with pytest.raises(AnalysisException):
        CursorIngest(spark, str(tmp_path), f"{tmp_path}/topic").cursor()


def test_row_filters(spark):
    midnight = dt.datetime(2024, 12, 1)
    counts = spark.createDataFrame([("a", midnight, 1), ("a", midnight + dt.timedelta(minutes=15), 2)], DENSE)
    assert [r.n for r in filters.after_cutoff(counts, "2024-12-01 00:00:00").collect()] == [2]
    wide = spark.createDataFrame(
        [("ABCDx", "i"), ("ABCDx", ""), ("ABCDx", None), ("UII_x", "i"), ("uii_x", "i"), (None, "i")],
        "uniqueIdpIdentity string, Response_Issuer string")
    assert [(r.prefix, r.Response_Issuer) for r in filters.require_issuer(wide).collect()] == [("ABCD", "i"), ("ABCD", ""), ("uii_", "i")]
    tags = spark.createDataFrame([("http.login",), ("fluent",), ("fluent.warn",), ("fluently",)], "tag string")
    assert [r.tag for r in filters.route_by_tag(tags).collect()] == ["http.login", "fluently"]
