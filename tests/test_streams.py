import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from loginsight.plans import batch as B
from loginsight.plans import streams as S


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_closed_buckets_follow_the_watermark(spark, small):
    got = S.bucket_counts_stream_job(spark, small)
    top = B.transactions(spark, small, columns=("event_time",)).agg(F.max("event_time")).first()[0]
    limit = top - dt.timedelta(seconds=10)
    want = sorted((r for r in _rows(B.bucket_counts_job(spark, small), ("tenant", "bucket", "n"))
                   if r[1] + dt.timedelta(minutes=15) <= limit), key=repr)
    assert _rows(got, ("tenant", "bucket", "n")) == want


def test_restart_equals_uninterrupted_run(spark, small):
    got, written = S.restarted_counts(spark, small)
    assert written == [0, 1, 1]  # the closed buckets were written, interrupted and written again
    once = S.bucket_counts_stream_job(spark, small)
    assert got.count() > 0
    assert _rows(got, ("tenant", "bucket", "n")) == _rows(once, ("tenant", "bucket", "n"))


def test_pushed_events_are_streamed_and_decoded(spark, tmp_path):
    # Pushed bodies made up for the test.
    rows = [("http.login", '{"Date": "2024-11-03T08:15", "User_Name": "a"}'), ("http.login", '{"Date": "2024'),
            ("fluent.warn", '{"message": "slow"}'), ("fluently", '{"User_Name": "b"}')]
    bodies = spark.createDataFrame([(t, dt.datetime(2024, 11, 3, 9), b) for t, b in rows],
                                   "tag string, received_at timestamp, body string")
    bodies.repartition(2).write.parquet(f"{tmp_path}/pushed_bodies.parquet")
    got = S.pushed_event_ingest_job(spark, str(tmp_path))
    assert _rows(got, ("tenant", "event_time", "received_at")) == sorted([
        ("a", dt.datetime(2024, 11, 3, 8, 15), dt.datetime(2024, 11, 3, 9)),
        (None, None, dt.datetime(2024, 11, 3, 9)),
        ("b", None, dt.datetime(2024, 11, 3, 9)),
    ], key=repr)


def test_stream_fill_gaps_equals_batch_fill(spark, small):
    got = S.stream_fill_gaps_job(spark, small)
    closed = B.closed_counts(spark, small)
    from loginsight.operators.series import fill_gaps

    want = fill_gaps(closed, 900)
    assert _rows(got, ("tenant", "bucket", "n")) == _rows(want, ("tenant", "bucket", "n"))


def test_running_totals_equal_batch_totals(spark, small):
    got = S.idp_totals_stream_job(spark, small)
    want = B.idp_totals_job(spark, small)
    assert _rows(got, ("tenant", "prefix", "n")) == _rows(want, ("tenant", "prefix", "n"))


def test_topic_stored_as_part_files_streams_the_same_rows(spark, data_dir, tmp_path):
    whole = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{whole}/login_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/login_messages.parquet")
    expected = S.new_tenants_stream_job(spark, whole).count()
    assert expected > 0
    assert S.new_tenants_stream_job(spark, str(tmp_path)).count() == expected


def _arrivals(spark, folder, batches):
    """Login messages made up for the test, one file for each micro-batch."""
    for k, events in enumerate(batches):
        rows = [(b"t", f'{{"User_Name": "{tenant}", "Date": "2024-11-03T{time}:00Z"}}'.encode(), "transactions", 0, 100 * k + i, dt.datetime(2024, 11, 3), 0)
                for i, (tenant, time) in enumerate(events)]
        from loginsight.schemas import MESSAGE_SCHEMA

        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        os.utime(max((os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")), key=os.path.getctime), (1e9 + 100 * k,) * 2)


def test_late_messages_are_counted_one_by_one(spark, tmp_path):
    from loginsight.sources.topic import stream_topic

    batches = [[("a", "08:00"), ("b", "08:20"), ("a", "09:00")], [("a", "08:05"), ("b", "08:59"), ("c", "10:00")],
               [("a", "08:01"), ("a", "08:50"), ("b", "09:58"), ("c", "09:10"), ("c", "11:00")], [("a", "10:10"), ("a", "09:40"), ("b", "08:00"), ("b", "08:00"), ("c", "12:00")]]
    _arrivals(spark, f"{tmp_path}/topic", batches)
    # A bucket is closed to the messages of a batch by the watermark that the batch before it ran with.
    closed, running, top, late = 0, 0, 0, 0
    minutes = lambda t: int(t[:2]) * 60 + int(t[3:])
    for batch in batches:
        late += sum(minutes(t) // 15 * 15 + 15 <= closed for _, t in batch)
        top = max([top, *(minutes(t) for _, t in batch)])
        closed, running = running, top - 10 / 60
    work = f"{tmp_path}/work"
    for _ in range(2):  # a second run from the same checkpoint reads nothing new
        S.closed_counts_to(spark, stream_topic(spark, f"{tmp_path}/topic", max_files_per_trigger=1), work)
        assert S.late_count(spark, work) == late > 3


def test_a_replayed_batch_keeps_its_files(spark, tmp_path):
    from loginsight.streaming.sinks import BatchAppendSink

    sink = BatchAppendSink(f"{tmp_path}/table")
    sink(spark.range(5), 3)
    before = sorted(spark.read.parquet(f"{tmp_path}/table").inputFiles())
    sink(spark.range(5), 3)
    assert sorted(spark.read.parquet(f"{tmp_path}/table").inputFiles()) == before
    assert sink.read(spark).count() == 5


def test_document_store_merges_batches(spark, tmp_path, capsys):
    from loginsight.streaming.sinks import DocumentStore

    store, want = DocumentStore(f"{tmp_path}/docs", ["k"], merge_every=3), {}
    for batch in range(8):
        docs = [(None if k == 0 else k, batch * 10 + k) for k in range(batch % 4 + 1)]
        store(spark.createDataFrame(docs, "k int, n int"), batch)
        want |= dict(docs)
        assert {r.k: r.n for r in store.read(spark).collect()} == want
    store.read(spark).explain()
    plan = capsys.readouterr().out
    assert "> 5)" in plan.split("PartitionFilters: ")[1]
    assert any("upto=5" in f for f in store.read(spark).inputFiles())


def test_database_batches_replace_their_rows():
    from loginsight.streaming.sinks import JdbcAppendSink

    sink = JdbcAppendSink("jdbc:postgresql://db/logins", "tenants", {"user": "u"})
    assert sink.statements(["tenant", "n"], 7) == [
        "DELETE FROM tenants WHERE batch_id = 7",
        'INSERT INTO tenants ("tenant", "n", batch_id) SELECT "tenant", "n", 7 FROM tenants_batch_7',
        "DROP TABLE tenants_batch_7",
    ]
