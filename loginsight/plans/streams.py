"""Streaming jobs run to completion over the transactions topic.

Each job streams the topic from its earliest offset with an ``availableNow``
trigger, writes through an idempotent sink with its own checkpoint folder
below the session's shared checkpoint root, and returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginsight.config import DEFAULTS, FORECAST_CUTOFF
from loginsight.functions.decode import decode_counts, decode_transactions, decode_wide, resolve_event_time
from loginsight.operators.filters import after_cutoff
from loginsight.schemas import MESSAGE_SCHEMA, PUSHED_SCHEMA
from loginsight.session import new_work_dir
from loginsight.sources.pushed import stream_pushed
from loginsight.sources.topic import stream_topic
from loginsight.streaming import counts as sc
from loginsight.streaming.restart import ResumableStream
from loginsight.streaming.runner import ArrivalLog, drain, late_messages, observed
from loginsight.streaming.service import run_service_once
from loginsight.streaming.sinks import BatchAppendSink, DocumentStore
from loginsight.streaming.stateful import stream_fill_gaps, stream_forecast

COUNTS_SCHEMA = "tenant string, bucket timestamp, n bigint"
FORECASTS_SCHEMA = "tenant string, bucket timestamp, predicted bigint, is_after_retrain boolean, created_at timestamp"
TOPIC_FILE = "login_messages.parquet"


def run_stream(df: DataFrame, sink, checkpoint: str, mode: str = "append", trigger=None):
    """Start ``df`` into ``sink`` through ``foreachBatch`` and wait for it to drain."""
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return drain(writer.start())


def table_source(spark: SparkSession, folder: str, name: str, schema) -> tuple[str, str | None]:
    """Folder and file filter that stream the table ``name``, stored as one file or as a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return (folder, name) if any(f.endswith(f"/{name}") for f in files) else (path, None)


def topic_stream(spark: SparkSession, folder: str, file_glob: str | None = TOPIC_FILE, **kw) -> DataFrame:
    """Stream the topic table below ``folder``; without ``file_glob``, all files of ``folder`` itself."""
    if file_glob:
        folder, file_glob = table_source(spark, folder, file_glob, MESSAGE_SCHEMA)
    return stream_topic(spark, folder, file_glob, **kw)


def resolved_stream(msgs: DataFrame) -> DataFrame:
    wide = decode_wide(msgs, columns=("User_Name", "Timestamp_creation", "Response_IssueInstant"))
    return resolve_event_time(wide).select(F.col("User_Name").alias("tenant"), "event_time")


def closed_counts_to(spark, msgs: DataFrame, work: str, step: str = "15 minutes", resolved: bool = False) -> BatchAppendSink:
    """Run the closed-bucket count stream into ``work``, with a log of the messages that arrived."""
    tx = resolved_stream(msgs) if resolved else decode_transactions(msgs, columns=("tenant", "event_time"))
    sink, log = BatchAppendSink(f"{work}/counts"), ArrivalLog(spark, f"{work}/arrivals")
    spark.streams.addListener(log)
    try:
        run_stream(sc.closed_bucket_counts(observed(tx), step), sink, f"{work}/checkpoint")
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(log)
    log.save()
    return sink


def late_count(spark, work: str) -> int:
    """Messages that the stream of ``closed_counts_to`` has dropped as late so far."""
    return late_messages(spark, f"{work}/arrivals", BatchAppendSink(f"{work}/counts").read(spark, COUNTS_SCHEMA), f"{work}/checkpoint")


def publish_counts_to(spark, msgs: DataFrame, work: str, step: str = "15 minutes", resolved: bool = False,
                      key_by_bucket: bool = False) -> BatchAppendSink:
    """Run the closed-bucket stream and publish each bucket as a keyed JSON message."""
    tx = resolved_stream(msgs) if resolved else decode_transactions(msgs, columns=("tenant", "event_time"))
    topic = BatchAppendSink(f"{work}/count_topic", compression="gzip")
    encoded = sc.encode_counts(sc.closed_bucket_counts(tx, step), key_by_bucket)
    run_stream(encoded, topic, f"{work}/checkpoint-publish")
    return topic


def bucket_counts_stream_job(spark, tables_dir):
    work = new_work_dir(spark, "bucket-counts-stream")
    sink = closed_counts_to(spark, topic_stream(spark, tables_dir), work)
    return sink.read(spark, COUNTS_SCHEMA)


def bucket_counts_5m_stream_job(spark, tables_dir):
    work = new_work_dir(spark, "bucket-counts-5m-stream")
    sink = closed_counts_to(spark, topic_stream(spark, tables_dir), work, "5 minutes", resolved=True)
    return sink.read(spark, COUNTS_SCHEMA)


def bucket_counts_publish_job(spark, tables_dir):
    work = new_work_dir(spark, "bucket-counts-publish")
    return publish_counts_to(spark, topic_stream(spark, tables_dir), work).read(spark, "key string, value string")


def bucket_counts_5m_publish_job(spark, tables_dir):
    work = new_work_dir(spark, "bucket-counts-5m-publish")
    topic = publish_counts_to(spark, topic_stream(spark, tables_dir), work, "5 minutes", resolved=True,
                              key_by_bucket=True)
    return topic.read(spark, "key string, value string")


def decode_counts_job(spark, tables_dir):
    """Publish the closed counts, then decode the count topic back into rows."""
    work = new_work_dir(spark, "decode-counts")
    topic = publish_counts_to(spark, topic_stream(spark, tables_dir), work)
    return decode_counts(topic.read(spark, "key string, value string"))


def count_topic_stream(spark, work: str) -> DataFrame:
    """The count topic written by ``publish_counts_to``, read back as a stream and decoded."""
    src = spark.readStream.schema("key string, value string").parquet(f"{work}/count_topic")
    return decode_counts(src)


def stream_fill_gaps_job(spark, tables_dir):
    work = new_work_dir(spark, "stream-fill-gaps")
    publish_counts_to(spark, topic_stream(spark, tables_dir), work)
    sink = BatchAppendSink(f"{work}/dense")
    run_stream(stream_fill_gaps(count_topic_stream(spark, work)), sink, f"{work}/checkpoint-fill")
    return sink.read(spark, COUNTS_SCHEMA)


def forecast_stream_job(spark, tables_dir, cfg=DEFAULTS, cutoff=FORECAST_CUTOFF):
    """The two-query pipeline: closed counts to the count topic, then the online forecast."""
    work = new_work_dir(spark, "forecast-stream")
    publish_counts_to(spark, topic_stream(spark, tables_dir), work)
    counts = after_cutoff(count_topic_stream(spark, work), cutoff)
    stamped = stream_forecast(counts, cfg).withColumn("created_at", F.current_timestamp())
    sink = BatchAppendSink(f"{work}/forecasts")
    run_stream(stamped, sink, f"{work}/checkpoint-forecast")
    return sink.read(spark, FORECASTS_SCHEMA)


def _totals_stream(dim: str, store_name: str):
    def job(spark, tables_dir):
        work = new_work_dir(spark, store_name)
        cols = ("tenant", "idp_identity") if dim == "prefix" else ("tenant", dim)
        tx = decode_transactions(topic_stream(spark, tables_dir), columns=cols)
        store = DocumentStore(f"{work}/{store_name}", ["tenant", dim])

        def upsert(batch, batch_id):
            store(sc.as_documents(batch, dim), batch_id)

        run_stream(sc.running_totals(tx, dim), upsert, f"{work}/checkpoint", mode="update")
        return store.read(spark)

    job.__name__ = f"{dim}_totals_stream_job"
    job.__doc__ = f"Running all-time totals per tenant and {dim}, upserted into the {store_name} store."
    return job


idp_totals_stream_job = _totals_stream("prefix", "count-by-idp")
auth_type_totals_stream_job = _totals_stream("auth_type", "count-by-type")
instance_type_totals_stream_job = _totals_stream("instance_type", "count-by-instance-type")
attr_set_totals_stream_job = _totals_stream("attr_set", "count-by-attr-set")
auth_level_totals_stream_job = _totals_stream("auth_level", "count-by-class-ref")


def new_tenants_stream_job(spark, tables_dir):
    work = new_work_dir(spark, "new-tenants")
    tx = decode_transactions(topic_stream(spark, tables_dir), columns=("tenant",))
    sink = BatchAppendSink(f"{work}/tenants")
    run_stream(sc.new_tenants(tx), sink, f"{work}/checkpoint")
    return sink.read(spark, "tenant string")


def idp_registry_stream_job(spark, tables_dir):
    work = new_work_dir(spark, "idp-registry")
    wide = decode_wide(topic_stream(spark, tables_dir), columns=("uniqueIdpIdentity", "Response_Issuer"))
    sink = BatchAppendSink(f"{work}/issuers")
    run_stream(sc.new_idps(wide), sink, f"{work}/checkpoint")
    return sink.read(spark, "issuer string, prefix string")


def restarted_counts(spark, tables_dir) -> tuple[DataFrame, list[int]]:
    """Closed 15-minute counts of a stream that was stopped twice, and the micro-batches its sink was given."""
    work = new_work_dir(spark, "stream-restart")
    sink = BatchAppendSink(f"{work}/counts")

    def build():
        tx = decode_transactions(topic_stream(spark, tables_dir), columns=("tenant", "event_time"))
        return sc.closed_bucket_counts(tx)

    stream = ResumableStream(build, sink, f"{work}/checkpoint")
    stream.run_one_batch()
    stream.stop_mid_batch()
    stream.finish()
    return sink.read(spark, COUNTS_SCHEMA), stream.written


def stream_restart_job(spark, tables_dir):
    """Closed 15-minute counts with the stream stopped twice and resumed from its checkpoint.

    The first run stops once the micro-batch that reads the topic has
    committed. The second is interrupted after it has written the closed
    buckets and before it commits them. The third replays that micro-batch,
    whose rows replace the ones already written.
    """
    return restarted_counts(spark, tables_dir)[0]


def service_once_job(spark, tables_dir, cfg=DEFAULTS):
    """Run the whole service over the topic to its end; the forecast table is returned."""
    root = new_work_dir(spark, "service")
    run_service_once(spark, topic_stream(spark, tables_dir), root, cfg)
    return BatchAppendSink(f"{root}/forecasts").read(spark, FORECASTS_SCHEMA)


def pushed_event_ingest_job(spark, tables_dir):
    """Stream the landing folder of pushed events to its end into a table of decoded events."""
    work = new_work_dir(spark, "pushed-events")
    folder, file_glob = table_source(spark, tables_dir, "pushed_bodies.parquet", PUSHED_SCHEMA)
    events = stream_pushed(spark, folder, file_glob)
    sink = BatchAppendSink(f"{work}/events")
    run_stream(events, sink, f"{work}/checkpoint")
    return sink.read(spark, events.schema)
