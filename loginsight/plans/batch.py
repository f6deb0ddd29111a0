"""Batch jobs over the tables in ``tables_dir``.

Each job reads the tables it names, builds its plan from the operators and
returns the DataFrame; nothing is collected except scalars such as a maximum
event time or per-partition medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginsight.config import DEFAULTS, FORECAST_CUTOFF, WATERMARK_DELAY
from loginsight.functions.columns import idp_prefix, month_columns
from loginsight.functions.decode import decode_transactions, decode_wide, resolve_event_time
from loginsight.operators import aliases, features, filters, lateness, order_stats, quarantine, series, stores, totals
from loginsight.session import load_table, new_work_dir, table_path
from loginsight.sources import database, feeds, topic
from loginsight.sources.ingest import CursorIngest


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_topic(spark, table_path(tables_dir, "login_messages"))


def transactions(spark: SparkSession, tables_dir: str, columns=None, keep=()) -> DataFrame:
    return decode_transactions(messages(spark, tables_dir), keep=keep, columns=columns)


def resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide records with their resolved event time."""
    wide = decode_wide(
        messages(spark, tables_dir),
        keep=("partition", "offset"),
        columns=("User_Name", "Timestamp_creation", "Response_IssueInstant"),
    )
    return resolve_event_time(wide).select(
        "partition",
        "offset",
        F.col("User_Name").alias("tenant"),
        F.col("Timestamp_creation").alias("created_time"),
        F.col("Response_IssueInstant").alias("response_time"),
        "event_time",
    )


# Decoding and projection ----------------------------------------------------

def decode_transactions_job(spark, tables_dir):
    return transactions(spark, tables_dir)


def decode_wide_job(spark, tables_dir):
    return decode_wide(messages(spark, tables_dir))


def resolve_event_time_job(spark, tables_dir):
    return resolved(spark, tables_dir)


def idp_prefixes_job(spark, tables_dir):
    tx = transactions(spark, tables_dir, columns=("idp_identity",), keep=("partition", "offset"))
    return tx.select("partition", "offset", "idp_identity", idp_prefix("idp_identity").alias("prefix"))


def month_parts_job(spark, tables_dir):
    r = resolved(spark, tables_dir)
    m = month_columns("event_time")
    return r.select("partition", "offset", "event_time", *[c.alias(k) for k, c in m.items()])


def undecodable_messages_job(spark, tables_dir):
    """Write the messages that cannot be counted to a table of their own, and read it back."""
    path = f"{new_work_dir(spark, 'quarantine')}/messages"
    quarantine.undecodable_messages(messages(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def scan_from_offsets_job(spark, tables_dir):
    msgs = messages(spark, tables_dir)
    starts = topic.median_offsets(msgs)
    return topic.scan_from_offsets(msgs, starts).select("partition", "offset", "key", "value", "timestamp")


# Filters ----------------------------------------------------------------------

def excluded_prefix_filter_job(spark, tables_dir):
    return filters.exclude_idp_prefixes(transactions(spark, tables_dir))


def issuer_kept(spark, tables_dir) -> DataFrame:
    wide = decode_wide(
        messages(spark, tables_dir),
        keep=("partition", "offset"),
        columns=("User_Name", "uniqueIdpIdentity", "Response_Issuer"),
    )
    return filters.require_issuer(wide).select(
        "partition",
        "offset",
        F.col("User_Name").alias("tenant"),
        F.col("uniqueIdpIdentity").alias("idp_identity"),
        "prefix",
        F.col("Response_Issuer").alias("issuer"),
    )


def issuer_filter_job(spark, tables_dir):
    return issuer_kept(spark, tables_dir)


# Totals -----------------------------------------------------------------------

def distinct_tenants_job(spark, tables_dir):
    return totals.distinct_tenants(transactions(spark, tables_dir, columns=("tenant",)))


def distinct_idps_job(spark, tables_dir):
    return totals.distinct_idps(issuer_kept(spark, tables_dir))


def idp_totals_job(spark, tables_dir):
    return totals.idp_totals(transactions(spark, tables_dir, columns=("tenant", "idp_identity")))


def _dim_job(dim):
    def job(spark, tables_dir):
        return totals.count_by(transactions(spark, tables_dir, columns=("tenant", dim)), dim)

    job.__name__ = f"{dim}_totals_job"
    job.__doc__ = f"Logins per tenant and {dim}, all time."
    return job


auth_type_totals_job = _dim_job("auth_type")
instance_type_totals_job = _dim_job("instance_type")
attr_set_totals_job = _dim_job("attr_set")
auth_level_totals_job = _dim_job("auth_level")


def dimension_totals_job(spark, tables_dir):
    cols = ("tenant", "idp_identity", "auth_type", "instance_type", "attr_set", "auth_level")
    return totals.dimension_totals(transactions(spark, tables_dir, columns=cols))


def monthly_idp_totals_job(spark, tables_dir):
    tx = transactions(spark, tables_dir, columns=("tenant", "idp_identity", "event_time"))
    return totals.monthly_idp_totals(tx)


def total_count_job(spark, tables_dir):
    return totals.total_count(messages(spark, tables_dir))


# Count series -----------------------------------------------------------------

def counts(spark, tables_dir, step: str = "15 minutes") -> DataFrame:
    return series.bucket_counts(transactions(spark, tables_dir, columns=("tenant", "event_time")), step)


def dense(spark, tables_dir) -> DataFrame:
    return series.fill_gaps(counts(spark, tables_dir), DEFAULTS.step_seconds)


def bucket_counts_job(spark, tables_dir):
    return counts(spark, tables_dir)


def bucket_counts_5m_job(spark, tables_dir):
    return series.bucket_counts(resolved(spark, tables_dir), "5 minutes")


def counts_after_cutoff_job(spark, tables_dir, cutoff: str = FORECAST_CUTOFF):
    return filters.after_cutoff(counts(spark, tables_dir), cutoff)


def fill_gaps_job(spark, tables_dir):
    return dense(spark, tables_dir)


def previous_bucket_job(spark, tables_dir):
    return series.previous_bucket(counts(spark, tables_dir))


def series_order_job(spark, tables_dir):
    return series.series_order(dense(spark, tables_dir))


def trailing_history_job(spark, tables_dir):
    return series.trailing_history(dense(spark, tables_dir))


def tenant_history_arrays_job(spark, tables_dir):
    return series.tenant_history_arrays(dense(spark, tables_dir))


def walk_forward_mean_job(spark, tables_dir):
    return series.walk_forward_mean(dense(spark, tables_dir))


def calendar_features_job(spark, tables_dir):
    return features.calendar_features(dense(spark, tables_dir))


def polynomial_features_job(spark, tables_dir):
    return features.polynomial_features(features.calendar_features(dense(spark, tables_dir)))


def standardize_features_job(spark, tables_dir):
    return features.standardize_features(polynomial_features_job(spark, tables_dir))


def late_login_losses_job(spark, tables_dir, delays=(10, 3_600, 86_400)):
    tx = transactions(spark, tables_dir, columns=("tenant", "event_time"), keep=("timestamp", "partition", "offset"))
    return lateness.late_login_losses(tx, delays)


def closed_counts(spark, tables_dir, step_seconds: int = 900, time_source: str = "tx") -> DataFrame:
    """Buckets an append-mode stream closes when the whole topic arrives at once."""
    if time_source == "tx":
        tx = transactions(spark, tables_dir, columns=("tenant", "event_time"))
    else:
        tx = resolved(spark, tables_dir)
    c = series.bucket_counts(tx, f"{step_seconds} seconds")
    top = tx.agg(F.max("event_time")).first()[0]
    if top is None:
        return c.limit(0)
    return series.closed_buckets(c, top, step_seconds, WATERMARK_DELAY)


# Stored tables ------------------------------------------------------------------

def stored_forecast_latest_job(spark, tables_dir):
    return stores.stored_forecast_latest(load_table(spark, tables_dir, "stored_forecasts"))


def forecast_comparison_job(spark, tables_dir):
    latest = stores.stored_forecast_latest(load_table(spark, tables_dir, "stored_forecasts"))
    return stores.forecast_comparison(dense(spark, tables_dir), latest)


def forecast_error_summary_job(spark, tables_dir):
    return stores.forecast_error_summary(forecast_comparison_job(spark, tables_dir))


def counts_reconciliation_job(spark, tables_dir):
    return stores.counts_reconciliation(load_table(spark, tables_dir, "stored_counts"), counts(spark, tables_dir))


def bucket_counts_upsert_job(spark, tables_dir):
    """Stage the newly closed counts, then merge them into the count table in one step."""
    work = new_work_dir(spark, "count-upsert")
    closed_counts(spark, tables_dir).write.mode("overwrite").parquet(f"{work}/staged")
    staged = spark.read.parquet(f"{work}/staged")
    merged = stores.merge_counts(load_table(spark, tables_dir, "stored_counts"), staged)
    merged.write.mode("overwrite").parquet(f"{work}/merged")
    return spark.read.parquet(f"{work}/merged")


# Aliases ------------------------------------------------------------------------

def alias_name_job(spark, tables_dir):
    return aliases.alias_name(load_table(spark, tables_dir, "alias_words"))


def pseudonymize_tenants_job(spark, tables_dir, salt: str = "tenant-aliases", deny=()):
    tenants = totals.distinct_tenants(transactions(spark, tables_dir, columns=("tenant",)))
    return aliases.pseudonymize_tenants(tenants, load_table(spark, tables_dir, "alias_words"), salt, deny)


def anonymized_login_dump_job(spark, tables_dir, salt: str = "tenant-aliases", deny=()):
    """Write a copy of the login table that can be shared, and read it back."""
    path = f"{new_work_dir(spark, 'anonymized-logins')}/login_records"
    aliases.anonymized_logins(load_table(spark, tables_dir, "login_records"),
                              load_table(spark, tables_dir, "alias_words"), salt, deny).write.parquet(path)
    return spark.read.parquet(path)


# Feeds --------------------------------------------------------------------------

def ingest_page_job(spark, tables_dir, cursor: int | None = None, limit: int = 1000):
    records = database.read_login_table(spark, table_path(tables_dir, "login_records"))
    if cursor is None:
        cursor = int(order_stats.floor_medians(records, "id").get(0, 0))
    return database.ingest_page(records, cursor, limit)


def db_incremental_ingest_job(spark, tables_dir, cursor: int = 0):
    work = new_work_dir(spark, "db-ingest")
    records = database.read_login_table(spark, table_path(tables_dir, "login_records"))
    return CursorIngest(spark, f"{work}/state", f"{work}/transactions", cursor).poll(records)


def feed_merge_job(spark, tables_dir):
    return feeds.feed_merge(load_table(spark, tables_dir, "login_records"),
                            load_table(spark, tables_dir, "pushed_bodies"))


def publish_events_job(spark, tables_dir):
    """Encode the merged feed, write it gzip-compressed, and read the messages back."""
    work = new_work_dir(spark, "publish-events")
    topic.write_topic(feeds.encode_events(feed_merge_job(spark, tables_dir)), f"{work}/transactions")
    return spark.read.parquet(f"{work}/transactions")


# Reference SQL ------------------------------------------------------------------
#
# DuckDB statements over the same tables, registered as views under their
# names. They state independently what the jobs above return, and the tests
# compare each job with its statement.

# The ten typed login columns of every topic message, as decode_transactions
# gives them: a value that is not one JSON object decodes to NULLs, integer
# fields need JSON integers, string fields keep JSON text, and Date accepts
# ISO-8601 date-times whose zone is Z, +HHMM or +HH:MM (none means UTC).
DECODED_MESSAGES_SQL = """
WITH raw AS (
    SELECT "partition", "offset", try(decode(value)) AS v FROM login_messages
), obj AS (
    SELECT "partition", "offset",
           CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j
    FROM raw
), fields AS (
    SELECT "partition", "offset", j,
           CASE WHEN json_type(j -> '$.Date') = 'VARCHAR' THEN j ->> '$.Date' END AS date_text
    FROM obj
)
SELECT "partition", "offset",
       CASE WHEN json_type(j -> '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS id,
       CASE
           WHEN NOT regexp_full_match(date_text,
               '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})?') THEN NULL
           WHEN regexp_matches(date_text, '(Z|[+-]\\d{2}:?\\d{2})$')
               THEN timezone('UTC', TRY_CAST(date_text AS TIMESTAMPTZ))
           ELSE TRY_CAST(date_text AS TIMESTAMP)
       END AS event_time,
       j ->> '$.InstanceCode' AS instance_code,
       j ->> '$.InstanceType' AS instance_type,
       CASE WHEN json_type(j -> '$.User_Id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.User_Id' AS BIGINT) END
           AS tenant_id,
       j ->> '$.User_Name' AS tenant,
       j ->> '$.Type' AS auth_type,
       j ->> '$.AttrSet' AS attr_set,
       j ->> '$.Response_Assertion_AuthnContextClassRef' AS auth_level,
       j ->> '$.uniqueIdpIdentity' AS idp_identity
FROM fields
"""

TOTAL_COUNT_SQL = "SELECT count(*) AS n FROM login_messages"

DISTINCT_TENANTS_SQL = f"SELECT DISTINCT tenant FROM ({DECODED_MESSAGES_SQL})"

IDP_TOTALS_SQL = f"""
SELECT tenant, prefix, count(*) AS n
FROM (SELECT tenant, substr(idp_identity, 1, 4) AS prefix FROM ({DECODED_MESSAGES_SQL}))
WHERE prefix IS NOT NULL AND prefix NOT IN ('UII_', 'TENV')
GROUP BY tenant, prefix
"""


def _dimension_totals_sql(dim: str) -> str:
    return f"SELECT tenant, {dim}, count(*) AS n FROM ({DECODED_MESSAGES_SQL}) GROUP BY tenant, {dim}"


AUTH_TYPE_TOTALS_SQL = _dimension_totals_sql("auth_type")
INSTANCE_TYPE_TOTALS_SQL = _dimension_totals_sql("instance_type")
ATTR_SET_TOTALS_SQL = _dimension_totals_sql("attr_set")
AUTH_LEVEL_TOTALS_SQL = _dimension_totals_sql("auth_level")

MONTHLY_IDP_TOTALS_SQL = f"""
SELECT tenant, date_trunc('month', event_time) AS month_start, prefix, count(*) AS n
FROM (SELECT tenant, event_time, substr(idp_identity, 1, 4) AS prefix FROM ({DECODED_MESSAGES_SQL}))
WHERE prefix IS NOT NULL AND prefix NOT IN ('UII_', 'TENV') AND event_time IS NOT NULL
GROUP BY ALL
"""

IDP_PREFIXES_SQL = f"""
SELECT "partition", "offset", idp_identity, substr(idp_identity, 1, 4) AS prefix FROM ({DECODED_MESSAGES_SQL})
"""

BUCKET_COUNTS_SQL = f"""
SELECT tenant, to_timestamp(floor(epoch(event_time) / 900) * 900)::TIMESTAMP AS bucket, count(*) AS n
FROM ({DECODED_MESSAGES_SQL})
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

COUNTS_AFTER_CUTOFF_SQL = f"""
SELECT * FROM ({BUCKET_COUNTS_SQL}) WHERE bucket > TIMESTAMP '{FORECAST_CUTOFF}'
"""

LATE_LOGIN_LOSSES_SQL = f"""
WITH m AS (
    SELECT d.tenant, d.event_time, r.timestamp::TIMESTAMP AS arrived, "partition", "offset"
    FROM ({DECODED_MESSAGES_SQL}) d JOIN login_messages r USING ("partition", "offset")
    WHERE d.event_time IS NOT NULL
), met AS (
    SELECT tenant, time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS closes,
           max(event_time) OVER w AS seen,
           max(CASE WHEN event_time <= arrived THEN event_time END) OVER w AS guarded
    FROM m
    WINDOW w AS (ORDER BY arrived, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT delay_seconds, tenant, count(*) AS logins,
       count(*) FILTER (WHERE closes <= seen - to_seconds(delay_seconds)) AS lost,
       count(*) FILTER (WHERE closes <= guarded - to_seconds(delay_seconds)) AS lost_guarded
FROM met, (VALUES (10::BIGINT), (3600), (86400)) AS delays(delay_seconds)
GROUP BY delay_seconds, tenant
"""

FILL_GAPS_SQL = f"""
WITH c AS ({BUCKET_COUNTS_SQL}),
span AS (SELECT tenant, min(bucket) AS lo, max(bucket) AS hi FROM c GROUP BY tenant),
grid AS (
    SELECT tenant, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS bucket FROM span
)
SELECT g.tenant, g.bucket, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN c ON g.tenant IS NOT DISTINCT FROM c.tenant AND g.bucket = c.bucket
"""

WALK_FORWARD_MEAN_SQL = f"""
WITH d AS ({FILL_GAPS_SQL}),
h AS (
    SELECT tenant, bucket,
           count(*) OVER w AS points, avg(n) OVER w AS m
    FROM d
    WINDOW w AS (PARTITION BY tenant ORDER BY bucket
                 RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 15 MINUTE PRECEDING)
)
SELECT tenant, bucket, CAST(round_even(m, 0) AS BIGINT) AS predicted, false AS is_after_retrain
FROM h WHERE points >= 2
UNION ALL
SELECT tenant, bucket - INTERVAL 15 MINUTE, CAST(round_even(m, 0) AS BIGINT), true
FROM h WHERE points >= 2
"""

STORED_FORECAST_LATEST_SQL = """
SELECT User_Name, Date, IsAfterRetrain, PredictedTransactionsCount, created_at
FROM stored_forecasts
QUALIFY row_number() OVER (PARTITION BY User_Name, Date, IsAfterRetrain
                           ORDER BY created_at DESC, PredictedTransactionsCount DESC) = 1
"""

ALIAS_NAME_SQL = """
SELECT l.word_no AS left_no, r.word_no AS right_no,
       replace(lower(l.word || '_' || r.word), ' ', '') AS name
FROM (SELECT DISTINCT word_no, word FROM alias_words WHERE list_name = 'left') l,
     (SELECT DISTINCT word_no, word FROM alias_words WHERE list_name = 'right') r
"""

DECODED_TRANSACTIONS_SQL = f"""
SELECT id, event_time, instance_code, instance_type, tenant_id, tenant, auth_type, attr_set, auth_level, idp_identity
FROM ({DECODED_MESSAGES_SQL})
"""
