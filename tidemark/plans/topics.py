"""Queries that decode, validate, ingest and count the records of a raw topic dump."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.jobs.backlog import drain_backlog
from tidemark.jobs.decoding import EventStore
from tidemark.jobs.window_tables import rebuild_from_topic
from tidemark.operators import topic_audit
from tidemark.operators.codec import RECORD_ID, filter_accepted, decode
from tidemark.session import scratch_path
from tidemark.sources.replay import replay_topic
from tidemark.sources.tables import TOPIC_RECORDS
from tidemark.streaming.ingest import IngestJob, RejectRateJob
from tidemark.streaming.window_count import WindowCountJob

_PORTIONS = 20


def window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the main tumbling window count job, and return each firing with its summary line."""
    return replay_topic(
        WindowCountJob(spark, scratch_path(spark, "window-count")), data_dir
    )


def backlog_drain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the window count job's progress as it drains the topic backlog in twenty batches."""
    records = TOPIC_RECORDS.read(spark, data_dir)
    batch_size = max(ceil(records.select(*RECORD_ID).distinct().count() / _PORTIONS), 1)
    return drain_backlog(records, scratch_path(spark, "backlog"), batch_size)


def topic_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of final window counts from the whole topic in one batch."""
    return rebuild_from_topic(
        TOPIC_RECORDS.read(spark, data_dir), scratch_path(spark, "rebuilt")
    )


def topic_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a stream, and summarize accepted and rejected records per hour."""
    return replay_topic(IngestJob(spark, scratch_path(spark, "ingest")), data_dir)


def reject_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's decode failure rate per minute, with the most common reject reason."""
    return replay_topic(
        RejectRateJob(spark, scratch_path(spark, "reject-rate")), data_dir
    )


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid records into typed events, removing duplicate rows."""
    events = filter_accepted(decode(TOPIC_RECORDS.read(spark, data_dir))).select(
        *RECORD_ID, *EVENT_FIELDS
    )
    return events.distinct().withColumn("event_millis", unix_millis("event_time"))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail to decode, and return each with its raw value and reject reason."""
    store = EventStore(spark, scratch_path(spark, "event-store"))
    store.load_rejects(TOPIC_RECORDS.read(spark, data_dir))
    return store.quarantine.read().drop("appended_at")


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive quarantined records with the two allowed repairs, and return those recovered into the event table."""
    store = EventStore(spark, scratch_path(spark, "event-store"))
    store.load(TOPIC_RECORDS.read(spark, data_dir))
    store.redrive()
    return store.recovered().drop("appended_at")


def strict_decode_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each partition decodes without errors and, if not, where a fail-fast consumer would stop."""
    store = EventStore(spark, scratch_path(spark, "event-store"))
    return store.load_if_clean(TOPIC_RECORDS.read(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON fields, their types and when they first appeared, to detect schema drift."""
    return topic_audit.profile_json_fields(TOPIC_RECORDS.read(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the dump is safe to replay by looking for offset gaps, duplicate rows and mismatched keys."""
    return topic_audit.audit_offsets(TOPIC_RECORDS.read(spark, data_dir))
