"""Queries that generate, order, encode and publish events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.distributed.staging import spool
from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.jobs import end_to_end, json_files
from tidemark.jobs.publishing import publish_in_two_batches, publish_outbox
from tidemark.jobs.rejects import quarantine_rejects
from tidemark.operators import codec, producer
from tidemark.plans.sql import KNOWN_MODE, floor_sql, instant_sql
from tidemark.session import scratch_path
from tidemark.sources.tables import FOREIGN_EVENTS, OUTBOX, PRODUCER_RUNS
from tidemark.sources.topics import (
    TOPIC_ADDRESS,
    FolderTopic,
    KeyedFolderTopic,
    open_topic,
)


def synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic events for each producer run, quarantining runs with an unknown send mode."""
    validated_runs = producer.validate_runs(PRODUCER_RUNS.read(spark, data_dir))
    accepted_runs = quarantine_rejects(
        validated_runs, scratch_path(spark, "rejected-runs")
    )
    events = producer.with_synthetic_fields(
        producer.with_sequence_numbers(accepted_runs)
    )
    return events.select("run_id", "seq", *EVENT_FIELDS)


SYNTHETIC_EVENTS_SQL = rf"""
WITH numbered AS (
    SELECT run_id, unnest(range(coalesce(event_count, 40))) AS seq,
           greatest(coalesce(interval_ms, 400), 0) AS pause,
           {floor_sql("epoch_us(started_at)", "1000")} AS started
    FROM producer_runs WHERE {KNOWN_MODE} IS NOT NULL)
SELECT run_id, seq,
       regexp_replace(md5(run_id || ':' || seq), '(.{{8}})(....)(....)(....)', '\1-\2-\3-\4-') AS event_id,
       'user-' || seq % 5 AS user_id, if(seq % 2 = 0, 'click', 'view') AS event_type,
       {instant_sql("started + 1000 * (seq * pause - seq % 7 * 200)")} AS event_time
FROM numbered"""


def _read_outbox_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return spool(OUTBOX.read(spark, data_dir).select("run_id", "seq").distinct())


def arrival_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run a sequential send order, as the baseline for the reordered and deferred variants."""
    return producer.with_sequential_send_order(_read_outbox_keys(spark, data_dir))


ARRIVAL_IN_ORDER_SQL = """
SELECT run_id, seq, row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1 AS send_pos
FROM event_outbox GROUP BY run_id, seq"""


def arrival_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a send order with bounded out-of-orderness, to test watermarks."""
    return producer.reordered(_read_outbox_keys(spark, data_dir))


def arrival_deferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a send order that defers part of each run until after a pause, to test allowed lateness."""
    return producer.deferred(_read_outbox_keys(spark, data_dir))


def event_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the outbox as keyed JSON records, quarantining events with a null required field."""
    validated_events = codec.validate_required_fields(
        OUTBOX.read(spark, data_dir).distinct()
    )
    return codec.encode(
        quarantine_rejects(validated_events, scratch_path(spark, "incomplete-events"))
    )


EVENT_ENCODE_SQL = r"""
SELECT DISTINCT run_id, seq, event_id AS record_key,
       json_object('event_id', event_id, 'user_id', user_id, 'event_type', event_type, 'event_time',
                   regexp_replace(strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%f'),
                                  '(\.000)?000$', '') || 'Z')::VARCHAR AS record_value
FROM event_outbox
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL"""


def event_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export external events as JSON Lines and read them back."""
    events = json_files.normalize_external_events(FOREIGN_EVENTS.read(spark, data_dir))
    return json_files.read_events(
        spark, json_files.export_events(events, scratch_path(spark, "export"))
    )


EVENT_FILE_ROUNDTRIP_SQL = """
SELECT event_id::VARCHAR AS event_id, user_id::VARCHAR AS user_id, event_type,
       ts AT TIME ZONE 'UTC' AS event_time
FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL"""


def event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox in the order set by each run's send mode, and return the published records."""
    path = scratch_path(spark, "published")
    topic = FolderTopic(spark, f"{path}/records")
    outbox = OUTBOX.read(spark, data_dir)
    runs = PRODUCER_RUNS.read(spark, data_dir)
    publish_outbox(outbox, runs, topic, f"{path}/rejects")
    return topic.read().select(
        "run_id", "seq", "send_mode", "send_pos", "record_key", "record_value"
    )


def ordered_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the outbox to a keyed topic in two successive batches, and return each event's partition and offset."""
    path = scratch_path(spark, "appended")
    topic = KeyedFolderTopic(spark, f"{path}/records")
    publish_in_two_batches(
        OUTBOX.read(spark, data_dir),
        PRODUCER_RUNS.read(spark, data_dir),
        topic,
        f"{path}/rejects",
    )
    first, second = (
        topic.read(str(number)).withColumn("publication", lit(number).cast("long"))
        for number in (1, 2)
    )
    send_columns = (
        "run_id",
        "seq",
        "send_pos",
        "deferred",
        col("send_at").alias("sent_at"),
    )
    return first.union(second).select(
        *send_columns, "publication", "partition_id", "record_offset", "record_key"
    )


def produce_and_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's synthetic events in its send mode, then read and classify them as on time, late or dropped."""
    runs = PRODUCER_RUNS.read(spark, data_dir)
    return end_to_end.produce_and_count(runs, scratch_path(spark, "rehearsal")).outcomes


def three_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish in all three send modes in turn to one running count job, and return each event's outcome."""
    result = end_to_end.run_all_send_modes(
        PRODUCER_RUNS.read(spark, data_dir), scratch_path(spark, "drill")
    )
    send_columns = (
        "run_id",
        "seq",
        "round_no",
        "send_pos",
        "deferred",
        col("send_at").alias("sent_at"),
    )
    return result.outcomes.select(
        *send_columns, "event_time", "window_start", "outcome", "logged_count"
    )


def live_broker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox while a window count job consumes the topic, and return the job's firings.

    Uses the topic set in the session config, such as a Kafka topic, and defaults to a new folder-backed topic.
    """
    path = scratch_path(spark, "live")
    topic = open_topic(spark, spark.conf.get(TOPIC_ADDRESS, f"{path}/topic"))
    outbox = OUTBOX.read(spark, data_dir)
    runs = PRODUCER_RUNS.read(spark, data_dir)
    return end_to_end.publish_while_counting(outbox, runs, topic, path)
