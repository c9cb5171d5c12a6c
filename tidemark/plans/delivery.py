"""Queries for delayed, out-of-order, lost and duplicate events between producers and the broker."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.instants import HOUR_S, period_number
from tidemark.operators import delivery
from tidemark.operators.clock import filter_timestamped
from tidemark.plans.sql import (
    ARRIVAL_STREAM,
    HALF_HOUR,
    KNOWN_MODE,
    MINUTE,
    floor_sql,
    instant_sql,
    quantile_sql,
)
from tidemark.session import scratch_path
from tidemark.sources.replay import replay_arrivals, replay_by_period, replay_tables
from tidemark.sources.tables import ARRIVALS, OUTBOX, PRODUCER_RUNS
from tidemark.streaming.compaction import CompactionJob
from tidemark.streaming.delivery import DeduplicationJob, DeliveryTimeoutJob


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time, late and dropped event counts and lag statistics for each send mode."""
    arrivals = ARRIVALS.read(spark, data_dir)
    runs = PRODUCER_RUNS.read(spark, data_dir)
    return delivery.lateness_by_mode(arrivals, runs)


LATENESS_PROFILE_SQL = f"""
WITH {ARRIVAL_STREAM},
lags AS (
    SELECT coalesce(mode, 'UNKNOWN') AS send_mode, outcome,
           greatest(({floor_sql("m", "1000")} - {floor_sql("t", "1000")}) // 1000, 0) AS lag
    FROM stream LEFT JOIN (SELECT run_id, {KNOWN_MODE} AS mode FROM producer_runs) USING (run_id))
SELECT send_mode, outcome, count(*) AS event_count, {quantile_sql("lag", 50)} AS p50_lag_ms,
       {quantile_sql("lag", 90)} AS p90_lag_ms, {quantile_sql("lag", 99)} AS p99_lag_ms,
       max(lag) AS max_lag_ms
FROM lags GROUP BY send_mode, outcome"""


def run_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order metrics and the required reorder buffer size for each producer run."""
    return delivery.disorder_by_run(ARRIVALS.read(spark, data_dir))


RUN_DISORDER_SQL = f"""
WITH {ARRIVAL_STREAM},
histories AS (
    SELECT run_id, t, list(t) OVER (PARTITION BY run_id ORDER BY n) AS so_far
    FROM stream WHERE run_id IS NOT NULL),
depths AS (
    SELECT run_id, len([other FOR other IN so_far IF other > t]) AS depth,
           ({floor_sql("list_max(so_far)", "1000")} - {floor_sql("t", "1000")}) // 1000 AS lag
    FROM histories)
SELECT run_id, count(*) AS arrivals, count(*) FILTER (depth > 0) AS out_of_order,
       sum(depth)::BIGINT AS inversions, max(depth) AS max_depth, max(lag) AS max_lag_ms
FROM depths GROUP BY run_id"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the producer outbox with arrivals to find lost, duplicate and unknown events."""
    return delivery.find_delivery_mismatches(
        OUTBOX.read(spark, data_dir), ARRIVALS.read(spark, data_dir)
    )


DELIVERY_AUDIT_SQL = """
WITH sent AS (
    SELECT event_id, count(DISTINCT (run_id, seq)) AS sends FROM event_outbox GROUP BY event_id),
arrived AS (
    SELECT event_id, count(*) AS arrivals, min(arrived_at) AS first_arrived_at,
           max(arrived_at) AS last_arrived_at
    FROM event_arrivals GROUP BY event_id)
SELECT event_id, coalesce(sends, 0) AS sent_count, coalesce(arrivals, 0) AS arrived_count,
       CASE WHEN sent_count = 0 THEN 'unknown' WHEN arrived_count < sent_count THEN 'lost'
            ELSE 'repeated' END AS status,
       first_arrived_at, last_arrived_at
FROM sent FULL JOIN arrived USING (event_id)
WHERE event_id IS NOT NULL AND sends IS DISTINCT FROM arrivals"""


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs shared by distinct events, where deduplicating by ID would lose data."""
    return delivery.find_conflicting_ids(ARRIVALS.read(spark, data_dir))


EVENT_ID_CONFLICTS_SQL = """
WITH variants AS (
    SELECT event_id, count(*) AS copies, min({'at': arrived_at, 'id': arrival_id}) AS earliest
    FROM event_arrivals WHERE event_id IS NOT NULL GROUP BY event_id, user_id, event_type, event_time)
SELECT event_id, sum(copies)::BIGINT AS arrivals, count(*) AS versions,
       list(earliest.id ORDER BY earliest)[1] AS first_arrival_id,
       list(earliest.id ORDER BY earliest)[2] AS conflict_arrival_id
FROM variants GROUP BY event_id HAVING count(*) > 1"""


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by event ID, retaining each ID in state for 30 minutes."""
    job = DeduplicationJob(spark, scratch_path(spark, "deduplicated"))
    return replay_arrivals(job, data_dir, "event_id", "user_id", "event_type")


EVENT_DEDUP_STREAM_SQL = f"""
SELECT arrival_id, arrived_at, event_id, user_id, event_type, event_time FROM event_arrivals
QUALIFY event_id IS NULL OR (
    epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY event_id ORDER BY arrived_at, arrival_id)
    <= {HALF_HOUR}) IS NOT TRUE"""


def delivery_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outbox events with no match in the arrival stream within one minute."""
    arrivals = ARRIVALS.read(spark, data_dir).select("event_id", "arrived_at")
    outbox = filter_timestamped(OUTBOX.read(spark, data_dir)).drop(
        "user_id", "event_type"
    )
    job = DeliveryTimeoutJob(spark, scratch_path(spark, "timeouts"))
    return replay_tables(job, [(arrivals, "arrived_at"), (outbox, "event_time")])


DELIVERY_TIMEOUTS_STREAM_SQL = f"""
SELECT DISTINCT run_id, seq, event_id, {instant_sql(f"epoch_us(event_time) + {MINUTE}")} AS deadline
FROM event_outbox created
WHERE event_id IS NOT NULL AND deadline < (SELECT max(arrived_at) FROM event_arrivals)
  AND NOT EXISTS (FROM event_arrivals seen WHERE seen.event_id = created.event_id
                  AND abs(epoch_us(seen.arrived_at) - epoch_us(created.event_time)) <= {MINUTE})"""


def event_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arrivals in hourly batches, compact halfway and at the end, and summarize the table by event hour."""
    arrivals = ARRIVALS.read(spark, data_dir)
    append_count = (
        arrivals.select(period_number("arrived_at", HOUR_S)).distinct().count()
    )
    job = CompactionJob(
        spark, scratch_path(spark, "compacted"), {(append_count + 1) // 2, append_count}
    )
    return replay_by_period(job, arrivals, "arrived_at", HOUR_S)


EVENT_COMPACTION_JOB_SQL = f"""
WITH numbered AS (
    SELECT {floor_sql("epoch_us(event_time)", f"60 * {MINUTE}")} AS hour, arrived_at,
           dense_rank() OVER (ORDER BY {floor_sql("epoch_us(arrived_at)", f"60 * {MINUTE}")}) AS append
    FROM event_arrivals),
hours AS (
    SELECT hour, count(*) AS event_count, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
           count(DISTINCT append) AS appends,
           count(DISTINCT append) FILTER (2 * append <= (SELECT max(append) + 1 FROM numbered)) AS early
    FROM numbered GROUP BY hour)
SELECT {instant_sql("hour")} AS hour_start, event_count, first_arrived_at, last_arrived_at, appends,
       (early > 1)::BIGINT + (least(early, 1) + appends - early > 1)::BIGINT AS rewrites
FROM hours"""
