"""Queries that analyze watermark behavior and tune its settings on recorded arrivals."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.rejects import quarantine_rejects
from tidemark.operators import partition_watermarks, tuning, watermarks
from tidemark.plans.sql import (
    ARRIVAL_STREAM,
    MINUTE,
    OUTCOME_COUNTS,
    SECOND,
    WINDOW_START,
    floor_sql,
    instant_sql,
    outcome_sql,
)
from tidemark.session import scratch_path
from tidemark.sources.replay import replay_arrivals
from tidemark.sources.tables import ARRIVALS, WINDOW_SETTINGS
from tidemark.streaming.learned_watermark import LearnedWatermarkJob


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounded-out-of-orderness watermark after each arrival."""
    return watermarks.trace(ARRIVALS.read(spark, data_dir))


WATERMARK_TRACE_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT arrival_id, {instant_sql("top")} AS max_event_time, {instant_sql("top - 5001000")} AS watermark,
       (top - {floor_sql("m", "1000")}) // 1000 AS advance_ms,
       {floor_sql("t", "1000")} <= top - 5001000 AS behind_watermark
FROM (SELECT *, {floor_sql("greatest(m, t)", "1000")} AS top FROM stream)"""


def watermark_poison_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that advanced the watermark too far due to clock skew, and count the drops each caused."""
    return watermarks.find_watermark_poisoning_events(ARRIVALS.read(spark, data_dir))


WATERMARK_POISON_EVENTS_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT leader.arrival_id, leader.run_id, leader.event_time, (leader.t - leader.a) // 1000 AS ahead_ms,
       count(victim.n) AS dropped_count,
       count(*) FILTER (victim.a < victim.e + 10 * {SECOND}) AS needless_count
FROM stream leader
LEFT JOIN (FROM stream WHERE outcome = 'dropped') victim ON victim.m = leader.t
WHERE (leader.m IS NULL OR leader.t > leader.m) AND leader.t > leader.a + 5 * {SECOND} GROUP BY ALL"""


def adaptive_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a watermark delay that grows and shrinks with the rate of events that miss their window."""
    return watermarks.adaptive_bounds(ARRIVALS.read(spark, data_dir))


def learned_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire each window once its events stop arriving, after a wait learned from per-partition delays."""
    job = LearnedWatermarkJob(spark, scratch_path(spark, "learned-watermark"))
    return replay_arrivals(job, data_dir, "partition_id")


def partition_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts for a parallel consumer that uses the minimum watermark across partitions."""
    return partition_watermarks.slowest_partition_counts(ARRIVALS.read(spark, data_dir))


# A partition's maximum event time stays in effect up to and including the row that updates it.
PARTITION_WATERMARK_COUNTS_SQL = f"""
WITH {ARRIVAL_STREAM},
replaced AS (
    SELECT n, s, e, coalesce(max(t) OVER (PARTITION BY partition_id ORDER BY n
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -9223372036854775807) AS reading,
        (SELECT min(top) FROM (SELECT max(t) AS top FROM stream GROUP BY partition_id)) AS slowest
    FROM stream),
held AS (SELECT *, least(min(reading) OVER (ORDER BY n DESC), slowest) AS clock FROM replaced)
SELECT {WINDOW_START}, {OUTCOME_COUNTS}, slowest >= e + 5 * {SECOND} AS closed
FROM (SELECT *, {outcome_sql("clock")} AS outcome FROM held) GROUP BY s, e, slowest"""


def idle_partition_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the partition holding back the watermark, and compute the watermark excluding idle partitions."""
    return partition_watermarks.idle_partitions(ARRIVALS.read(spark, data_dir))


IDLE_PARTITION_WATERMARK_SQL = f"""
WITH {ARRIVAL_STREAM},
readings AS (
    SELECT partition_id, a,
           {floor_sql("max(max(t)) OVER (PARTITION BY partition_id ORDER BY a)", "1000")} - 5001000 AS w
    FROM stream GROUP BY partition_id, a),
marks AS (SELECT DISTINCT {floor_sql("a", f"10 * {SECOND}")} + 10 * {SECOND} AS mark FROM stream),
roll_call AS (
    SELECT mark, unnest((SELECT list(DISTINCT partition_id) FROM stream)) AS id FROM marks),
standings AS (
    SELECT mark, count(*) FILTER (a < mark - {MINUTE}) AS idle_partitions, min(w) AS held,
           first(id ORDER BY w, id) AS slowest_partition_id, min(w) FILTER (a >= mark - {MINUTE}) AS active
    FROM roll_call ASOF JOIN readings ON id = partition_id AND mark > a GROUP BY mark)
SELECT {instant_sql("mark")} AS mark_time, idle_partitions, {instant_sql("held")} AS held_watermark,
       slowest_partition_id, {instant_sql("max(active) OVER (ORDER BY mark)")} AS active_watermark
FROM standings"""


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-time, late and dropped counts across the recorded window settings, quarantining invalid settings."""
    validated_settings = tuning.validate_option_sets(
        WINDOW_SETTINGS.read(spark, data_dir)
    )
    accepted_settings = quarantine_rejects(
        validated_settings, scratch_path(spark, "invalid-settings")
    )
    return tuning.compare_option_sets(ARRIVALS.read(spark, data_dir), accepted_settings)


SETTINGS_SWEEP_SQL = f"""
WITH {ARRIVAL_STREAM},
sets AS (
    FROM (SELECT setting_id, coalesce(window_s, 10) AS w, coalesce(watermark_s, 5) AS b,
                 coalesce(lateness_s, 5) AS l FROM window_settings)
    WHERE w > 0 AND b >= 0 AND l >= 0),
trials AS (
    SELECT sets.*, final, {floor_sql("t", f"w * {SECOND}")} + (w + b) * {SECOND} AS due,
           CASE WHEN m >= due + l * {SECOND} THEN 'dropped' WHEN m >= due THEN 'late'
                WHEN t IS NOT NULL THEN 'on_time' END AS outcome
    FROM sets LEFT JOIN (SELECT t, m, final, unnest((SELECT list(setting_id) FROM sets)) AS setting_id
                         FROM stream) USING (setting_id))
SELECT setting_id, w AS window_s, b AS watermark_s, l AS lateness_s, {OUTCOME_COUNTS},
       late_count + count(DISTINCT due) FILTER (outcome = 'on_time' AND final >= due) AS firings
FROM trials GROUP BY setting_id, w, b, l"""


def watermark_bound_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum watermark delay needed for 80, 90, 95 and 99% of events to be on time."""
    return tuning.recommend_watermark_bounds(ARRIVALS.read(spark, data_dir))


WATERMARK_BOUND_ADVICE_SQL = f"""
WITH {ARRIVAL_STREAM},
needs AS (SELECT if(m >= e, (m - e) // {SECOND} + 1, 0) AS need FROM stream),
covered AS (SELECT need, count(*) OVER (ORDER BY need) AS in_time, count(*) OVER () AS total FROM needs)
SELECT target_percent, min(need) AS watermark_s, min(in_time) AS on_time_count, min(total) AS event_count
FROM (SELECT *, unnest([80, 90, 95, 99])::BIGINT AS target_percent FROM covered)
WHERE 100 * in_time >= target_percent * total GROUP BY target_percent"""


def watermark_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the watermark update interval affects which events are late or dropped."""
    return tuning.compare_update_periods(ARRIVALS.read(spark, data_dir))


WATERMARK_PERIOD_SWEEP_SQL = f"""
WITH {ARRIVAL_STREAM},
periodic AS (
    SELECT period_ms, e, outcome AS per_event,
           max(t) OVER (PARTITION BY period_ms ORDER BY {floor_sql("a", "period_ms * 1000")}
                        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM (SELECT *, unnest([200, 1000, 10000, 60000])::BIGINT AS period_ms FROM stream))
SELECT period_ms, {OUTCOME_COUNTS}, count(*) FILTER (outcome <> per_event) AS changed_count
FROM (SELECT *, {outcome_sql("clock")} AS outcome FROM periodic) GROUP BY period_ms"""


def retained_events_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of events and windows that a window job retains in state, per minute."""
    return tuning.retention_profile(ARRIVALS.read(spark, data_dir))


# Only the window containing the maximum event time and the previous window can still be in state.
RETAINED_EVENTS_PROFILE_SQL = f"""
WITH {ARRIVAL_STREAM},
filled AS (SELECT s, n, row_number() OVER (PARTITION BY s ORDER BY n) AS events FROM stream),
candidates AS (
    SELECT n, a, {floor_sql("greatest(m, t)", f"10 * {SECOND}")} - unnest([0, 10]) * {SECOND} AS s
    FROM stream),
held AS (
    SELECT a, sum(events)::BIGINT AS events, count(*) AS windows
    FROM candidates c ASOF JOIN filled f ON c.s = f.s AND c.n >= f.n GROUP BY c.n, a)
SELECT {instant_sql(floor_sql("a", MINUTE))} AS minute_start, max(events) AS peak_events,
       max(windows) AS peak_windows
FROM held GROUP BY 1"""


def completeness_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of window counts at several wait times after the window end."""
    return tuning.measure_completeness(ARRIVALS.read(spark, data_dir))


COMPLETENESS_CURVE_SQL = f"""
WITH {ARRIVAL_STREAM},
waited AS (
    SELECT wait_s, count(*) AS events, count(*) FILTER (a <= e + wait_s * {SECOND}) AS arrived
    FROM (SELECT a, e, unnest([0, 1, 5, 10, 15, 30, 60, 300, 1800])::BIGINT AS wait_s FROM stream)
    GROUP BY wait_s, e)
SELECT wait_s, sum(arrived)::BIGINT AS events_in, sum(arrived) / sum(events) AS event_share,
       count(*) FILTER (arrived = events) AS complete_windows, complete_windows / count(*) AS window_share
FROM waited GROUP BY wait_s"""
