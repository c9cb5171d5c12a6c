"""Tumbling-window counts that are independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.summary_lines import format_summary_line
from tidemark.jobs.window_tables import IncrementalCounts
from tidemark.operators import windows
from tidemark.plans.sql import (
    ARRIVAL_STREAM,
    SECOND,
    SUMMARY_LINE,
    WINDOW_BOUNDS,
    WINDOW_START,
    floor_sql,
    instant_sql,
)
from tidemark.session import scratch_path
from tidemark.sources.tables import ARRIVALS


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events per ten-second event-time window, regardless of lateness."""
    return windows.tumbling_counts(ARRIVALS.read(spark, data_dir))


TUMBLING_COUNT_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_BOUNDS}, count(*) AS event_count FROM stream GROUP BY s, e"""


def window_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's complete count as a summary line, for comparison with a job's log."""
    counts_df = windows.tumbling_counts(ARRIVALS.read(spark, data_dir))
    return counts_df.select("window_start", format_summary_line().alias("line"))


WINDOW_SUMMARY_LINES_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_START}, {SUMMARY_LINE}
FROM (SELECT s, e, count(*) AS event_count FROM stream GROUP BY s, e)"""


def open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows left in state when the stream stops: not yet fired, or still accepting late events."""
    return windows.get_retained_windows(ARRIVALS.read(spark, data_dir))


OPEN_WINDOWS_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_BOUNDS}, count(*) AS event_count,
       if(final < e + 5 * {SECOND}, 'open', 'accepting_late') AS status,
       {instant_sql(f"e + if(final < e + 5 * {SECOND}, 5, 10) * {SECOND}")} AS changes_at
FROM stream WHERE final < e + 10 * {SECOND} GROUP BY s, e, final"""


def window_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per window and event type."""
    return windows.type_breakdown(ARRIVALS.read(spark, data_dir))


WINDOW_TYPE_COUNTS_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_START}, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY s) AS window_share
FROM stream GROUP BY s, event_type"""


def window_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three users by event count in each window."""
    return windows.top_users(ARRIVALS.read(spark, data_dir))


WINDOW_TOP_USERS_SQL = f"""
WITH {ARRIVAL_STREAM},
users AS (
    SELECT s, user_id, count(*) AS event_count,
           (sum(count(*)) OVER (PARTITION BY s))::BIGINT AS window_total
    FROM stream GROUP BY s, user_id)
SELECT {WINDOW_START},
       row_number() OVER (PARTITION BY s ORDER BY event_count DESC, user_id) AS user_rank,
       user_id, event_count, window_total
FROM users WHERE user_id IS NOT NULL QUALIFY user_rank <= 3"""


def _dense_series_sql(from_clause: str) -> str:
    return f"""
placed AS (
    SELECT {floor_sql("epoch_us(event_time)", f"10 * {SECOND}")} AS by_event,
           {floor_sql("epoch_us(arrived_at)", f"10 * {SECOND}")} AS by_arrival
    FROM {from_clause}),
series AS (
    SELECT s, coalesce(events, 0) AS event_count, coalesce(arrivals, 0) AS arrival_count
    FROM (SELECT unnest(generate_series(min(by_arrival), max(by_arrival), 10 * {SECOND})) AS s FROM placed)
    LEFT JOIN (SELECT by_event AS s, count(*) AS events FROM placed GROUP BY ALL) USING (s)
    LEFT JOIN (SELECT by_arrival AS s, count(*) AS arrivals FROM placed GROUP BY ALL) USING (s))"""


def dense_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled window counts by event time and arrival time, to reveal stalls and flushes."""
    return windows.dense_series(ARRIVALS.read(spark, data_dir))


DENSE_WINDOW_SERIES_SQL = f"""
WITH {_dense_series_sql("event_arrivals")}
SELECT {WINDOW_START}, event_count, arrival_count FROM series"""


def window_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows whose count is far above or below the median of the preceding 30 minutes."""
    return windows.count_anomalies(ARRIVALS.read(spark, data_dir))


WINDOW_COUNT_ANOMALIES_SQL = f"""
WITH {_dense_series_sql("event_arrivals WHERE event_time IS NOT NULL")},
history AS (
    SELECT *, list(event_count) OVER (ORDER BY s ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING) AS past
    FROM series),
centred AS (SELECT *, list_sort(past)[90] AS baseline FROM history WHERE len(past) = 180),
scaled AS (SELECT *, list_sort([abs(c - baseline) FOR c IN past])[90] AS spread FROM centred)
SELECT {WINDOW_START}, event_count, baseline, spread,
       if(event_count > baseline, 'spike', 'dip') AS direction
FROM scaled WHERE abs(event_count - baseline) > 4 * greatest(spread, 1)"""


def incremental_window_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build window counts from three-hour incremental loads, each reading only its own arrivals."""
    incremental_counts = IncrementalCounts(
        spark, scratch_path(spark, "incremental-counts")
    )
    incremental_counts.apply_pending(ARRIVALS.read(spark, data_dir))
    return incremental_counts.read()


INCREMENTAL_WINDOW_MERGE_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_START}, count(*) AS event_count, count(DISTINCT period) AS loads,
       {instant_sql("min(period)")} AS first_load, {instant_sql("max(period)")} AS last_load
FROM (SELECT s, {floor_sql("a", f"10800 * {SECOND}")} AS period FROM stream) GROUP BY s"""
