"""Queries that replay recorded arrivals through the streaming window jobs."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.frames import Extent
from tidemark.functions.instants import HOUR_S, timestamp_literal
from tidemark.operators.clock import ARRIVAL_ORDER
from tidemark.plans.late_data import PANE_CHANGELOG_SQL
from tidemark.plans.sql import (
    ARRIVAL_STREAM,
    HALF_HOUR,
    MINUTE,
    OUTCOME_COUNTS,
    SECOND,
    TIMED_ARRIVALS,
    WINDOW_BOUNDS,
    WINDOW_START,
    floor_sql,
    instant_sql,
    stream_sql,
)
from tidemark.session import scratch_path
from tidemark.settings import WindowSettings
from tidemark.sources.replay import replay, replay_arrivals, replay_by_period
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.hopping import HoppingCountJob
from tidemark.streaming.native import TriggerCountJob, TriggerPaneJob
from tidemark.streaming.panes import (
    CatchUpPaneJob,
    LateDropJob,
    PaneJob,
    PeriodicPaneJob,
    UserPaneJob,
)
from tidemark.streaming.reordering import EventTimeSortJob, SessionJob
from tidemark.streaming.serving import (
    DistinctCountJob,
    GuardedCountJob,
    LatestCountJob,
    RollupJob,
)


def tumbling_count_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window exactly once, when the watermark passes it, for append-only sinks."""
    job = PaneJob(
        spark, scratch_path(spark, "closed-windows"), WindowSettings(lateness_s=0)
    )
    return replay_arrivals(job, data_dir).drop("pane", "pane_no")


TUMBLING_COUNT_CLOSED_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_BOUNDS}, event_count FROM panes WHERE pane_no = 0"""


def pane_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit on-time and late panes using a watermark that advances once per second."""
    job = PeriodicPaneJob(spark, scratch_path(spark, "periodic-panes"))
    replay_arrivals(job, data_dir)
    job.finish()
    return job.result()


PANE_CHANGELOG_STREAM_SQL = f"""
WITH {stream_sql(TIMED_ARRIVALS, floor_sql("a", SECOND))}
SELECT {WINDOW_BOUNDS}, pane, pane_no, event_count FROM panes"""


def user_panes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit panes per user and window using a global watermark."""
    job = UserPaneJob(spark, scratch_path(spark, "user-panes"))
    return replay_arrivals(job, data_dir, "user_id").drop("window_end", "pane")


USER_PANES_STREAM_SQL = f"""
WITH {ARRIVAL_STREAM},
users AS (
    SELECT user_id, s, {OUTCOME_COUNTS} FROM stream WHERE final >= e + 5 * {SECOND} GROUP BY ALL)
SELECT user_id, {WINDOW_START}, pane_no, on_time_count + pane_no AS event_count
FROM (SELECT *, unnest(range(if(on_time_count = 0, 1, 0), late_count + 1)) AS pane_no FROM users)"""


def catchup_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the first half of the arrival time range as one batch, then stream the rest from that state."""
    arrivals = ARRIVALS.read(spark, data_dir).select(*ARRIVAL_ORDER, "event_time")
    is_backlog = col("arrived_at") < timestamp_literal(
        Extent.of(arrivals, "arrived_at").midpoint
    )
    job = CatchUpPaneJob(spark, scratch_path(spark, "catch-up"))
    job.catch_up(arrivals.filter(is_backlog))
    return replay(job, arrivals.filter(~is_backlog), "arrived_at").drop(
        "window_end", "pane"
    )


CATCHUP_HANDOVER_JOB_SQL = f"""
SELECT window_start, pane_no, event_count,
       if(2 * epoch_us(fired_at) < (SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at))
                                    FROM event_arrivals), 'batch', 'stream') AS phase
FROM ({PANE_CHANGELOG_SQL})"""


def late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the events dropped for exceeding the allowed lateness."""
    return replay_arrivals(
        LateDropJob(spark, scratch_path(spark, "drops")), data_dir, "event_id"
    )


LATE_DROPS_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT arrival_id, event_id, {WINDOW_START}, event_time, {instant_sql("m")} AS max_event_time
FROM stream WHERE outcome = 'dropped'"""


def window_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest count of each fired window into a serving table."""
    job = LatestCountJob(spark, scratch_path(spark, "latest-counts"))
    return replay_arrivals(job, data_dir).drop("late_count")


WINDOW_UPSERT_JOB_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_BOUNDS}, max(event_count) AS event_count, count(*) AS firings FROM panes GROUP BY s, e"""


def guarded_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest window counts, quarantining future-dated events before they can advance the watermark."""
    job = GuardedCountJob(spark, scratch_path(spark, "guarded-counts"))
    return replay(job, ARRIVALS.read(spark, data_dir), "arrived_at").drop("firings")


GUARDED_WINDOW_STREAM_SQL = f"""
WITH {stream_sql(f"{TIMED_ARRIVALS} AND t <= a + 5 * {SECOND}", "a, arrival_id")}
SELECT {WINDOW_BOUNDS}, max(event_count) AS event_count, max(pane_no) AS late_count
FROM panes GROUP BY s, e"""


def distinct_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct events per window, to show how much duplicates inflate the count."""
    job = DistinctCountJob(spark, scratch_path(spark, "distinct-counts"))
    return replay_arrivals(job, data_dir, "event_id")


DISTINCT_EVENT_WINDOWS_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_START}, count(*) AS delivery_count,
       count(DISTINCT event_id) + count(*) FILTER (event_id IS NULL) AS event_count
FROM stream WHERE outcome <> 'dropped' AND final >= e + 5 * {SECOND} GROUP BY s"""


def window_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up window counts by minute, half hour and day, including late updates."""
    return replay_arrivals(RollupJob(spark, scratch_path(spark, "rollup")), data_dir)


WINDOW_ROLLUP_STREAM_SQL = f"""
WITH {ARRIVAL_STREAM},
latest AS (
    SELECT s, max(event_count) AS events, unnest([60, 1800, 86400])::BIGINT AS period_s
    FROM panes GROUP BY s)
SELECT period_s, {instant_sql(floor_sql("s", f"period_s * {SECOND}"))} AS period_start,
       count(*) AS window_count, sum(events)::BIGINT AS event_count, max(events) AS peak_count,
       {instant_sql("first(s ORDER BY events DESC, s)")} AS peak_window_start
FROM latest GROUP BY 1, 2"""


def hopping_30m_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in 30-minute hopping windows with a 5-minute slide."""
    return replay_arrivals(
        HoppingCountJob(spark, scratch_path(spark, "hopping")), data_dir
    )


HOPPING_30M_STREAM_SQL = f"""
WITH {ARRIVAL_STREAM},
hops AS (
    SELECT m, final, {floor_sql("t", f"5 * {MINUTE}")} - unnest(range(6)) * 5 * {MINUTE} AS s FROM stream)
SELECT {WINDOW_BOUNDS}, count(*) AS event_count
FROM (SELECT *, s + {HALF_HOUR} AS e FROM hops)
WHERE (m IS NULL OR m < e + 5 * {SECOND}) AND final >= e + 5 * {SECOND} GROUP BY s, e"""


def event_time_sort_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stream by event time, emitting each event when the watermark passes it."""
    job = EventTimeSortJob(spark, scratch_path(spark, "sorted"))
    return replay_arrivals(job, data_dir, "event_id")


EVENT_TIME_SORT_STREAM_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT arrival_id, event_id, event_time, row_number() OVER (ORDER BY t, n) - 1 AS release_pos
FROM stream WHERE (m IS NULL OR t >= m - 5 * {SECOND}) AND t < final - 5 * {SECOND}"""


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events by event time, with a 30-minute inactivity gap."""
    return replay_arrivals(
        SessionJob(spark, scratch_path(spark, "sessions")), data_dir, "user_id"
    )


USER_SESSIONS_STREAM_SQL = f"""
WITH {ARRIVAL_STREAM},
kept AS (
    SELECT user_id, t, final, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > {HALF_HOUR} AS gap
    FROM stream WHERE (m IS NULL OR t >= m - 5 * {SECOND}) AND user_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY t) AS nth FROM kept)
SELECT user_id, {instant_sql("min(t)")} AS first_time, {instant_sql("max(t)")} AS last_time,
       count(*) AS event_count
FROM numbered GROUP BY user_id, nth, final HAVING final > max(t) + {HALF_HOUR} + 5 * {SECOND}"""


# Spark's native watermark advances only between micro-batches. The two queries below run one micro-batch per
# hour of arrival time, regardless of table size, with window settings scaled to that interval.
TRIGGER_S = HOUR_S
TRIGGER_SETTINGS = WindowSettings(window_s=300, watermark_s=60, lateness_s=HOUR_S)

_TRIGGERED_STREAM = stream_sql(
    TIMED_ARRIVALS,
    floor_sql("a", f"{TRIGGER_S} * {SECOND}"),
    **asdict(TRIGGER_SETTINGS),
)


def _replay_by_trigger(
    job: TriggerCountJob | TriggerPaneJob, data_dir: str
) -> DataFrame:
    arrivals = ARRIVALS.read(job.spark, data_dir).select("arrived_at", "event_time")
    return replay_by_period(job, arrivals, "arrived_at", TRIGGER_S)


def trigger_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit closed five-minute windows using Spark's native watermark, which advances once per hourly micro-batch."""
    return _replay_by_trigger(
        TriggerCountJob(spark, scratch_path(spark, "trigger-counts"), TRIGGER_SETTINGS),
        data_dir,
    )


TRIGGER_WINDOW_COUNTS_SQL = f"""
WITH {_TRIGGERED_STREAM}
SELECT {WINDOW_BOUNDS}, event_count FROM panes WHERE pane_no = 0"""


def trigger_window_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit panes for five-minute windows with one hour of allowed lateness, using Spark's state store and timers."""
    return _replay_by_trigger(
        TriggerPaneJob(spark, scratch_path(spark, "trigger-panes"), TRIGGER_SETTINGS),
        data_dir,
    )


TRIGGER_WINDOW_PANES_SQL = f"""
WITH {_TRIGGERED_STREAM}
SELECT {WINDOW_BOUNDS}, pane, pane_no, event_count FROM panes"""
