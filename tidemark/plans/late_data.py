"""Window firings, late updates and dropped events, recomputed in batch from recorded arrivals."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.staging import materialize
from tidemark.functions.instants import to_utc_timestamp_ntz
from tidemark.jobs.window_tables import BackfilledCounts
from tidemark.operators import panes
from tidemark.operators.producer import with_simulated_arrivals
from tidemark.plans.sql import (
    ARRIVAL_STREAM,
    SECOND,
    WINDOW_BOUNDS,
    WINDOW_START,
    floor_sql,
    instant_sql,
    stream_sql,
)
from tidemark.session import scratch_path
from tidemark.settings import WindowSettings
from tidemark.sources.tables import ARRIVALS, FOREIGN_EVENTS

DRILL_SETTINGS = WindowSettings(window_s=1_800, watermark_s=900, lateness_s=1_800)

_LEADERS = "leaders AS (SELECT t, a, arrival_id FROM stream WHERE m IS NULL OR t > m)"


def pane_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window firing with the arrival that triggered it."""
    return panes.panes_with_triggering_arrivals(ARRIVALS.read(spark, data_dir))


PANE_CHANGELOG_SQL = f"""
WITH {ARRIVAL_STREAM}, {_LEADERS},
causes AS (
    SELECT s, 0 AS pane_no, arrival_id, a FROM tally ASOF JOIN leaders ON e + 5 * {SECOND} <= t
    UNION ALL
    SELECT s, row_number() OVER (PARTITION BY s ORDER BY n), arrival_id, a
    FROM stream WHERE outcome = 'late')
SELECT {WINDOW_BOUNDS}, pane, pane_no, event_count, arrival_id AS fired_by,
       {instant_sql("a")} AS fired_at
FROM panes JOIN causes USING (s, pane_no)"""


def window_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's latest pane, which holds the final count seen by a changelog consumer."""
    return panes.latest_panes(ARRIVALS.read(spark, data_dir))


WINDOW_LATEST_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_BOUNDS}, late_count AS pane_no, on_time_count + late_count AS event_count
FROM tally WHERE closed AND on_time_count + late_count > 0"""


def window_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each window was opened, fired, last corrected and purged."""
    return panes.lifecycle(ARRIVALS.read(spark, data_dir))


WINDOW_LIFECYCLE_SQL = f"""
WITH {ARRIVAL_STREAM}, {_LEADERS},
own AS (
    SELECT s, e, min(a) AS opened, arg_min(outcome, n) AS first_outcome,
           max(a) FILTER (outcome = 'late') AS corrected
    FROM stream GROUP BY s, e HAVING bool_or(outcome <> 'dropped')),
moments AS (
    SELECT own.*, if(first_outcome = 'late', opened, firing.a) AS fired, purge.a AS purged
    FROM own ASOF LEFT JOIN leaders firing ON e + 5 * {SECOND} <= firing.t
             ASOF LEFT JOIN leaders purge ON e + 10 * {SECOND} <= purge.t)
SELECT {WINDOW_START}, {instant_sql("opened")} AS opened_at, {instant_sql("fired")} AS fired_at,
       {instant_sql("corrected")} AS corrected_at, {instant_sql("purged")} AS purged_at,
       {floor_sql("fired - e", "1000")} // 1000 AS result_delay_ms
FROM moments"""


def late_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored window counts by merging in the events that the stream dropped."""
    outcomes = materialize(panes.window_outcomes(ARRIVALS.read(spark, data_dir)))
    counts_table = BackfilledCounts(spark, scratch_path(spark, "backfilled-counts"))
    counts_table.store_streamed(
        outcomes.select("window_start", panes.accepted_event_count())
    )
    counts_table.merge_dropped(outcomes.select("window_start", "dropped_count"))
    return counts_table.read()


LATE_BACKFILL_MERGE_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT {WINDOW_START}, on_time_count + late_count AS streamed_count, dropped_count AS added_count,
       streamed_count + added_count AS event_count,
       CASE WHEN streamed_count = 0 THEN 'inserted' WHEN added_count = 0 THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM tally"""


def late_drill_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate late data by delaying a fixed subset of in-order events, and return the resulting panes."""
    events = FOREIGN_EVENTS.read(spark, data_dir).withColumnRenamed("ts", "event_time")
    panes_df = panes.panes(
        with_simulated_arrivals(events), DRILL_SETTINGS, ["arrived_at", "event_id"]
    )
    return panes_df.withColumns(
        {name: to_utc_timestamp_ntz(name) for name in ("window_start", "window_end")}
    )


_DELAYED_EVENTS = f"""
    SELECT event_id, epoch_us(ts) AS t,
           t + CASE (event_id % 8 + 8) % 8 WHEN 7 THEN 2400 WHEN 3 THEN 3900 ELSE 0 END * {SECOND} AS a
    FROM events WHERE ts IS NOT NULL"""
LATE_DRILL_PANES_SQL = f"""
WITH {stream_sql(_DELAYED_EVENTS, "a, event_id", 1800, 900, 1800)}
SELECT make_timestamp(s) AS window_start, make_timestamp(e) AS window_end, pane, pane_no, event_count
FROM panes"""
