"""Aggregations over an exact trailing 30-minute window."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.instants import to_utc_timestamp_ntz
from tidemark.operators import trailing, trailing_statistics
from tidemark.plans.sql import (
    ARRIVAL_STREAM,
    DELAY_MS,
    HALF_HOUR,
    MINUTE,
    SECOND,
    floor_sql,
    instant_sql,
    quantile_sql,
)
from tidemark.session import scratch_path
from tidemark.sources.replay import replay_arrivals
from tidemark.sources.tables import ARRIVALS, FOREIGN_EVENTS
from tidemark.streaming.trailing import TrailingCountJob, UserTrailingCountJob

_TRAILING = f"ORDER BY t RANGE BETWEEN {HALF_HOUR} PRECEDING AND CURRENT ROW"


def trailing_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user and global trailing 30-minute counts for each event."""
    return trailing.trailing_counts(ARRIVALS.read(spark, data_dir))


TRAILING_30M_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT arrival_id, count(*) OVER ({_TRAILING}) AS all_count, count(*) OVER own AS user_count,
       count(*) FILTER (event_type = 'click') OVER own AS user_clicks
FROM stream WINDOW own AS (PARTITION BY user_id {_TRAILING})"""


def trailing_30m_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On each arrival, count the events and clicks in the 30 minutes up to the maximum event time seen so far."""
    job = TrailingCountJob(spark, scratch_path(spark, "trailing-counts"))
    return replay_arrivals(job, data_dir, "event_type")


def trailing_30m_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each event's per-user trailing count once the watermark finalizes it."""
    job = UserTrailingCountJob(spark, scratch_path(spark, "user-trailing-counts"))
    return replay_arrivals(job, data_dir, "user_id")


TRAILING_30M_STREAM_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT arrival_id, user_id, event_time, count(*) OVER (PARTITION BY user_id {_TRAILING}) AS event_count
FROM stream WHERE (m IS NULL OR t >= m - 5 * {SECOND}) AND t < final - 5 * {SECOND}"""


def trailing_30m_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's per-user trailing count as of its arrival, and the number of late events it missed."""
    return trailing.trailing_counts_as_known(ARRIVALS.read(spark, data_dir))


TRAILING_30M_AS_KNOWN_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT arrival_id, len([other FOR other IN others IF other <= n]) AS known_count,
       len(others) - known_count AS missed_count
FROM (SELECT arrival_id, n, list(n) OVER (PARTITION BY user_id {_TRAILING}) AS others FROM stream)"""


def trailing_30m_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct user count over the trailing 30 minutes at each event time."""
    return trailing.trailing_distinct_users(ARRIVALS.read(spark, data_dir))


TRAILING_30M_DISTINCT_USERS_SQL = f"""
WITH {ARRIVAL_STREAM}
SELECT DISTINCT event_time, count(DISTINCT user_id) OVER ({_TRAILING}) AS user_count FROM stream"""


def trailing_30m_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-minute sum, mean, min, max and median of ``value`` at each event time."""
    events = FOREIGN_EVENTS.read(spark, data_dir).withColumnRenamed("ts", "event_time")
    statistics = trailing_statistics.trailing_statistics(events).withColumnRenamed(
        "event_time", "ts"
    )
    return statistics.withColumn("ts", to_utc_timestamp_ntz("ts"))


TRAILING_30M_VALUES_SQL = f"""
WITH measured AS (
    SELECT ts, epoch_us(ts) AS t, if(isfinite(value), value, NULL) AS v FROM events WHERE ts IS NOT NULL)
SELECT ts, count(*) OVER w AS event_count, sum(v) OVER w AS value_sum, avg(v) OVER w AS value_mean,
       min(v) OVER w AS value_min, max(v) OVER w AS value_max,
       list_sort(list(v) OVER w)[(count(v) OVER w + 1) // 2] AS value_median
FROM measured WINDOW w AS ({_TRAILING}) QUALIFY row_number() OVER (PARTITION BY t) = 1"""


def trailing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p95 and p99 delivery delay over the trailing 30 minutes, once per minute."""
    return trailing_statistics.trailing_delay_quantiles(ARRIVALS.read(spark, data_dir))


TRAILING_DELAY_QUANTILES_SQL = f"""
WITH {ARRIVAL_STREAM},
copies AS (SELECT {DELAY_MS} AS delay, {floor_sql("a", MINUTE)} AS own, unnest(range(1, 31)) AS age FROM stream)
SELECT {instant_sql(f"own + age * {MINUTE}")} AS mark_time, count(*) AS event_count,
       {quantile_sql("delay", 50)} AS p50_delay_ms, {quantile_sql("delay", 95)} AS p95_delay_ms,
       {quantile_sql("delay", 99)} AS p99_delay_ms
FROM copies GROUP BY 1 HAVING min(age) = 1"""


def trailing_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a user's trailing 30-minute count exceeds 30 events."""
    return trailing.rate_alerts(ARRIVALS.read(spark, data_dir))


TRAILING_RATE_ALERTS_SQL = f"""
WITH {ARRIVAL_STREAM},
loads AS (
    SELECT DISTINCT user_id, t, count(*) OVER (PARTITION BY user_id {_TRAILING}) AS events
    FROM stream WHERE user_id IS NOT NULL),
linked AS (
    SELECT *, lag(events) OVER w > 30 AND t - lag(t) OVER w <= {HALF_HOUR} AS goes_on
    FROM loads WINDOW w AS (PARTITION BY user_id ORDER BY t)),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY t) AS nth
    FROM linked WHERE events > 30)
SELECT user_id, {instant_sql("min(t)")} AS first_time, {instant_sql("max(t)")} AS last_time,
       max(events) AS peak_count, {instant_sql("first(t ORDER BY events DESC, t)")} AS peak_time
FROM numbered GROUP BY user_id, nth"""


def trailing_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each click to the same user's latest view in the preceding 30 minutes, if any."""
    return trailing.last_view_before_click(ARRIVALS.read(spark, data_dir))


TRAILING_LAST_VIEW_SQL = f"""
WITH {ARRIVAL_STREAM},
views AS (SELECT user_id, t, max(arrival_id) AS id FROM stream WHERE event_type = 'view' GROUP BY ALL)
SELECT arrival_id, if(click.t - views.t <= {HALF_HOUR}, id, NULL) AS view_arrival_id,
       if(view_arrival_id IS NULL, NULL, (click.t - views.t) // 1000) AS gap_ms
FROM (FROM stream WHERE event_type = 'click') click
ASOF LEFT JOIN views ON click.user_id = views.user_id AND click.t >= views.t"""


def hopping_vs_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of 30-minute hopping windows with a 5-minute slide against the exact trailing count."""
    return trailing.hopping_error(ARRIVALS.read(spark, data_dir))


HOPPING_VS_TRAILING_SQL = f"""
WITH {ARRIVAL_STREAM},
errors AS (
    SELECT t, count(*) OVER (ORDER BY {floor_sql("t", f"5 * {MINUTE}")}
                             RANGE BETWEEN {HALF_HOUR} PRECEDING AND 1 PRECEDING)
              - count(*) OVER ({_TRAILING}) AS error
    FROM stream)
SELECT {instant_sql(floor_sql("t", f"60 * {MINUTE}"))} AS hour_start, count(*) AS event_count,
       avg(abs(error)) AS mean_abs_error, min(error) AS min_error, max(error) AS max_error
FROM errors GROUP BY 1"""
