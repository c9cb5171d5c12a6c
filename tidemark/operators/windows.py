"""Tumbling event-time window counts that are independent of arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    timestamp_seconds,
    transform,
    when,
)

from tidemark.distributed.joins import GROUP_ROWS, join_group_aggregates
from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.frames import prevent_inlining, explode_variants
from tidemark.functions.instants import floor_div, floor_timestamp, period_number
from tidemark.operators.clock import filter_timestamped
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings


def tumbling_counts(
    events: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the events in each non-empty window, regardless of lateness."""
    counts = (
        filter_timestamped(events)
        .groupBy(settings.start)
        .agg(F.count("*").alias("event_count"))
    )
    return counts.select("window_start", settings.end, "event_count")


def get_retained_windows(
    events: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the windows still in state after ``events``, with the event time of each one's next status change."""
    counts = tumbling_counts(events, settings).withColumn(
        "clock", events.agg(F.max("event_time")).scalar()
    )
    is_open = col("clock") < settings.fire_time
    status_cols = {
        "status": when(is_open, "open").otherwise("accepting_late"),
        "changes_at": when(is_open, settings.fire_time).otherwise(settings.purge_time),
    }
    return (
        counts.filter(col("clock") < settings.purge_time)
        .withColumns(status_cols)
        .drop("clock")
    )


def type_breakdown(
    events: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count events and distinct users per window and event type, with each type's share of the window."""
    type_counts = (
        filter_timestamped(events)
        .groupBy(settings.start, "event_type")
        .agg(
            F.count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    share = col("event_count") / col("window_total")
    totals, window_count = materialize_with_metrics(
        _window_totals(events, settings).withColumn(GROUP_ROWS, col("window_total"))
    )
    counts_with_totals = join_group_aggregates(
        type_counts, totals, ["window_start"], window_count
    )
    return counts_with_totals.select(*type_counts.columns, share.alias("window_share"))


def top_users(
    events: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` users by event count in each window, breaking ties by ascending ``user_id``.

    Spark applies the rank limit before the shuffle, so each task emits only its local top N.
    """
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("event_count"), "user_id"
    )
    ranked_users = (
        filter_timestamped(events)
        .filter(isnotnull("user_id"))
        .groupBy(settings.start, "user_id")
        .agg(F.count("*").alias("event_count"))
        .withColumn("user_rank", row_number().over(rank_window))
        .filter(col("user_rank") <= top_n)
    )
    return ranked_users.join(_window_totals(events, settings), "window_start").select(
        "window_start",
        col("user_rank").cast("long"),
        "user_id",
        "event_count",
        "window_total",
    )


def _window_totals(events: DataFrame, settings: WindowSettings) -> DataFrame:
    return (
        filter_timestamped(events)
        .groupBy(settings.start)
        .agg(F.count("*").alias("window_total"))
    )


def dense_series(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return zero-filled counts by event time and arrival time for every window from first to last arrival."""
    window_s = settings.window_s
    window_assignments = explode_variants(
        {"window_start": floor_timestamp("event_time", window_s), "event_count": 1},
        {"window_start": floor_timestamp("arrived_at", window_s), "arrival_count": 1},
    )
    count_aggs = (F.sum(name).alias(name) for name in ("event_count", "arrival_count"))
    counts = (
        arrivals.select(window_assignments).groupBy("window_start").agg(*count_aggs)
    )
    window_index = when(
        col("arrival_count") > 0, period_number("window_start", window_s)
    )
    counts, _, start_index, stop_index = materialize_with_metrics(
        counts, F.min(window_index), F.max(window_index) + 1
    )

    window_indices = arrivals.sparkSession.range(start_index or 0, stop_index or 0)
    series = window_indices.select(
        timestamp_seconds(col("id") * window_s).alias("window_start")
    )
    return series.join(counts, "window_start", "left").fillna(0)


def count_anomalies(
    arrivals: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    lookback: int = 180,
    tolerance: int = 4,
) -> DataFrame:
    """Find windows whose count is an outlier against the median of the preceding ``lookback`` windows.

    An outlier deviates by more than ``tolerance`` times their median absolute deviation (at least 1).
    The series is partitioned into overlapping blocks so that each includes its lookback windows.
    """

    def median(counts: Column | str) -> Column:
        return get(sort_array(counts), (lookback - 1) // 2)

    window_index = period_number("window_start", settings.window_s)
    block_size = 8 * lookback
    primary_block = floor_div(window_index, block_size)
    lookback_window = (
        Window.partitionBy("block").orderBy("window_start").rowsBetween(-lookback, -1)
    )
    count = col("event_count")
    baseline = col("baseline")
    return (
        dense_series(filter_timestamped(arrivals), settings)
        .withColumn(
            "block",
            explode(
                sequence(primary_block, floor_div(window_index + lookback, block_size))
            ),
        )
        .withColumn("recent", collect_list(count).over(lookback_window))
        .filter((col("block") == primary_block) & (size("recent") == lookback))
        .withColumn("baseline", prevent_inlining(median("recent")))
        .withColumn(
            "spread", median(transform("recent", lambda x: F.abs(x - baseline)))
        )
        .filter(F.abs(count - baseline) > tolerance * greatest("spread", lit(1)))
        .withColumn("direction", when(count > baseline, "spike").otherwise("dip"))
        .select("window_start", "event_count", "baseline", "spread", "direction")
    )
