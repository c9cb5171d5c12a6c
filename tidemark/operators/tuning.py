"""Tune the options of a windowed count against recorded traffic before running it."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from tidemark.distributed.joins import GROUP_ROWS, join_group_aggregates
from tidemark.distributed.running import Frame, running_count, running_sum, with_running
from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_timestamp,
    floor_to,
    shift_timestamp,
)
from tidemark.operators.clock import filter_timestamped, with_clock
from tidemark.operators.codec import filter_accepted
from tidemark.operators.lateness import classify_lateness, outcome_counts
from tidemark.settings import (
    DEFAULT_SETTINGS,
    OUTCOMES,
    WindowSettings,
    classify_outcome,
)

OPTIONS = tuple(asdict(DEFAULT_SETTINGS))


def validate_option_sets(option_sets: DataFrame) -> DataFrame:
    """Fill missing options with defaults and add a rejection ``reason`` for invalid sets."""
    reason = (
        when(col("window_s") < 1, "window_below_one_second")
        .when(col("watermark_s") < 0, "negative_watermark_bound")
        .when(col("lateness_s") < 0, "negative_lateness")
    )
    return option_sets.fillna(asdict(DEFAULT_SETTINGS)).withColumn("reason", reason)


def compare_option_sets(arrivals: DataFrame, option_sets: DataFrame) -> DataFrame:
    """Count on-time, late and dropped events, plus window firings, for each valid option set.

    The event-time clock is independent of the options, which are all whole seconds. Arrivals are
    therefore pre-aggregated once by event-time second and clock second, and every set is evaluated
    against those counts.
    """
    valid_sets = filter_accepted(validate_option_sets(option_sets)).select(
        "setting_id", *OPTIONS
    )
    set_count = valid_sets.count()
    trial_index_agg = {"trial": running_count(Frame.BEFORE)}
    trials = with_running(
        valid_sets, trial_index_agg, order=["setting_id"], row_count=set_count
    )

    event_time_s = unix_seconds("event_time")
    [(event_count, final_clock)] = arrivals.agg(
        count(event_time_s), F.max(event_time_s)
    ).collect()
    bucket_counts = (
        with_clock(arrivals, row_count=event_count)
        .groupBy(event_time_s.alias("second"), unix_seconds("clock").alias("clock"))
        .count()
        .withColumn("trial", explode(sequence(lit(0), lit(set_count - 1))))
    )
    fire_at = (
        floor_to(col("second"), col("window_s")) + col("window_s") + col("watermark_s")
    )
    overrun = col("clock") - col("fire_at")
    windows = (
        join_group_aggregates(
            bucket_counts, trials.withColumn(GROUP_ROWS, lit(1)), ["trial"], set_count
        )
        .withColumn("fire_at", fire_at)
        .withColumn(
            "outcome", classify_outcome(overrun >= 0, overrun >= col("lateness_s"))
        )
        .groupBy("setting_id", "fire_at")
        .agg(*outcome_counts(col("count")))
    )
    fires_on_time = (col("on_time_count") > 0) & (col("fire_at") <= lit(final_clock))
    totals = windows.groupBy("setting_id").agg(
        *(F.sum(f"{outcome}_count").alias(f"{outcome}_count") for outcome in OUTCOMES),
        (F.sum("late_count") + count_if(fires_on_time)).alias("firings"),
    )
    return valid_sets.join(totals, "setting_id", "left").fillna(0)


def recommend_watermark_bounds(
    arrivals: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    target_percents: Sequence[int] = (80, 90, 95, 99),
) -> DataFrame:
    """Find the smallest watermark bound that meets each target percentage of on-time events."""
    overrun = unix_seconds("clock") - unix_seconds(settings.end)
    required_bounds, row_count = materialize_with_metrics(
        with_clock(arrivals)
        .select("clock", settings.start)
        .groupBy(greatest(overrun + 1, lit(0)).alias("watermark_s"))
        .count()
    )
    running_aggs = {
        "on_time_count": running_sum("count"),
        "event_count": running_sum("count", Frame.WHOLE),
    }
    return (
        with_running(
            required_bounds, running_aggs, order=["watermark_s"], row_count=row_count
        )
        .withColumn("target_percent", _explode_literals(target_percents))
        .filter(
            col("on_time_count") * 100 >= col("target_percent") * col("event_count")
        )
        .groupBy("target_percent")
        .agg(*(F.min(name).alias(name) for name in ("watermark_s", *running_aggs)))
    )


def compare_update_periods(
    arrivals: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    periods_ms: Sequence[int] = (200, 1_000, 10_000, 60_000),
) -> DataFrame:
    """Count outcomes for each watermark update period, and how many differ from per-event updates."""
    period_start = floor_to(
        unix_micros("arrived_at"), col("period_ms") * MICROS_PER_MILLI
    )
    periodic_outcome = classify_outcome(
        unix_micros("fired_by.arrived_at") < period_start,
        unix_micros("purged_by.arrived_at") < period_start,
    )
    return (
        classify_lateness(arrivals, settings)
        .events.withColumn("period_ms", _explode_literals(periods_ms))
        .withColumns(
            {"outcome": periodic_outcome, "changed": periodic_outcome != col("outcome")}
        )
        .groupBy("period_ms")
        .agg(*outcome_counts(), count_if("changed").alias("changed_count"))
    )


def retention_profile(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the peak number of events and windows a window job retains in state per arrival minute.

    Neither count decreases between purges, so peaks occur just before a purge or at the end of a
    minute. Arrivals are pre-aggregated to those points.
    """
    last_purged = floor_timestamp(
        shift_timestamp("clock_after", -settings.purge_after_s), settings.window_s
    )
    retained_window_start = when(settings.start > last_purged, settings.start)
    time_keys = ["last_purged", "minute_start"]
    retained_counts = (
        with_clock(arrivals)
        .groupBy(
            last_purged.alias("last_purged"),
            floor_timestamp("arrived_at", MINUTE_S).alias("minute_start"),
            retained_window_start.alias("window_start"),
        )
        .agg(count(retained_window_start).alias("events"))
    )
    is_first = (
        row_number().over(Window.partitionBy("window_start").orderBy(*time_keys)) == 1
    )
    event_count = col("events")
    window_count = col("windows")
    deltas, row_count = materialize_with_metrics(
        retained_counts.withColumn(
            "windows", (is_first & (event_count > 0)).cast("long")
        )
        .select(
            explode_variants(
                {
                    **{name: col(name) for name in time_keys},
                    "events": event_count,
                    "windows": window_count,
                },
                # Purge rows have a null minute_start, so they sort before subsequent arrivals.
                {
                    "last_purged": col("window_start"),
                    "events": -event_count,
                    "windows": -window_count,
                },
            )
        )
        .groupBy(*time_keys)
        .agg(F.sum(event_count).alias("events"), F.sum(window_count).alias("windows"))
    )
    running_aggs = {
        "events": running_sum(event_count),
        "windows": running_sum(window_count),
    }
    return (
        with_running(deltas, running_aggs, order=time_keys, row_count=row_count)
        .filter(isnotnull("minute_start"))
        .groupBy("minute_start")
        .agg(
            F.max(event_count).alias("peak_events"),
            F.max(window_count).alias("peak_windows"),
        )
    )


def measure_completeness(
    arrivals: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    waits_s: Sequence[int] = (0, 1, 5, 10, 15, 30, 60, 300, 1_800),
) -> DataFrame:
    """Return the count and share of arrived events and complete windows for each wait after window end."""
    required_wait_micros = unix_micros("arrived_at") - unix_micros(settings.end)
    counts_by_wait = create_map(
        *(
            column
            for wait_s in waits_s
            for column in (
                lit(wait_s).cast("long"),
                count_if(required_wait_micros <= wait_s * MICROS_PER_SECOND),
            )
        )
    )
    windows = (
        filter_timestamped(arrivals)
        .select("arrived_at", settings.start)
        .groupBy("window_start")
        .agg(count("*").alias("events"), counts_by_wait.alias("in_after"))
        .select("events", explode("in_after").alias("wait_s", "arrived"))
    )
    arrived_count = F.sum("arrived")
    complete_count = count_if(col("arrived") == col("events"))
    return windows.groupBy("wait_s").agg(
        arrived_count.alias("events_in"),
        (arrived_count / F.sum("events")).alias("event_share"),
        complete_count.alias("complete_windows"),
        (complete_count / count("*")).alias("window_share"),
    )


def _explode_literals(values: Sequence[int]) -> Column:
    return explode(lit(list(values)).cast("array<long>"))
