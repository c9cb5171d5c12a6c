"""Per-partition watermarks for a parallel reader, where the slowest partition sets the overall watermark."""

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    least,
    struct,
    timestamp_seconds,
    unix_micros,
)

from tidemark.distributed.intervals import UNBOUNDED_END, aggregate_covering
from tidemark.distributed.joins import GROUP_ROWS, join_group_aggregates
from tidemark.distributed.running import Frame, running_max, running_min, with_running
from tidemark.distributed.staging import materialize, materialize_with_metrics
from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import (
    floor_timestamp,
    timestamp_literal,
    period_number,
    shift_timestamp,
)
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.operators.lateness import outcome_counts
from tidemark.operators.watermarks import watermark_at
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings, classify_outcome


def slowest_partition_counts(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count outcomes per window, treating a deadline as passed only once every partition has reached it."""
    deadlines = {"fired_by": settings.fire_after_s, "purged_by": settings.purge_after_s}
    window_s = settings.window_s
    events = filter_timestamped(arrivals).select(
        "*", struct(*ARRIVAL_ORDER).alias("position"), settings.start
    )
    tick = floor_timestamp("event_time", gcd(window_s, *deadlines.values())).alias(
        "tick"
    )
    ticks = materialize(
        events.groupBy("partition_id", tick).agg(
            F.min("position").alias("first"), count("*").alias(GROUP_ROWS)
        )
    )
    [(tick_count, min_final_tick)] = (
        ticks.groupBy("partition_id")
        .agg(count("*").alias("ticks"), F.max("tick").alias("last_tick"))
        .agg(F.sum("ticks"), F.min(unix_micros("last_tick")))
        .collect()
    )

    # A deadline after a partition's previous tick cannot pass until that partition reaches the current tick.
    # Assign that position to the first affected window; it also applies to all later windows.
    partition_progress = with_running(
        ticks,
        {
            "reached": running_min("first", Frame.FROM_HERE),
            "previous": running_max("tick", Frame.BEFORE),
        },
        keys=["partition_id"],
        order=["tick"],
        row_count=tick_count or 0,
    )
    count_variant = {
        "window_start": floor_timestamp("tick", window_s),
        GROUP_ROWS: col(GROUP_ROWS),
    }
    deadline_variants = (
        {
            "window_start": floor_timestamp(
                shift_timestamp("previous", window_s - offset_s), window_s
            ),
            name: col("reached"),
        }
        for name, offset_s in deadlines.items()
    )
    triggers, window_count = materialize_with_metrics(
        partition_progress.select(explode_variants(count_variant, *deadline_variants))
        .groupBy("window_start")
        .agg(
            F.sum(GROUP_ROWS).alias(GROUP_ROWS),
            *(F.max(name).alias(name) for name in deadlines)
        )
    )
    max_positions = {name: running_max(name) for name in deadlines}
    windows = with_running(
        triggers, max_positions, order=["window_start"], row_count=window_count
    )

    is_closed = timestamp_literal(min_final_tick) >= settings.fire_time
    outcome = classify_outcome(
        is_closed & (col("fired_by") < col("position")),
        (timestamp_literal(min_final_tick) >= settings.purge_time)
        & (col("purged_by") < col("position")),
    )
    return (
        join_group_aggregates(events, windows, ["window_start"], window_count)
        .withColumn("outcome", outcome)
        .groupBy("window_start")
        .agg(*outcome_counts())
        .withColumn("closed", is_closed)
    )


def idle_partitions(
    arrivals: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    period_s: int = 10,
    idle_after_periods: int = 6,
) -> DataFrame:
    """Return the slowest partition and the watermark with and without idle partitions, at the end of
    each period with arrivals. A partition is idle after ``idle_after_periods`` without arrivals.
    """
    # This window has at most one row per partition and period, regardless of event volume.
    partition_window = Window.partitionBy("partition_id").orderBy("point")
    period_stats = (
        filter_timestamped(arrivals)
        .groupBy(
            "partition_id", (period_number("arrived_at", period_s) + 1).alias("point")
        )
        .agg(F.max("event_time").alias("latest"))
    )
    partition_watermark = struct(
        watermark_at(F.max("latest").over(partition_window), settings).alias(
            "watermark"
        ),
        "partition_id",
    )
    idle_from = least(col("point") + idle_after_periods, "next_point")
    intervals = period_stats.select(
        "point",
        partition_watermark.alias("known"),
        lead("point", default=UNBOUNDED_END).over(partition_window).alias("next_point"),
    ).select(
        "known",
        explode_variants(
            {
                "start": col("point"),
                "stop": idle_from,
                "idle": 0,
                "active": col("known.watermark"),
            },
            {"start": idle_from, "stop": col("next_point"), "idle": 1},
        ),
    )
    aggregates = {"idle": F.sum, "known": F.min, "active": F.min}
    marks, mark_count = materialize_with_metrics(
        aggregate_covering(
            intervals, period_stats.select("point").distinct(), aggregates
        )
    )
    marks = with_running(
        marks,
        {"active_watermark": running_max("active")},
        order=["point"],
        row_count=mark_count,
    )
    return marks.select(
        timestamp_seconds(col("point") * period_s).alias("mark_time"),
        col("idle").alias("idle_partitions"),
        col("known.watermark").alias("held_watermark"),
        col("known.partition_id").alias("slowest_partition_id"),
        "active_watermark",
    )
