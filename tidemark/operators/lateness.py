"""Classify each event as on time, late or dropped, without sorting the events.

An event is late if its window has fired, and dropped if its window has been purged. Each happens at
one stream *position*: the first event whose time reaches the corresponding deadline. Those positions
are computed from a table with a few rows per window, regardless of the number of events. They are
then joined back to the events for comparison, so the events are scanned twice but not shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_micros, when

from tidemark.distributed.joins import GROUP_ROWS, join_group_aggregates
from tidemark.distributed.running import Frame, running_min, with_running
from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import (
    floor_timestamp,
    timestamp_literal,
    shift_timestamp,
)
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.settings import (
    DEFAULT_SETTINGS,
    OUTCOMES,
    WindowSettings,
    classify_outcome,
)


@dataclass(frozen=True)
class TimestampedEvents:
    """Timestamped events with their row count and maximum event time in epoch microseconds."""

    events: DataFrame
    event_count: int
    latest: int | None

    @property
    def final_clock(self) -> Column:
        return timestamp_literal(self.latest)


def with_deadlines(
    events: DataFrame, order: Sequence[str], window_s: int, deadlines: Mapping[str, int]
) -> TimestampedEvents:
    """Add ``position``, ``window_start`` and one column per deadline to each timestamped event.

    A position is a struct of the ``order`` columns. ``deadlines`` maps a column name to an offset in
    seconds from the window start. That column holds the first position whose event time reached the
    deadline, or null if none did.
    """
    events = filter_timestamped(events).withColumns(
        {
            "position": struct(*order),
            "window_start": floor_timestamp("event_time", window_s),
        }
    )
    # Each deadline offset is a whole number of windows plus a remainder.
    remainders_s = sorted(
        {0, *(offset_s % window_s for offset_s in deadlines.values())}
    )
    first_positions = (
        F.min(
            when(
                col("event_time") >= shift_timestamp("window_start", remainder),
                col("position"),
            )
        ).alias(f"from_{remainder}")
        for remainder in remainders_s
    )
    max_event_time = F.max(unix_micros("event_time")).alias("latest")
    window_stats = events.groupBy("window_start").agg(
        count("*").alias(GROUP_ROWS), max_event_time, *first_positions
    )

    # Assign each position to the last window whose deadline it reaches; it also applies to all earlier windows.
    variants = [{name: col(name) for name in ("window_start", GROUP_ROWS, "latest")}]
    for name, offset_s in deadlines.items():
        for remainder in sorted({0, offset_s % window_s}):
            last_reached_window = floor_timestamp(
                shift_timestamp("window_start", remainder - offset_s), window_s
            )
            variants.append(
                {"window_start": last_reached_window, name: col(f"from_{remainder}")}
            )
    metrics = F.sum(GROUP_ROWS).alias(GROUP_ROWS), F.max("latest").alias("latest")
    min_positions = (F.min(name).alias(name) for name in deadlines)
    triggers = (
        window_stats.select(explode_variants(*variants))
        .groupBy("window_start")
        .agg(*metrics, *min_positions)
    )
    triggers, window_count, event_count, final_clock = materialize_with_metrics(
        triggers, *metrics
    )

    windows = with_running(
        triggers.drop("latest"),
        {name: running_min(name, Frame.FROM_HERE) for name in deadlines},
        order=["window_start"],
        row_count=window_count,
    )
    events = join_group_aggregates(events, windows, ["window_start"], window_count)
    return TimestampedEvents(events, event_count or 0, final_clock)


def has_passed(
    deadline_col: str, deadline_time: Column, initial_clock: Column | None = None
) -> Column:
    """Return whether a deadline passed before this row, either earlier in the batch or before the batch.

    ``deadline_time`` is the deadline in event time. ``initial_clock`` is the clock before this batch.
    """
    passed_in_batch = col(deadline_col) < col("position")
    return coalesce(
        (
            passed_in_batch
            if initial_clock is None
            else passed_in_batch | (initial_clock >= deadline_time)
        ),
        lit(False),
    )


def classify_lateness(
    events: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    order: Sequence[str] = ARRIVAL_ORDER,
    initial_clock: Column | None = None,
) -> TimestampedEvents:
    """Add ``window_start`` and ``outcome`` to each timestamped event, processing events in ``order``.

    Events that tie on ``order`` do not affect each other. Also adds the window's ``fired_by`` and
    ``purged_by`` positions. ``initial_clock`` is the event-time clock carried over from earlier batches.
    """
    deadlines = {"fired_by": settings.fire_after_s, "purged_by": settings.purge_after_s}
    timestamped = with_deadlines(events, order, settings.window_s, deadlines)
    outcome = classify_outcome(
        has_passed("fired_by", settings.fire_time, initial_clock),
        has_passed("purged_by", settings.purge_time, initial_clock),
    )
    return replace(
        timestamped, events=timestamped.events.withColumn("outcome", outcome)
    )


def outcome_counts(weight: Column | int = 1) -> list[Column]:
    """Return the ``on_time_count``, ``late_count`` and ``dropped_count`` aggregates over ``outcome``."""
    outcome = col("outcome")
    return [
        F.sum(when(outcome == name, weight).otherwise(0)).alias(f"{name}_count")
        for name in OUTCOMES
    ]
