"""Global watermark tracing, watermark poisoning detection and adaptive watermark bounds."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    struct,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

from tidemark.distributed.running import Frame, running_max, with_running
from tidemark.functions.instants import (
    MICROS_PER_MILLI,
    MINUTE_S,
    floor_timestamp,
    millis_between,
    shift_timestamp,
)
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped, with_clock
from tidemark.settings import DEFAULT_SETTINGS, OptionError, WindowSettings

# How far a producer's clock may run ahead of the broker's before its events count as future-dated.
CLOCK_TOLERANCE_S = 5


def watermark_at(clock: Column | str, settings: WindowSettings) -> Column:
    """Return the watermark for event-time ``clock``: the last millisecond considered complete."""
    return shift_timestamp(
        floor_timestamp(clock, millis=1),
        -settings.watermark_s,
        micros=-MICROS_PER_MILLI,
    )


def is_future_dated(tolerance_s: int = CLOCK_TOLERANCE_S) -> Column:
    return col("event_time") > shift_timestamp("arrived_at", tolerance_s)


def trace(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the watermark after each arrival, how far it advanced and whether the event is behind it."""
    watermark = watermark_at("clock_after", settings)
    return with_clock(arrivals).select(
        "arrival_id",
        floor_timestamp("clock_after", millis=1).alias("max_event_time"),
        watermark.alias("watermark"),
        (unix_millis("clock_after") - unix_millis("clock")).alias("advance_ms"),
        (floor_timestamp("event_time", millis=1) <= watermark).alias(
            "behind_watermark"
        ),
    )


def find_watermark_poisoning_events(
    arrivals: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    tolerance_s: int = CLOCK_TOLERANCE_S,
) -> DataFrame:
    """Find future-dated events that advanced the clock, and count drops while each was the max event time.

    A drop counts as needless if the event arrived before its window's purge time in wall-clock terms.
    """
    advances_clock = ~col("clock").eqNullSafe(col("clock_after"))
    is_poisoning_event = advances_clock & is_future_dated(tolerance_s)
    is_dropped = col("clock") >= settings.purge_time
    poisoning_event_cols = (
        F.max(when(is_poisoning_event, col(name))).alias(name)
        for name in (*ARRIVAL_ORDER, "run_id")
    )
    return (
        with_clock(arrivals)
        .select("*", settings.start)
        .where(is_poisoning_event | is_dropped)
        .groupBy("clock_after")
        .agg(
            *poisoning_event_cols,
            count_if(is_dropped).alias("dropped_count"),
            count_if(is_dropped & (col("arrived_at") < settings.purge_time)).alias(
                "needless_count"
            ),
        )
        .where(isnotnull("arrival_id"))
        .select(
            "arrival_id",
            "run_id",
            col("clock_after").alias("event_time"),
            millis_between("arrived_at", "clock_after").alias("ahead_ms"),
            "dropped_count",
            "needless_count",
        )
    )


@dataclass(frozen=True)
class BoundPolicy:
    """Doubles the watermark bound after a minute with a high miss rate; reduces it by 25% after a low one."""

    initial_s: int = 5
    least_s: int = 1
    greatest_s: int = 300
    widen_above_percent: int = 10
    narrow_below_percent: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.least_s <= self.initial_s <= self.greatest_s:
            raise OptionError(f"need 1 <= least_s <= initial_s <= greatest_s: {self}")


def adaptive_bounds(
    arrivals: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    policy: BoundPolicy = BoundPolicy(),
) -> DataFrame:
    """Compute each minute's watermark bound under ``policy`` and count the events that miss their window.

    Each bound depends on the previous minute, so minutes must be processed sequentially. That step
    reads only one row per minute: events are pre-aggregated for all candidate bounds at once.
    """
    initial_s, min_bound_s, max_bound_s, widen_above, narrow_below = astuple(policy)

    def apply_policy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bound, watermark = initial_s, -np.inf
        for batch in batches:
            results = []
            for row in batch.itertuples():
                is_missed = (row.window_ends <= watermark) | (row.overruns >= bound)
                missed_count = row.always_missed + int(row.counts[is_missed].sum())
                results.append((row.minute, bound, row.event_count, missed_count))
                watermark = max(watermark, row.clock_after - bound)
                if 100 * missed_count > widen_above * row.event_count:
                    bound = min(2 * bound, max_bound_s)
                elif 100 * missed_count < narrow_below * row.event_count:
                    bound = max(3 * bound // 4, min_bound_s)
            yield pd.DataFrame(results)

    return (
        _minute_summaries(arrivals, settings, policy)
        .repartition(1)
        .sortWithinPartitions("minute")
        .mapInPandas(
            apply_policy,
            "minute_start long, bound_s long, event_count long, missed_count long",
        )
        .withColumn("minute_start", timestamp_seconds("minute_start"))
    )


def _minute_summaries(
    arrivals: DataFrame, settings: WindowSettings, policy: BoundPolicy
) -> DataFrame:
    """Per minute, count events missed under every bound and build a histogram of bound-dependent events.

    Times are in epoch seconds. An event's overrun is how far the event-time clock was past its
    window's end when it arrived.
    """
    preceding_aggs = {
        "clock": running_max("event_time", Frame.BEFORE),
        "previous_arrival": running_max("arrived_at", Frame.BEFORE),
    }
    events = with_running(
        filter_timestamped(arrivals),
        preceding_aggs,
        order=ARRIVAL_ORDER,
        row_count=arrivals.count(),
    )
    minute = floor_timestamp("arrived_at", MINUTE_S)
    window_end = unix_seconds(settings.end)
    overrun = unix_seconds("clock") - window_end
    depends_on_bound = overrun.between(policy.least_s, policy.greatest_s - 1)
    # A minute's bound applies after its first event, which is checked only against the previous watermark.
    effective_overrun = when(col("previous_arrival") >= minute, overrun).otherwise(0)
    bucket_counts = (
        events.select("*", settings.start)
        .groupBy(
            unix_seconds(minute).alias("minute"),
            when(depends_on_bound, window_end).alias("window_end"),
            when(depends_on_bound, effective_overrun).alias("overrun"),
        )
        .agg(
            count("*").alias("count"),
            count_if(overrun >= policy.greatest_s).alias("always_missed"),
            F.max(unix_seconds(greatest("clock", "event_time"))).alias("clock_after"),
        )
    )
    bucket = when(isnotnull("overrun"), struct("window_end", "overrun", "count"))
    summaries = bucket_counts.groupBy("minute").agg(
        F.sum("count").alias("event_count"),
        F.sum("always_missed").alias("always_missed"),
        F.max("clock_after").alias("clock_after"),
        collect_list(bucket).alias("cells"),
    )
    array_cols = {
        f"{name}s": col("cells")[name] for name in ("window_end", "overrun", "count")
    }
    return summaries.withColumns(array_cols).drop("cells")
