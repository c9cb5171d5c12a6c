"""Compute panes, the successive results emitted for a window.

Pane 0 contains the window's on-time events and fires when the clock reaches its deadline. Pane ``k``
fires on the ``k``-th late event and contains one more event than the previous pane. A window whose
first event is late has no pane 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from tidemark.distributed.expand import replicate_rows
from tidemark.distributed.running import running_sum, with_running
from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.instants import millis_between
from tidemark.operators.clock import ARRIVAL_ORDER
from tidemark.operators.lateness import classify_lateness, outcome_counts
from tidemark.settings import DEFAULT_SETTINGS, DROPPED, LATE, ON_TIME, WindowSettings

PANE_SCHEMA = "window_start timestamp, window_end timestamp, pane string, pane_no long, event_count long"


def accepted_event_count() -> Column:
    """Return a window's latest count: its on-time plus late events."""
    return (col("on_time_count") + col("late_count")).alias("event_count")


def count_firings_at(clock: Column, settings: WindowSettings) -> Column:
    """Return the number of panes a window has fired as of ``clock``, given its outcome counts."""
    pane_count = least("on_time_count", lit(1)) + col("late_count")
    return when(clock >= settings.fire_time, pane_count).otherwise(0)


def pending_pane_count() -> Column:
    """Return an aggregate for the number of rows that ``explode_panes`` will produce."""
    return coalesce(F.sum(col("firings") - col("earlier_firings")), lit(0))


def explode_panes(
    windows: DataFrame,
    pane_count: int,
    settings: WindowSettings,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Explode each window into one row per firing after its ``earlier_firings``, ``pane_count`` rows in total."""
    pending = windows.withColumn("due", col("firings") - col("earlier_firings"))
    first_pane_no = col("earlier_firings") + (col("on_time_count") == 0).cast("long")
    numbered = replicate_rows(pending, "due", "nth", pane_count)
    return numbered.withColumn("pane_no", first_pane_no + col("nth")).select(
        *keys,
        "window_start",
        settings.end,
        when(col("pane_no") == 0, ON_TIME).otherwise(LATE).alias("pane"),
        "pane_no",
        (col("on_time_count") + col("pane_no")).alias("event_count"),
    )


def window_outcomes(
    events: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return each window's event counts by outcome and its ``firings`` at the end of the stream."""
    classified = classify_lateness(events, settings, order)
    counts = classified.events.groupBy("window_start").agg(*outcome_counts())
    return counts.withColumn(
        "firings", count_firings_at(classified.final_clock, settings)
    )


def panes(
    events: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return every pane fired when these events are processed as a stream."""
    windows = window_outcomes(events, settings, order).withColumn(
        "earlier_firings", lit(0)
    )
    windows, _, pane_count = materialize_with_metrics(windows, pending_pane_count())
    return explode_panes(windows, pane_count, settings)


def latest_panes(
    events: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest pane of each window, which is the final state a consumer of the pane log sees."""
    fired_windows = window_outcomes(events, settings).filter(col("firings") > 0)
    return fired_windows.select(
        "window_start",
        settings.end,
        col("late_count").alias("pane_no"),
        accepted_event_count(),
    )


def panes_with_triggering_arrivals(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every pane with the id (``fired_by``) and time (``fired_at``) of the arrival that triggered it."""
    outcome = col("outcome")
    trigger = when(outcome == ON_TIME, col("fired_by")).when(
        outcome == LATE, col("position")
    )
    # A window's on-time events share one trigger and collapse into one row, so only late events need numbering.
    firings, firing_count = materialize_with_metrics(
        classify_lateness(arrivals, settings)
        .events.filter(trigger.isNotNull())
        .groupBy(
            "window_start",
            outcome.alias("pane"),
            trigger["arrived_at"].alias("fired_at"),
            trigger["arrival_id"].alias("fired_by"),
        )
        .count()
    )
    running_totals = {
        "pane_no": running_sum((col("pane") == LATE).cast("long")),
        "event_count": running_sum("count"),
    }
    numbered = with_running(
        firings,
        running_totals,
        keys=["window_start"],
        order=["fired_at", "fired_by"],
        row_count=firing_count,
    )
    return numbered.select(
        "window_start", settings.end, "pane", *running_totals, "fired_by", "fired_at"
    )


def lifecycle(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return when each window was opened, first fired, last corrected and purged, in broker time."""
    arrived_at = col("arrived_at")
    is_late = col("outcome") == LATE
    fired_at = when(is_late, arrived_at).otherwise(col("fired_by.arrived_at"))
    return (
        classify_lateness(arrivals, settings)
        .events.filter(col("outcome") != DROPPED)
        .groupBy("window_start")
        .agg(
            F.min(arrived_at).alias("opened_at"),
            F.min(fired_at).alias("fired_at"),
            F.max(when(is_late, arrived_at)).alias("corrected_at"),
            F.min("purged_by.arrived_at").alias("purged_at"),
        )
        .withColumn("result_delay_ms", millis_between(settings.end, "fired_at"))
    )
