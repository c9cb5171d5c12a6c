"""Shared state for tumbling-window jobs: three counts per window, retained until it is purged."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidemark.distributed.staging import materialize, materialize_with_metrics
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.operators.lateness import TimestampedEvents, classify_lateness
from tidemark.operators.panes import count_firings_at, explode_panes, pending_pane_count
from tidemark.settings import DEFAULT_SETTINGS, DROPPED, LATE, ON_TIME, WindowSettings
from tidemark.streaming.job import MicroBatch, StatefulJob

_COUNT_COLUMNS = ("on_time_count", "late_count", "earlier_firings")


@dataclass(frozen=True)
class Ledger:
    """Cumulative counts for the windows that a batch loaded from state or added events to.

    ``earlier_firings`` and ``firings`` are a window's firing counts before and after the batch.
    ``events`` contains only the current batch's events, each with its ``outcome``.
    """

    windows: DataFrame
    events: DataFrame
    pane_count: int
    settings: WindowSettings
    keys: Sequence[str]

    @classmethod
    def post(
        cls,
        batch: MicroBatch,
        classified: TimestampedEvents,
        settings: WindowSettings,
        clock: Column,
        keys: Sequence[str] = (),
    ) -> "Ledger":
        """Merge classified events into the window state and purge windows expired as of ``clock``."""
        outcome = col("outcome")
        group_keys = [*keys, "window_start"]
        increments = classified.events.filter(outcome != DROPPED).select(
            *group_keys,
            (outcome == ON_TIME).cast("long").alias("on_time_count"),
            (outcome == LATE).cast("long").alias("late_count"),
            lit(0).cast("long").alias("earlier_firings"),
        )
        windows = (
            batch.plus_held("windows", increments)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("firings", count_firings_at(clock, settings))
        )
        windows, _, pane_count = materialize_with_metrics(
            windows, pending_pane_count(), store=batch.spool if keys else materialize
        )
        retained_windows = windows.filter(
            clock.isNull() | (clock < settings.purge_time)
        )
        batch.hold(
            "windows",
            retained_windows.withColumn("earlier_firings", col("firings")).drop(
                "firings"
            ),
        )
        return cls(windows, classified.events, pane_count, settings, keys)

    def newly_fired(self) -> DataFrame:
        """Return the windows that fired in this batch, including repeat firings."""
        return self.windows.filter(col("firings") > col("earlier_firings"))

    def new_panes(self) -> DataFrame:
        """Return one row per firing in this batch."""
        return explode_panes(self.windows, self.pane_count, self.settings, self.keys)


class WindowJob(StatefulJob):
    """Base class for tumbling-window jobs over a stream of arrivals, optionally grouped by ``keys``."""

    keys: Sequence[str] = ()
    order: Sequence[str] = ARRIVAL_ORDER

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        *other_options: object
    ) -> None:
        super().__init__(
            spark, path, (settings, *other_options) if other_options else settings
        )
        self.settings = settings

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals).select(
            *self.order, *self.keys, "event_time"
        )

    def post(self, batch: MicroBatch, events: DataFrame) -> Ledger:
        """Classify each event against the clock set by all preceding events, then update window state."""
        classified = classify_lateness(events, self.settings, self.order, batch.clock())
        return Ledger.post(
            batch,
            classified,
            self.settings,
            batch.advance(classified.latest),
            self.keys,
        )
