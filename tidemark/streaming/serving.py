"""Jobs that upsert into a serving table each time a window fires.

A window's counts never decrease, so the tables keep the maximum count on merge. A duplicate or stale
firing therefore never overwrites a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import (
    DAY_S,
    HALF_HOUR_S,
    MINUTE_S,
    floor_timestamp,
    period_number,
)
from tidemark.operators.clock import filter_timestamped
from tidemark.operators.panes import accepted_event_count
from tidemark.operators.watermarks import CLOCK_TOLERANCE_S, is_future_dated
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings
from tidemark.sinks.tables import AppendTable, MergeTable
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.job import MicroBatch
from tidemark.streaming.ledger import WindowJob


class LatestCountJob(WindowJob):
    """Upserts the latest count for each fired window into the ``counts`` table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        *other_options: object
    ) -> None:
        super().__init__(spark, path, settings, *other_options)
        self.counts = MergeTable(
            self.folder / "counts",
            "window_start timestamp, window_end timestamp, event_count long, late_count long, "
            "firings long",
            rule={
                name: F.max(name) for name in ("event_count", "late_count", "firings")
            },
            shard_by=period_number("window_start", DAY_S),
        )

    def process(self, batch: MicroBatch) -> None:
        self.upsert(batch, batch.rows)

    def upsert(self, batch: MicroBatch, events: DataFrame) -> None:
        fired_windows = self.post(batch, events).newly_fired()
        batch.merge(
            self.counts,
            fired_windows.select("*", self.settings.end, accepted_event_count()),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class GuardedCountJob(LatestCountJob):
    """Upserts the latest counts, routing future-dated events to ``quarantine`` so they cannot advance the clock."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        tolerance_s: int = CLOCK_TOLERANCE_S,
    ) -> None:
        super().__init__(spark, path, settings, tolerance_s)
        self.tolerance_s = tolerance_s
        self.quarantine = AppendTable(self.folder / "quarantine", ARRIVALS.schema)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals)

    def process(self, batch: MicroBatch) -> None:
        should_quarantine = is_future_dated(self.tolerance_s)
        batch.append(self.quarantine, batch.rows.filter(should_quarantine))
        self.upsert(batch, batch.rows.filter(~should_quarantine))


class DistinctCountJob(WindowJob):
    """Upserts each fired window's delivery count and distinct event count into the ``counts`` table.

    State holds one row per window and event ID and is evicted when the window is purged. Events
    without an ID cannot be deduplicated, so each delivery counts as a distinct event.
    """

    keys = ("event_id",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path, settings)
        self.counts = MergeTable(
            self.folder / "counts",
            "window_start timestamp, delivery_count long, event_count long",
            rule={name: F.max(name) for name in ("delivery_count", "event_count")},
            shard_by=period_number("window_start", DAY_S),
        )

    def process(self, batch: MicroBatch) -> None:
        counts_by_event_id = self.post(batch, batch.rows).windows.filter(
            col("firings") > 0
        )
        counts = counts_by_event_id.groupBy("window_start").agg(
            F.sum(accepted_event_count()).alias("delivery_count"),
            F.sum(when(isnull("event_id"), accepted_event_count()).otherwise(1)).alias(
                "event_count"
            ),
        )
        batch.merge(self.counts, counts)

    def result(self) -> DataFrame:
        return self.counts.read()


class RollupJob(WindowJob):
    """Rolls up fired windows by minute, half hour and day into the ``totals`` table.

    A correction adds only the delta since the window's previous firing, which avoids double counting.
    """

    periods_s = (MINUTE_S, HALF_HOUR_S, DAY_S)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path, settings)
        peak = F.min(struct(-col("peak_count"), "peak_window_start"))
        self.totals = MergeTable(
            self.folder / "totals",
            "period_s long, period_start timestamp, window_count long, event_count long, "
            "peak_count long, peak_window_start timestamp",
            rule={
                "window_count": F.sum("window_count"),
                "event_count": F.sum("event_count"),
                "peak_count": F.max("peak_count"),
                "peak_window_start": peak["peak_window_start"],
            },
            shard_by=period_number("period_start", DAY_S),
        )

    def process(self, batch: MicroBatch) -> None:
        is_first_firing = col("earlier_firings") == 0
        count_delta = when(is_first_firing, accepted_event_count()).otherwise(
            col("firings") - col("earlier_firings")
        )
        periods = (
            {
                "period_s": period_s,
                "period_start": floor_timestamp("window_start", period_s),
            }
            for period_s in self.periods_s
        )
        fired_windows = self.post(batch, batch.rows).newly_fired()
        updates = fired_windows.select(
            explode_variants(*periods),
            is_first_firing.cast("long").alias("window_count"),
            count_delta.alias("event_count"),
            accepted_event_count().alias("peak_count"),
            col("window_start").alias("peak_window_start"),
        )
        batch.merge(self.totals, updates)

    def result(self) -> DataFrame:
        return self.totals.read()
