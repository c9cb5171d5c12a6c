"""Jobs that append tumbling-window firings or dropped late events to output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from tidemark.functions.frames import create_empty_df
from tidemark.functions.instants import floor_timestamp
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.operators.lateness import classify_lateness
from tidemark.operators.panes import PANE_SCHEMA
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.clock import get_events_with_clock
from tidemark.streaming.job import BACKLOG, MicroBatch
from tidemark.streaming.ledger import Ledger, WindowJob


class PaneJob(WindowJob):
    """Appends every firing to the ``panes`` table. With no allowed lateness, each window fires exactly once."""

    schema = PANE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path, settings)
        self.panes = AppendTable(self.folder / "panes", self.schema)

    def process(self, batch: MicroBatch) -> None:
        batch.append(self.panes, self.post(batch, batch.rows).new_panes())

    def result(self) -> DataFrame:
        return self.panes.read()


class UserPaneJob(PaneJob):
    """Emits panes per user using a global event-time clock, so idle users' windows still fire."""

    keys = ("user_id",)
    schema = f"user_id string, {PANE_SCHEMA}"


class CatchUpPaneJob(PaneJob):
    """Tags each pane with the phase in which it fired: backlog catch-up or live streaming."""

    schema = f"{PANE_SCHEMA}, phase string"

    def process(self, batch: MicroBatch) -> None:
        panes = self.post(batch, batch.rows).new_panes()
        phase = "batch" if batch.label == BACKLOG else "stream"
        batch.append(self.panes, panes.withColumn("phase", lit(phase)))


class PeriodicPaneJob(PaneJob):
    """Emits panes using a watermark that advances once per second of arrival time rather than per event.

    A second can span batches, so its events advance the watermark only when a later second begins
    or the stream is marked as finished.
    """

    order = ("second",)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals).select(
            floor_timestamp("arrived_at", 1).alias("second"), "event_time"
        )

    def post(self, batch: MicroBatch, events: DataFrame) -> Ledger:
        second = col("second")
        previous_second = batch.values.get("second")
        initial_clock = when(second > batch.clock("second"), batch.clock()).otherwise(
            batch.clock("settled")
        )
        classified = classify_lateness(events, self.settings, self.order, initial_clock)

        current_second = batch.advance(batch.extent("second").last, "second")
        if batch.is_last or batch.values["second"] != previous_second:
            batch.advance(batch.values.get("clock"), "settled")
        completed_second_events = events.filter(second < current_second)
        [(max_completed_micros,)] = completed_second_events.agg(
            F.max(unix_micros("event_time"))
        ).collect()
        batch.advance(classified.latest)
        return Ledger.post(
            batch,
            classified,
            self.settings,
            batch.advance(max_completed_micros, "settled"),
        )

    def finish(self) -> None:
        """Advance the watermark one final time. Call after the query stops; it cannot be resumed afterwards."""
        self.write_last(
            create_empty_df(self.spark, "second timestamp, event_time timestamp")
        )


class LateDropJob(WindowJob):
    """Appends events that arrive after their window is purged to the ``dropped`` audit table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path, settings)
        self.dropped = AppendTable(
            self.folder / "dropped",
            "arrival_id long, event_id string, window_start timestamp, event_time timestamp, "
            "max_event_time timestamp",
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals).select(
            *ARRIVAL_ORDER, "event_id", "event_time"
        )

    def process(self, batch: MicroBatch) -> None:
        events = get_events_with_clock(batch).events.select("*", self.settings.start)
        dropped = events.filter(col("clock") >= self.settings.purge_time)
        batch.append(self.dropped, dropped.withColumnRenamed("clock", "max_event_time"))

    def result(self) -> DataFrame:
        return self.dropped.read()
