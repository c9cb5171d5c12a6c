"""Windowed counts using Spark's native watermark and state store.

The native watermark advances once per micro-batch, so an event is compared only with earlier *batches*,
and the result depends on the trigger interval. In exchange, each batch is read only once, which suits
short trigger intervals. Spark's watermark starts at the Unix epoch and drops earlier events, so these
jobs shift event times far into the future before applying it.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.distributed.staging import materialize, materialize_with_metrics
from tidemark.functions.instants import shift_timestamp
from tidemark.operators.clock import filter_timestamped
from tidemark.operators.panes import PANE_SCHEMA, explode_panes, pending_pane_count
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.job import StreamJob, format_batch_label

_OUTPUT_COLUMNS = (
    "start_s",
    "on_time_count",
    "late_count",
    "earlier_firings",
    "firings",
)
_STATE_COLUMNS = _OUTPUT_COLUMNS[1:-1]
# About 100,000 years.
_TIME_SHIFT_S = 3 * 10**12


class TriggerCountJob(StreamJob):
    """Appends each window to ``counts`` once, in the first batch whose watermark has passed it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path)
        self.settings = settings
        self.counts = AppendTable(
            self.folder / "counts",
            "window_start timestamp, window_end timestamp, event_count long",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        shift_s = _TIME_SHIFT_S - _TIME_SHIFT_S % self.settings.window_s
        return (
            filter_timestamped(events)
            .select(shift_timestamp("event_time", shift_s).alias("moved"))
            .withWatermark("moved", f"{self.settings.watermark_s} seconds")
            .groupBy(window("moved", f"{self.settings.window_s} seconds"))
            .agg(count("*").alias("event_count"))
            .withColumns(
                {
                    f"window_{bound}": shift_timestamp(f"window.{bound}", -shift_s)
                    for bound in ("start", "end")
                }
            )
        )

    def write(self, batch_df: DataFrame, number: int) -> None:
        # Materialize even if the batch was already written: Spark commits its state only if its rows are computed.
        self.counts.append(materialize(batch_df), format_batch_label(number))

    def result(self) -> DataFrame:
        return self.counts.read()


class TriggerPaneJob(StreamJob):
    """Appends on-time and late firings to ``panes``, using Spark's state store and event-time timeouts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path)
        self.settings = settings
        self.panes = AppendTable(self.folder / "panes", PANE_SCHEMA)

    def prepare(self, events: DataFrame) -> DataFrame:
        """Build the stateful query that tracks event counts and firings per window.

        Deadlines are whole seconds, so each second of event time is encoded as one watermark millisecond.
        This keeps the shifted timestamps within the range that pandas supports.
        """
        fire_s = self.settings.fire_after_s
        purge_s = self.settings.purge_after_s

        def preaggregate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = (
                    pa.table(batch)
                    .group_by("start_s")
                    .aggregate([("time_s", "count"), ("time_s", "max")])
                )
                yield from counts.rename_columns(
                    {"time_s_count": "arrived"}
                ).to_batches()

        def update_window(
            key: tuple[int], counts: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            start_s = int(key[0])
            new_event_count = sum(int(pdf["arrived"].sum()) for pdf in counts)
            on_time_count, late_count, earlier_firings = state.getOption or (0, 0, 0)
            age_s = state.getCurrentWatermarkMs() + purge_s - (start_s + _TIME_SHIFT_S)
            if age_s < fire_s:
                on_time_count += new_event_count
            elif age_s < purge_s:
                late_count += new_event_count
            firings = 0 if age_s < fire_s else min(on_time_count, 1) + late_count
            if age_s < purge_s:
                state.update((on_time_count, late_count, firings))
                # A timeout fires only once the watermark exceeds it, so set it one millisecond early.
                timeout_age_s = fire_s if age_s < fire_s else purge_s
                state.setTimeoutTimestamp(
                    state.getCurrentWatermarkMs() + timeout_age_s - age_s - 1
                )
            else:
                state.remove()
            if firings > earlier_firings:
                yield pd.DataFrame(
                    [(start_s, on_time_count, late_count, earlier_firings, firings)],
                    columns=_OUTPUT_COLUMNS,
                )

        # Spark drops rows behind its watermark. With this delay, it drops only events whose window is already purged.
        return (
            filter_timestamped(events)
            .select(
                unix_seconds(self.settings.start).alias("start_s"),
                unix_seconds("event_time").alias("time_s"),
            )
            .mapInArrow(
                preaggregate_counts, "start_s long, arrived long, time_s_max long"
            )
            .withColumn("moved", timestamp_millis(col("time_s_max") + _TIME_SHIFT_S))
            .withWatermark("moved", f"{purge_s} milliseconds")
            .groupBy("start_s")
            .applyInPandasWithState(
                update_window,
                ", ".join(f"{name} long" for name in _OUTPUT_COLUMNS),
                ", ".join(f"{name} long" for name in _STATE_COLUMNS),
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumn("window_start", timestamp_seconds("start_s"))
        )

    def write(self, batch_df: DataFrame, number: int) -> None:
        windows, _, pane_count = materialize_with_metrics(
            batch_df, pending_pane_count()
        )
        self.panes.append(
            explode_panes(windows, pane_count, self.settings),
            format_batch_label(number),
        )

    def result(self) -> DataFrame:
        return self.panes.read()
