"""Maintain window count tables through full rebuilds from a topic, backfills or scheduled incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidemark.distributed.staging import spooled
from tidemark.functions.instants import (
    DAY_S,
    HOUR_S,
    MICROS_PER_SECOND,
    floor_timestamp,
    timestamp_literal,
    period_number,
)
from tidemark.jobs.rejects import quarantine_rejects
from tidemark.operators.clock import RECORD_ORDER, filter_timestamped
from tidemark.operators.codec import decode_and_deduplicate
from tidemark.operators.panes import accepted_event_count, window_outcomes
from tidemark.operators.windows import tumbling_counts
from tidemark.settings import (
    DEFAULT_SETTINGS,
    OptionError,
    WindowSettings,
    require_at_least,
)
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import AppendTable, MergeTable, SnapshotTable


def rebuild_from_topic(
    records: DataFrame, path: str, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay a topic dump as one batch, overwrite the ``counts`` table under ``path``, and return its contents.

    Invalid records are written to ``quarantine``. If the run fails, the existing table is left unchanged.
    """
    folder = Folder(records.sparkSession, path)
    table = SnapshotTable(
        folder / "counts",
        "window_start timestamp, window_end timestamp, event_count long, dropped_count long, fired boolean",
    )
    with spooled(decode_and_deduplicate(records, "event_time")) as decoded:
        windows = window_outcomes(
            quarantine_rejects(decoded, (folder / "quarantine").path),
            settings,
            RECORD_ORDER,
        )
        table.replace(
            windows.select(
                "*",
                settings.end,
                accepted_event_count(),
                (col("firings") > 0).alias("fired"),
            )
        )
    return table.read()


class BackfilledCounts:
    """Streaming window counts backfilled with the events the stream dropped. Merges are idempotent per label."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(
            Folder(spark, path),
            "window_start timestamp, streamed_count long, added_count long",
            rule={name: F.sum(name) for name in ("streamed_count", "added_count")},
            shard_by=period_number("window_start", DAY_S),
        )

    def store_streamed(self, counts: DataFrame, label: str = "streamed") -> None:
        """Store the stream's ``event_count`` per ``window_start``."""
        columns = {"streamed_count": col("event_count"), "added_count": lit(0)}
        self.table.merge(
            counts.filter(col("event_count") > 0).withColumns(columns), label
        )

    def merge_dropped(self, counts: DataFrame, label: str = "dropped") -> None:
        """Add the ``dropped_count`` per ``window_start`` to the stored counts."""
        columns = {"streamed_count": lit(0), "added_count": col("dropped_count")}
        self.table.merge(
            counts.filter(col("dropped_count") > 0).withColumns(columns), label
        )

    def read(self) -> DataFrame:
        streamed = col("streamed_count")
        added = col("added_count")
        action = (
            when(streamed == 0, "inserted")
            .when(added == 0, "unchanged")
            .otherwise("updated")
        )
        return self.table.read().withColumns(
            {"event_count": streamed + added, "merge_action": action}
        )


class IncrementalCounts:
    """Window counts updated incrementally, with one load per arrival-time period. Each arrival is counted once.

    Each load's delta is staged in ``additions`` and then merged, under a label that encodes the period and
    its row count. If a period gains rows after it was applied, because it was still open or data arrived
    late, the higher row count is detected and only the difference is merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        load_s: int = 3 * HOUR_S,
    ) -> None:
        require_at_least(1, load_s=load_s)
        self.settings, self.load_s = settings, load_s
        folder = Folder(spark, path)
        schema = "window_start timestamp, event_count long, loads long, first_load timestamp, last_load timestamp"
        self.additions = AppendTable(folder / "additions", schema)
        self.table = MergeTable(
            folder / "counts",
            schema,
            rule={
                "event_count": F.sum("event_count"),
                "loads": F.sum("loads"),
                "first_load": F.min("first_load"),
                "last_load": F.max("last_load"),
            },
            shard_by=period_number("window_start", DAY_S),
        )

    def applied_loads(self) -> dict[int, int]:
        """Return the number of rows applied for each period, keyed by period start in epoch seconds."""
        return dict(
            sorted(tuple(map(int, label.split("_"))) for label in self.table.labels())
        )

    def apply_load(self, arrivals: DataFrame, start_s: int) -> None:
        """Apply the unprocessed arrivals for the period that starts at epoch second ``start_s``."""
        if start_s % self.load_s:
            raise OptionError(
                f"no load of {self.load_s} s starts at epoch second {start_s}"
            )
        self.apply_pending(self._load(arrivals, start_s))

    def apply_pending(
        self,
        arrivals: DataFrame,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> None:
        """Apply every period whose row count exceeds the number of rows already applied.

        Finding these periods requires counting arrivals per period. ``since`` limits the scan to the period
        containing that time and later ones, and ``until`` to periods that have ended by that time.
        """
        self._merge_additions()
        period_index = period_number("arrived_at", self.load_s)
        candidates = filter_timestamped(arrivals)
        if since is not None:
            candidates = candidates.filter(
                col("arrived_at") >= floor_timestamp(lit(since), self.load_s)
            )
        if until is not None:
            candidates = candidates.filter(
                col("arrived_at") < floor_timestamp(lit(until), self.load_s)
            )
        applied_counts = self.applied_loads()
        for start_s, row_count in sorted(
            candidates.groupBy(period_index * self.load_s).count().collect()
        ):
            if row_count > applied_counts.get(start_s, 0):
                self.additions.append(
                    self._difference(arrivals, start_s), f"{start_s}_{row_count}"
                )
                self._merge_additions()

    def read(self) -> DataFrame:
        return self.table.read()

    def _load(self, arrivals: DataFrame, start_s: int) -> DataFrame:
        start, end = (
            timestamp_literal(s * MICROS_PER_SECOND)
            for s in (start_s, start_s + self.load_s)
        )
        return arrivals.filter((col("arrived_at") >= start) & (col("arrived_at") < end))

    def _difference(self, arrivals: DataFrame, start_s: int) -> DataFrame:
        """Compute the delta between a period's current window counts and its previous additions."""
        counts = tumbling_counts(self._load(arrivals, start_s), self.settings)
        changes = counts.select("window_start", "event_count", lit(1).alias("loads"))
        for label in self.additions.labels():
            if label.startswith(f"{start_s}_"):
                previous_delta = self.additions.read(label)
                changes = changes.union(
                    previous_delta.select(
                        "window_start", -col("event_count"), -col("loads")
                    )
                )
        delta = changes.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in ("event_count", "loads"))
        )
        load_timestamps = dict.fromkeys(
            ("first_load", "last_load"), timestamp_literal(start_s * MICROS_PER_SECOND)
        )
        return delta.filter(col("event_count") != 0).withColumns(load_timestamps)

    def _merge_additions(self) -> None:
        for label in sorted(set(self.additions.labels()) - set(self.table.labels())):
            self.table.merge(self.additions.read(label), label)
