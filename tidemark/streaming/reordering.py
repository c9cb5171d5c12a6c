"""Jobs that buffer events until the watermark passes, then process them in event-time order.

Events that lag the clock by more than the watermark delay are discarded. No new events are accepted
behind the watermark, so all data before it is final.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from tidemark.distributed.running import Frame, running_count, with_running
from tidemark.functions.instants import HALF_HOUR_S, floor_timestamp, shift_timestamp
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.settings import DEFAULT_SETTINGS, require_at_least
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.clock import get_events_with_clock, is_behind_watermark
from tidemark.streaming.job import MicroBatch, StatefulJob


class EventTimeSortJob(StatefulJob):
    """Appends events to ``released``, numbered in event-time order, and late events to ``discarded``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        watermark_s: int = DEFAULT_SETTINGS.watermark_s,
    ) -> None:
        super().__init__(spark, path, watermark_s)
        require_at_least(0, watermark_s=watermark_s)
        self.watermark_s = watermark_s
        event_schema = "arrival_id long, event_id string, event_time timestamp"
        self.released = AppendTable(
            self.folder / "released", f"{event_schema}, release_pos long"
        )
        self.discarded = AppendTable(
            self.folder / "discarded", f"{event_schema}, clock timestamp"
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals).select(
            *ARRIVAL_ORDER, "event_id", "event_time"
        )

    def process(self, batch: MicroBatch) -> None:
        events = batch.spool(get_events_with_clock(batch).events)
        is_discarded = is_behind_watermark(self.watermark_s)
        batch.append(self.discarded, events.filter(is_discarded))

        buffered_events = batch.plus_held(
            "waiting", events.filter(~is_discarded).select(*batch.rows.columns)
        )
        is_ready = col("event_time") < shift_timestamp(batch.clock(), -self.watermark_s)
        batch.hold("waiting", buffered_events.filter(~is_ready))

        ready_events = buffered_events.filter(is_ready)
        release_offset = batch.values.get("released", 0)
        ready_count = ready_events.count()
        ranked = with_running(
            ready_events,
            {"rank": running_count(Frame.BEFORE)},
            order=["event_time", *ARRIVAL_ORDER],
            row_count=ready_count,
        )
        numbered = ranked.withColumn("release_pos", col("rank") + release_offset)
        batch.append(self.released, numbered)
        batch.values["released"] = release_offset + ready_count

    def result(self) -> DataFrame:
        return self.released.read()


class SessionJob(StatefulJob):
    """Appends a user's session to ``sessions`` once the watermark is more than ``gap_s`` past its last event."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_s: int = HALF_HOUR_S,
        watermark_s: int = DEFAULT_SETTINGS.watermark_s,
    ) -> None:
        super().__init__(spark, path, (gap_s, watermark_s))
        require_at_least(1, gap_s=gap_s)
        require_at_least(0, watermark_s=watermark_s)
        self.gap_s, self.watermark_s = gap_s, watermark_s
        self.sessions = AppendTable(
            self.folder / "sessions",
            "user_id string, first_time timestamp, last_time timestamp, event_count long",
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals).select(
            *ARRIVAL_ORDER, "user_id", "event_time"
        )

    def process(self, batch: MicroBatch) -> None:
        accepted_events = get_events_with_clock(batch).events.filter(
            ~is_behind_watermark(self.watermark_s)
        )
        partial_sessions = accepted_events.filter(isnotnull("user_id")).select(
            "user_id",
            col("event_time").alias("first_time"),
            col("event_time").alias("last_time"),
            lit(1).cast("long").alias("event_count"),
        )
        sessions = batch.spool(
            self._join_up(batch.plus_held("sessions", partial_sessions))
        )
        is_closed = batch.clock() > shift_timestamp(
            "last_time", self.gap_s + self.watermark_s
        )
        batch.append(self.sessions, sessions.filter(is_closed))
        batch.hold("sessions", sessions.filter(~is_closed))

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions that are at most ``gap_s`` apart.

        Partial sessions ending in the same ``gap_s``-wide time bucket always belong together.
        Pre-aggregating them leaves one row per user and bucket to sort, regardless of event volume.
        """
        session_aggs = (
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("event_count").alias("event_count"),
        )
        user_window = Window.partitionBy("user_id").orderBy("first_time")
        previous_end = F.max("last_time").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.groupBy(
                "user_id", floor_timestamp("last_time", self.gap_s)
            )
            .agg(*session_aggs)
            .withColumn(
                "follows_gap",
                col("first_time") > shift_timestamp(previous_end, self.gap_s),
            )
            .withColumn("session", count_if("follows_gap").over(user_window))
            .groupBy("user_id", "session")
            .agg(*session_aggs)
            .drop("session")
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
