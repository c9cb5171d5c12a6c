"""Exact trailing-window aggregations on a stream, retaining state only for events still in the window."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tidemark.distributed.running import running_sum, with_running
from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.instants import HALF_HOUR_S, shift_timestamp
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.operators.trailing import (
    click_indicator,
    window_expiry_time,
    with_trailing_sums,
)
from tidemark.settings import DEFAULT_SETTINGS, require_at_least
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.clock import get_events_with_clock, is_behind_watermark
from tidemark.streaming.expiring import ExpiringStateTable
from tidemark.streaming.job import MicroBatch, StatefulJob


class TrailingCountJob(StatefulJob):
    """For each arrival, appends the ``sums`` over the events seen so far in ``[clock - span, clock]``.

    ``sums`` maps output column names to integer expressions. By default, the job counts events and clicks.

    An event is added to the window on arrival, unless it has already expired, and is retracted at a
    clock time known in advance. The clock is monotonic, so additions and retractions can be sorted into
    one sequence, and the results are running sums over it. State holds the pending retractions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        span_s: int = HALF_HOUR_S,
        sums: Mapping[str, Column] | None = None,
    ) -> None:
        require_at_least(1, span_s=span_s)
        self.span_s = span_s
        self.sums = sums or {"event_count": lit(1), "click_count": click_indicator()}
        super().__init__(spark, path, (span_s, *self.sums))
        sums_schema = ", ".join(f"{name} long" for name in self.sums)
        self.counts = AppendTable(
            self.folder / "counts",
            f"arrival_id long, clock_time timestamp, {sums_schema}, expired boolean",
        )
        state_schema = f"clock_time timestamp, {sums_schema}"
        self._exits = ExpiringStateTable(
            self.folder, "exits", state_schema, col("clock_time"), span_s
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        value_columns = (
            coalesce(expr.cast("long"), lit(0)).alias(name)
            for name, expr in self.sums.items()
        )
        return filter_timestamped(arrivals).select(
            *ARRIVAL_ORDER, "event_time", *value_columns
        )

    def process(self, batch: MicroBatch) -> None:
        expiry_time = window_expiry_time("event_time", self.span_s)
        is_expired = expiry_time <= col("clock_time")
        timestamped = get_events_with_clock(batch)
        increments = [
            when(is_expired, 0).otherwise(col(name)).alias(name) for name in self.sums
        ]
        events = timestamped.events.drop("clock").withColumnRenamed(
            "clock_after", "clock_time"
        )
        events, _, *increment_totals = materialize_with_metrics(
            events, *map(F.sum, increments), store=batch.spool
        )

        additions = events.select(
            *ARRIVAL_ORDER, "clock_time", *increments, is_expired.alias("expired")
        )
        # Retractions have a null arrival time, so they sort before arrivals with the same clock time.
        decrements = ((-col(name)).alias(name) for name in self.sums)
        new_retractions = events.filter(~is_expired).select(
            "arrival_id", expiry_time.alias("clock_time"), *decrements
        )
        stored_retractions, stored_count = self._exits.read(
            batch, due_by=timestamped.latest
        )
        retractions = new_retractions.unionByName(
            stored_retractions, allowMissingColumns=True
        )
        is_due = col("clock_time") <= batch.clock()

        running_deltas = with_running(
            additions.unionByName(retractions.filter(is_due), allowMissingColumns=True),
            {name: running_sum(name) for name in self.sums},
            order=["clock_time", *ARRIVAL_ORDER],
            row_count=2 * timestamped.event_count + stored_count,
        )
        totals = {
            name: col(name) + batch.values.get(f"window_{name}", 0)
            for name in self.sums
        }
        batch.append(
            self.counts,
            running_deltas.withColumns(totals).filter(isnotnull("arrived_at")),
        )

        sums = [F.sum(name).alias(name) for name in self.sums]
        self._exits.renew(
            batch, new_retractions.groupBy("clock_time").agg(*sums), timestamped.latest
        )
        for name, increment, decrement in zip(
            self.sums, increment_totals, retractions.filter(is_due).agg(*sums).first()
        ):
            batch.values[f"window_{name}"] = (
                batch.values.get(f"window_{name}", 0)
                + (increment or 0)
                + (decrement or 0)
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class UserTrailingCountJob(StatefulJob):
    """Appends the per-user trailing-window count for each event once the watermark finalizes it.

    Events that lag the clock by more than the watermark delay are discarded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        span_s: int = HALF_HOUR_S,
        watermark_s: int = DEFAULT_SETTINGS.watermark_s,
    ) -> None:
        super().__init__(spark, path, (span_s, watermark_s))
        require_at_least(1, span_s=span_s)
        require_at_least(0, watermark_s=watermark_s)
        self.span_s = span_s
        self.watermark_s = watermark_s
        self.counts = AppendTable(
            self.folder / "counts",
            "arrival_id long, user_id string, event_time timestamp, event_count long",
        )
        state_schema = "arrival_id long, user_id string, event_time timestamp"
        ttl_s = span_s + watermark_s
        self._events = ExpiringStateTable(
            self.folder,
            "events",
            state_schema,
            window_expiry_time("event_time", ttl_s),
            ttl_s,
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals).select(
            *ARRIVAL_ORDER, "user_id", "event_time"
        )

    def process(self, batch: MicroBatch) -> None:
        event_time = col("event_time")
        was_final = coalesce(
            event_time < shift_timestamp(batch.clock(), -self.watermark_s), lit(False)
        )
        timestamped = get_events_with_clock(batch)
        accepted_events = timestamped.events.filter(
            ~is_behind_watermark(self.watermark_s)
        )
        watermark = shift_timestamp(batch.clock(), -self.watermark_s)

        # Sort history only for users with an event that is finalized in this batch.
        new_events = batch.spool(
            accepted_events.select("arrival_id", "user_id", event_time)
        )
        is_newly_final = (event_time < watermark) & ~was_final
        buffered_events = batch.plus_held("waiting", new_events)
        max_finalized_count = timestamped.event_count + batch.held_count("waiting")
        history, stored_count = self._events.read_matching(
            batch,
            buffered_events.filter(is_newly_final),
            "user_id",
            max_finalized_count,
        )
        trailing_counts = with_trailing_sums(
            new_events.unionByName(history),
            {"event_count": lit(1)},
            self.span_s,
            keys=["user_id"],
            row_id="arrival_id",
            row_count=timestamped.event_count + stored_count,
        )
        batch.append(self.counts, trailing_counts.filter(is_newly_final))
        batch.hold("waiting", buffered_events.filter(event_time >= watermark))
        self._events.renew(batch, new_events, timestamped.latest)

    def result(self) -> DataFrame:
        return self.counts.read()
