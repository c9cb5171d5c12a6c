"""Streaming jobs that detect duplicate and undelivered events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
)

from tidemark.distributed.joins import (
    GROUP_ROWS,
    is_skewed_group,
    join_group_aggregates,
)
from tidemark.distributed.running import Frame, running_max, with_running
from tidemark.distributed.staging import materialize, materialize_with_metrics
from tidemark.functions.frames import Extent, explode_variants
from tidemark.functions.instants import (
    HALF_HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_timestamp,
    period_number,
    shift_timestamp,
)
from tidemark.functions.wire_format import EVENT_FIELDS, EVENT_SCHEMA
from tidemark.operators.clock import ARRIVAL_ORDER
from tidemark.settings import require_at_least
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.expiring import ExpiringStateTable
from tidemark.streaming.job import MicroBatch, StatefulJob


class DeduplicationJob(StatefulJob):
    """Appends to ``events`` every arrival whose event id has not been seen in the last ``memory_s`` seconds.

    Every occurrence of an id resets its TTL. Arrivals without an event id are always kept.
    """

    def __init__(
        self, spark: SparkSession, path: str, memory_s: int = HALF_HOUR_S
    ) -> None:
        super().__init__(spark, path, memory_s)
        require_at_least(1, memory_s=memory_s)
        self.memory_s = memory_s
        self.events = AppendTable(
            self.folder / "events",
            f"arrival_id long, arrived_at timestamp, {EVENT_SCHEMA}",
        )
        state_schema = "event_id string, arrived_at timestamp"
        expires_at = shift_timestamp("arrived_at", memory_s, micros=1)
        self._seen = ExpiringStateTable(
            self.folder, "last_seen", state_schema, expires_at, memory_s
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.select(*ARRIVAL_ORDER, *EVENT_FIELDS)

    def process(self, batch: MicroBatch) -> None:
        has_id = isnotnull("event_id")
        extent = batch.extent("arrived_at")
        # Only early rows can duplicate an id in state, and only recent rows need to be saved to state.
        is_early = col("arrived_at") <= shift_timestamp(batch.clock(), self.memory_s)
        now = batch.advance(extent.last)
        is_recent = shift_timestamp("arrived_at", self.memory_s) >= now

        # Stage, in a single pass, all rows that are needed outside the sort.
        staged = batch.rows.filter(~has_id | is_early | is_recent)
        early_count = extent.row_count
        if self._is_long(extent):
            staged, _, early_count = materialize_with_metrics(
                staged, count_if(is_early), store=batch.spool
            )

        state_rows, state_count = self._seen.read_matching(
            batch, staged.filter(is_early), "event_id", early_count
        )
        if state_count:
            state_rows = batch.spool(state_rows)
        # State rows have a null arrival id, so they sort before arrivals with the same timestamp.
        occurrences = batch.rows.filter(has_id).unionByName(
            state_rows, allowMissingColumns=True
        )

        history = with_running(
            occurrences,
            {"seen_at": running_max("arrived_at", Frame.BEFORE)},
            keys=["event_id"],
            order=ARRIVAL_ORDER,
            row_count=extent.row_count + state_count,
        )
        is_new = isnull("seen_at") | (
            col("arrived_at") > shift_timestamp("seen_at", self.memory_s)
        )
        deduplicated = history.filter(isnotnull("arrival_id") & is_new).drop("seen_at")
        batch.append(self.events, deduplicated.unionByName(staged.filter(~has_id)))

        last_seen = (
            staged.filter(has_id & is_recent)
            .groupBy("event_id")
            .agg(F.max("arrived_at").alias("arrived_at"))
        )
        self._seen.renew(batch, last_seen, batch.values["clock"])

    def _is_long(self, extent: Extent) -> bool:
        """Return whether most of the batch's time range is neither early nor recent. Staging only pays off if so."""
        return (
            extent.last is not None
            and extent.last - extent.first > 4 * self.memory_s * MICROS_PER_SECOND
        )

    def result(self) -> DataFrame:
        return self.events.read()


class DeliveryTimeoutJob(StatefulJob):
    """Appends to ``timeouts`` each outbox event with no matching arrival within ``timeout_s`` of its event time.

    Reads arrivals in ``arrived_at`` order and the outbox in ``event_time`` order. Either stream may
    run ahead of the other. A timeout is emitted once the arrival clock passes the deadline, and an
    arrival is evicted from state once the outbox clock passes every event time it could match.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout_s: int = MINUTE_S
    ) -> None:
        super().__init__(spark, path, timeout_s)
        require_at_least(1, timeout_s=timeout_s)
        self.timeout_s = timeout_s
        self.timeouts = AppendTable(
            self.folder / "timeouts",
            "run_id long, seq long, event_id string, deadline timestamp",
        )

    def prepare(self, arrivals: DataFrame, outbox: DataFrame) -> DataFrame:
        outbox_events = outbox.select(
            "run_id", "seq", "event_id", "event_time"
        ).dropna()
        return outbox_events.unionByName(
            arrivals.select("event_id", "arrived_at"), allowMissingColumns=True
        )

    def process(self, batch: MicroBatch) -> None:
        # Every scan of the batch reads both streams regardless of filters, so keep them in one DataFrame.
        # State rows, like new rows, have nulls in the other stream's columns.
        combined = batch.plus_held(
            "pending", batch.rows.withColumn("is_fresh", lit(True))
        )
        gaps, gap_count, last_arrival, last_creation = self._gaps(
            batch.plus_held("arrivals", combined)
        )
        arrival_clock = batch.advance(last_arrival, "arrivals")
        outbox_clock = batch.advance(last_creation, "outbox")

        # Duplicate outbox rows share an event time, so only rows at the latest time can still be redelivered.
        is_latest = col("event_time") == outbox_clock
        can_match = outbox_clock.isNull() | (
            shift_timestamp("arrived_at", self.timeout_s) >= outbox_clock
        )
        flagged = self._undelivered(
            combined.filter(isnotnull("event_time") | can_match), gaps, gap_count
        )
        staged = batch.spool(flagged.filter(col("is_missing") | is_latest | can_match))

        latest_events = staged.select("run_id", "seq", "event_id", "event_time").filter(
            is_latest
        )
        seen_events = batch.held("newest", latest_events.schema)
        batch.hold(
            "newest",
            latest_events.unionByName(seen_events.filter(is_latest)).distinct(),
        )

        arrivals = batch.plus_held(
            "arrivals", staged.select("event_id", "arrived_at").dropna()
        )
        batch.hold("arrivals", self._outermost(arrivals.filter(can_match)))

        missing = (
            staged.filter("is_missing")
            .select(*latest_events.columns, "is_fresh")
            .distinct()
        )
        is_duplicate = col("is_fresh") & (struct("run_id", "seq") == col("known"))
        undelivered = batch.spool(
            missing.join(
                seen_events.select(struct("run_id", "seq").alias("known")),
                is_duplicate,
                "left_anti",
            )
        )
        deadline = shift_timestamp("event_time", self.timeout_s)
        is_overdue = coalesce(deadline < arrival_clock, lit(False))
        batch.append(
            self.timeouts,
            undelivered.filter(is_overdue).withColumn("deadline", deadline),
        )
        batch.hold(
            "pending",
            undelivered.filter(~is_overdue).withColumn("is_fresh", lit(False)),
        )

    def _outermost(self, arrivals: DataFrame) -> DataFrame:
        """Keep each id's first and last arrival per timeout interval. Arrivals in between add no matches."""
        endpoints = array_distinct(array(F.min("arrived_at"), F.max("arrived_at")))
        blocks = arrivals.groupBy(
            "event_id", floor_timestamp("arrived_at", self.timeout_s)
        ).agg(endpoints.alias("ends"))
        return blocks.select("event_id", explode("ends").alias("arrived_at"))

    def _gaps(self, df: DataFrame) -> tuple[DataFrame, int, int | None, int | None]:
        """Find the gaps in arrival coverage that may contain outbox events.

        Returns the gaps, their count, and the latest arrival and creation times in epoch microseconds.

        An arrival matches a range of event times two timeouts long: the tail of one block of that length
        and the head of the next. A single aggregation, which reduces hot keys map-side, therefore finds the
        gap between the covered head and tail for each id and block. Few blocks have outbox events near their gap.
        """
        match_start, match_end = (
            shift_timestamp("arrived_at", seconds)
            for seconds in (-self.timeout_s, self.timeout_s)
        )
        block_coverage = explode_variants(
            {
                "block": self._block(coalesce("event_time", match_start)),
                "tail_since": match_start,
                "time": col("event_time"),
            },
            {"block": self._block(match_end), "head_until": match_end},
        )
        blocks = (
            df.withColumn("digest", _id_digest())
            .select("digest", block_coverage)
            .filter(isnotnull("block"))
            .groupBy("digest", "block")
            .agg(
                F.max("head_until").alias("head_until"),
                F.min("tail_since").alias("tail_since"),
                F.min("time").alias("first"),
                F.max("time").alias("last"),
                count("time").alias(GROUP_ROWS),
            )
        )
        is_candidate = (col(GROUP_ROWS) > 0) & (
            _overlaps_gap("first", "last") | is_skewed_group(self.spark)
        )
        max_times = (
            F.max(unix_micros(time_col))
            for time_col in (shift_timestamp("head_until", -self.timeout_s), "last")
        )
        gaps, _, gap_count, last_arrival, last_creation = materialize_with_metrics(
            blocks,
            count_if(is_candidate),
            *max_times,
            store=lambda observed: materialize(observed.filter(is_candidate)),
        )
        return gaps, gap_count, last_arrival, last_creation

    def _undelivered(self, df: DataFrame, gaps: DataFrame, gap_count: int) -> DataFrame:
        """Add an ``is_missing`` flag for outbox events that fall in a gap and so have no matching arrival."""
        keyed = df.withColumns(
            {"digest": _id_digest(), "block": self._block("event_time")}
        )
        joined = join_group_aggregates(
            keyed, gaps, ["digest", "block"], gap_count, "left"
        )
        is_missing = isnotnull("first") & _overlaps_gap("event_time", "event_time")
        return joined.select(*df.columns, is_missing.alias("is_missing"))

    def _block(self, time_col: Column | str) -> Column:
        return period_number(time_col, 2 * self.timeout_s)

    def result(self) -> DataFrame:
        return self.timeouts.read()


def _id_digest() -> Column:
    """Hash the event id to a fixed-size join key for broadcasting, since ids can be arbitrarily long."""
    return unhex(sha2("event_id", 256))


def _overlaps_gap(start_col: str, end_col: str) -> Column:
    is_matched = (col(end_col) <= col("head_until")) | (
        col(start_col) >= col("tail_since")
    )
    return ~coalesce(is_matched, lit(False))
