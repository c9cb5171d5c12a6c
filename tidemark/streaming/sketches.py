"""Approximate user metrics based on sketches whose size is independent of user cardinality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    transform,
    unix_micros,
    when,
)

from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.instants import (
    DAY_S,
    HALF_HOUR_S,
    MINUTE_S,
    floor_timestamp,
    period_number,
    shift_timestamp,
)
from tidemark.functions.sketches import estimate_distinct_users, user_sketch
from tidemark.operators.marks import mark_time, aggregate_trailing_minutes
from tidemark.settings import require_at_least
from tidemark.sinks.tables import MergeTable
from tidemark.streaming.job import MicroBatch, StatefulJob


def _select_user_events(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(isnotnull("user_id")).select("arrived_at", "user_id")


class ActiveUsersJob(StatefulJob):
    """Upserts event and approximate user counts over the trailing ``minutes`` into ``marks``, one row per minute.

    State holds one HyperLogLog sketch for each minute in the trailing window.
    """

    def __init__(self, spark: SparkSession, path: str, minutes: int = 30) -> None:
        super().__init__(spark, path, minutes)
        require_at_least(1, minutes=minutes)
        self.minutes = minutes
        self.marks = MergeTable(
            self.folder / "marks",
            "mark_time timestamp, event_count long, approx_users long",
            rule={
                name: max_by(name, "event_count")
                for name in ("event_count", "approx_users")
            },
            shard_by=period_number("mark_time", DAY_S),
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return _select_user_events(arrivals)

    def process(self, batch: MicroBatch) -> None:
        event_count_sum = F.sum("event_count").alias("event_count")
        new_sketches = batch.rows.groupBy(mark_time()).agg(
            F.count("*").alias("event_count"), user_sketch()
        )
        minute_sketches, _, max_minute_end_micros = materialize_with_metrics(
            batch.plus_held("minutes", new_sketches)
            .groupBy("mark_time")
            .agg(event_count_sum, hll_union_agg("sketch").alias("sketch")),
            F.max(unix_micros("mark_time")),
        )
        minute_end = col("mark_time")
        previous_minute_end = batch.clock()
        trailing_counts = aggregate_trailing_minutes(
            minute_sketches, self.minutes, event_count_sum, estimate_distinct_users()
        )
        batch.merge(
            self.marks,
            trailing_counts.filter(
                previous_minute_end.isNull() | (minute_end >= previous_minute_end)
            ),
        )

        latest_minute_end = batch.advance(max_minute_end_micros)
        batch.hold(
            "minutes",
            minute_sketches.filter(
                shift_timestamp(minute_end, self.minutes * MINUTE_S) > latest_minute_end
            ),
        )

    def result(self) -> DataFrame:
        return self.marks.read()


class HeavyUsersJob(StatefulJob):
    """Upserts heavy hitters, the users with more than ``percent`` of a period's events, into ``periods``.

    The state is a mergeable Misra-Gries summary of the current period (Agarwal et al., "Mergeable
    Summaries", 2012) with ``400 / percent`` counters. Estimates never overcount, and undercount by at
    most a quarter of the threshold. Users within that margin of the threshold are also reported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_s: int = HALF_HOUR_S,
        percent: int = 2,
    ) -> None:
        super().__init__(spark, path, (period_s, percent))
        require_at_least(1, period_s=period_s, percent=percent)
        self.period_s, self.percent = period_s, percent
        self.counters = 400 // percent
        self.periods = MergeTable(
            self.folder / "periods",
            "period_start timestamp, period_total long, "
            "users array<struct<approx_count: long, user_id: string>>",
            rule={
                name: max_by(name, "period_total") for name in ("period_total", "users")
            },
            shard_by=period_number("period_start", DAY_S),
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        period_start = floor_timestamp("arrived_at", self.period_s).alias(
            "period_start"
        )
        return _select_user_events(arrivals).select(period_start, "user_id")

    def process(self, batch: MicroBatch) -> None:
        previous_summary = batch.held("summary", self.periods.schema)
        events = batch.rows.withColumn("approx_count", lit(1))
        totals = (
            previous_summary.select("period_start", "period_total")
            .union(events.select("period_start", "approx_count"))
            .groupBy("period_start")
            .agg(F.sum("period_total").alias("period_total"))
        )
        counts = events.unionByName(
            previous_summary.select("period_start", inline("users"))
        )
        summaries = totals.join(self._largest_counters(counts), "period_start")
        summaries, _, max_period_micros = materialize_with_metrics(
            summaries, F.max(unix_micros("period_start"))
        )

        threshold = col("period_total") * (3 * self.percent)
        heavy_hitters = F.filter(
            "users", lambda user: user["approx_count"] * 400 >= threshold
        )
        batch.merge(self.periods, summaries.withColumn("users", heavy_hitters))

        current_period = batch.advance(max_period_micros)
        batch.hold("summary", summaries.filter(col("period_start") == current_period))

    def _largest_counters(self, counts: DataFrame) -> DataFrame:
        """Return each period's top counters, decremented by the largest evicted count.

        Spark applies the rank limit before the shuffle, so each task emits only its local top-k rows.
        """
        count, rank = col("approx_count"), col("rank")
        rank_window = Window.partitionBy("period_start").orderBy(
            count.desc(), "user_id"
        )
        decremented_counters = transform(
            F.filter("leaders", lambda user: user["approx_count"] > col("cut")),
            lambda user: user.withField(
                "approx_count", user["approx_count"] - col("cut")
            ),
        )
        return (
            counts.groupBy("period_start", "user_id")
            .agg(F.sum(count).alias("approx_count"))
            .withColumn("rank", row_number().over(rank_window))
            .filter(rank <= self.counters + 1)
            .groupBy("period_start")
            .agg(
                collect_list(struct(count, "user_id")).alias("leaders"),
                F.max(when(rank > self.counters, count).otherwise(0)).alias("cut"),
            )
            .select("period_start", decremented_counters.alias("users"))
        )

    def result(self) -> DataFrame:
        users = self.periods.read().select("*", inline("users"))
        return users.select("period_start", "user_id", "approx_count", "period_total")
