"""An adaptive watermark that fires each window once it is likely complete, based on recent arrival delays."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tidemark.distributed.joins import join_lookup_table
from tidemark.distributed.staging import materialize, materialize_with_metrics
from tidemark.functions.instants import period_number
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.settings import (
    DEFAULT_SETTINGS,
    OptionError,
    WindowSettings,
    require_at_least,
)
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.job import MicroBatch, StatefulJob


@dataclass(frozen=True)
class WatermarkDelayPolicy:
    """Controls how long a window stays open after its end.

    Every ``period_s``, each partition is assigned the delay that would have covered ``percent`` of its events
    in the last ``history_periods``. Its histogram is smoothed with a prior of ``blend_events`` pseudo-counts
    from the topic-wide distribution, so a low-volume partition follows the topic. The topic's histogram is
    likewise smoothed toward the fixed watermark delay, which is the fallback until there is any history.

    A window's initial delay is the mean partition delay of the events that arrived before its end. It then stays
    open until ``quiet_s`` seconds pass with no single second contributing ``busy_percent`` of its running count.
    """

    percent: int = 85
    period_s: int = 1_800
    history_periods: int = 12
    blend_events: int = 200
    quiet_s: int = 5
    busy_percent: int = 1

    def __post_init__(self) -> None:
        require_at_least(1, **asdict(self))
        if self.percent >= 100:
            raise OptionError(f"percent must be below 100, not {self.percent}")


class LearnedWatermarkJob(StatefulJob):
    """Appends each window to ``windows`` once, when broker time reaches its end plus a learned delay.

    Event times do not advance this watermark, so a producer with a fast clock cannot close windows
    early. Every event is counted in a fired window, pending in an open one, or written to ``missed``.

    An event's *required delay* (``need_s``) is the minimum delay, in seconds, for it to count in its window. State
    consists of recent windows' counts by required delay, and a histogram of required delays per partition and period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        policy: WatermarkDelayPolicy = WatermarkDelayPolicy(),
    ) -> None:
        super().__init__(spark, path, (settings, policy))
        self.settings, self.policy = settings, policy
        self.windows = AppendTable(
            self.folder / "windows",
            "window_start timestamp, window_end timestamp, event_count long, learned_wait_s long, wait_s long, "
            "fired_at timestamp",
        )
        self.missed = AppendTable(
            self.folder / "missed",
            "arrival_id long, arrived_at timestamp, partition_id long, event_time timestamp, window_start timestamp",
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        events = filter_timestamped(arrivals).select(
            *ARRIVAL_ORDER, "partition_id", "event_time", self.settings.start
        )
        lateness_s = unix_seconds("arrived_at") - unix_seconds(self.settings.end)
        return events.withColumn("need_s", greatest(lateness_s + 1, lit(0)))

    def process(self, batch: MicroBatch) -> None:
        previous_clock = batch.clock()
        extent = batch.extent("arrived_at")
        if batch.values.get("began") is None:
            batch.advance(extent.first, "began")
        now = batch.advance(extent.last)
        delays = self._learn(batch, previous_clock, now)

        early_partition = when(col("need_s") == 0, col("partition_id")).alias(
            "partition_id"
        )
        delay_counts = _add_to_counts(
            batch, "cells", batch.rows, "window_start", "need_s", early_partition
        )
        windows, window_count = materialize_with_metrics(
            self._decide(delay_counts, delays)
        )
        has_fired = col("fired_at") <= now
        is_newly_fired = has_fired & (
            previous_clock.isNull() | (col("fired_at") > previous_clock)
        )
        batch.append(
            self.windows, windows.filter(is_newly_fired & (col("event_count") > 0))
        )

        def with_window_delay(df: DataFrame, *spread_by: str) -> DataFrame:
            window_delays = windows.select(
                "window_start", "wait_s", "fired_at", "settled_at"
            )
            return join_lookup_table(
                df,
                window_delays,
                "window_start",
                spread_by=spread_by,
                table_count=window_count,
            )

        is_missed = col("need_s") > col("wait_s")
        batch.append(
            self.missed, with_window_delay(batch.rows, "arrival_id").filter(is_missed)
        )
        retained_counts = with_window_delay(
            delay_counts, "need_s", "partition_id"
        ).filter(~is_missed & (col("settled_at") > now))
        open_events = F.sum(when(~has_fired, col("count")))
        batch.hold(
            "cells",
            retained_counts.select(*delay_counts.columns, "fired_at"),
            open_events=open_events,
        )

        # Retain a period's delays while any of its windows is in state or can still be opened.
        active_periods = (
            windows.filter(col("settled_at") > now)
            .groupBy("period")
            .agg(F.count("*").alias("held_windows"))
        )
        max_delay_s = greatest(
            F.max("wait_s").over(Window.partitionBy("period")),
            lit(self.settings.watermark_s),
        )
        can_open = (
            col("period") + 1
        ) * self.policy.period_s + max_delay_s >= unix_seconds(now)
        is_needed = isnotnull("held_windows") | can_open
        retained_delays = (
            delays.join(active_periods, "period", "left")
            .withColumn("is_needed", is_needed)
            .filter("is_needed")
        )
        batch.hold("waits", retained_delays.select(*delays.columns))

    def _learn(
        self, batch: MicroBatch, previous_clock: Column, now: Column
    ) -> DataFrame:
        """Update the delay histograms with this batch, and return the learned delays for new and retained periods.

        Rows with a null partition hold the topic-wide delay. Events whose windows ended before the stream
        started, such as those from a reset clock, are excluded because they do not reflect real delays.
        """
        policy, period = self.policy, col("period")
        arrival_period = period_number("arrived_at", policy.period_s).alias("period")
        samples = batch.rows.filter(
            self.settings.end > batch.clock("began")
        ).withColumn("wait_s", _bin_delay(col("need_s")))
        histograms = _add_to_counts(
            batch, "needs", samples, arrival_period, "partition_id", "wait_s"
        )
        current_period = period_number(now, policy.period_s)
        batch.hold(
            "needs", histograms.filter(period > current_period - policy.history_periods)
        )

        # A period's history covers only earlier periods, so it is complete as soon as the period starts.
        is_new_period = (period <= current_period) & (
            previous_clock.isNull()
            | (period > period_number(previous_clock, policy.period_s))
        )
        history = histograms.withColumn(
            "period", explode(sequence(period + 1, period + policy.history_periods))
        )
        return materialize(
            batch.plus_held("waits", self._waits(history.filter(is_new_period)))
        )

    def _waits(self, history: DataFrame) -> DataFrame:
        prior_weight = self.policy.blend_events
        count = col("count")
        fixed_prior = {
            "wait_s": lit(self.settings.watermark_s),
            "count": lit(prior_weight),
        }
        topic_prior = history.drop("partition_id").unionByName(
            history.select("period").distinct().withColumns(fixed_prior)
        )
        topic_prior = topic_prior.groupBy("period", "wait_s").agg(
            F.sum(count).alias("count")
        )
        topic_prior = topic_prior.withColumn(
            "count",
            prior_weight * count / F.sum(count).over(Window.partitionBy("period")),
        )

        partitions = history.select(
            "period", explode(array("partition_id", lit(None))).alias("partition_id")
        )
        smoothed = history.unionByName(
            partitions.distinct().join(topic_prior, "period")
        )
        window_spec = Window.partitionBy("period", "partition_id")
        cumulative_percent = F.round(
            100
            * F.sum(count).over(window_spec.orderBy("wait_s"))
            / F.sum(count).over(window_spec),
            9,
        )
        candidates = smoothed.withColumn("share", cumulative_percent).filter(
            col("share") >= self.policy.percent
        )
        return candidates.groupBy("period", "partition_id").agg(
            F.min("wait_s").alias("wait_s")
        )

    def _decide(self, delay_counts: DataFrame, delays: DataFrame) -> DataFrame:
        """Compute each window's delay and event count from ``delay_counts``. Later arrivals can only increase them."""
        policy = self.policy
        window_end = self.settings.end
        count = col("count")
        topic_delays = delays.filter(isnull("partition_id")).select(
            "period", col("wait_s").alias("topic_wait_s")
        )
        early_count = when(col("need_s") == 0, count)
        mean_delay = ceil(
            F.sum(early_count * nvl("wait_s", "topic_wait_s")) / F.sum(early_count)
        )
        windows = (
            delay_counts.withColumn(
                "period", period_number(window_end, policy.period_s)
            )
            .join(delays, ["period", "partition_id"], "left")
            .join(topic_delays, "period", "left")
            .fillna({"topic_wait_s": self.settings.watermark_s})
            .groupBy("window_start", "period", "topic_wait_s")
            .agg(
                nvl(mean_delay, "topic_wait_s").alias("learned_wait_s"),
                nvl(F.sum(early_count), lit(0)).alias("early_count"),
                sort_array(
                    collect_list(when(early_count.isNull(), struct("need_s", count)))
                ).alias("seconds"),
            )
        )

        def merge_bucket(acc: Column, bucket: Column) -> Column:
            total = acc.event_count + bucket["count"]
            is_busy = (total > 0) & (
                100 * bucket["count"] >= policy.busy_percent * total
            )
            delay = greatest(acc.wait_s, when(is_busy, bucket.need_s + policy.quiet_s))
            updated = struct(delay.alias("wait_s"), total.alias("event_count"))
            return when(bucket.need_s <= acc.wait_s, updated).otherwise(acc)

        zero = lit(0).cast("long")
        buckets = array_prepend(
            "seconds", struct(zero.alias("need_s"), col("early_count").alias("count"))
        )
        initial = struct(
            col("learned_wait_s").alias("wait_s"), zero.alias("event_count")
        )
        decisions = windows.withColumn(
            "decision", aggregate(buckets, initial, merge_bucket)
        )
        decisions = decisions.select(
            "window_start",
            window_end,
            "period",
            "topic_wait_s",
            "learned_wait_s",
            "decision.*",
        )
        # Keep a window in state until the topic-wide delay has also passed, or a late event could reopen it.
        end_offsets = {
            "fired_at": col("wait_s"),
            "settled_at": greatest("wait_s", "topic_wait_s"),
        }
        end_s = unix_seconds("window_end")
        return decisions.withColumns(
            {
                name: timestamp_seconds(end_s + delay)
                for name, delay in end_offsets.items()
            }
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def _add_to_counts(
    batch: MicroBatch, name: str, df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return the row counts of ``df`` by ``keys``, added to the counts in the state table ``name``."""
    increments = df.select(*keys, lit(1).cast("long").alias("count"))
    return materialize(
        batch.plus_held(name, increments)
        .groupBy(*increments.columns[:-1])
        .agg(F.sum("count").alias("count"))
    )


def _bin_delay(seconds: Column) -> Column:
    """Round up to four significant bits. Bin width grows with the delay, giving few bins without an upper limit."""
    bin_width = call_function(
        "shiftleft", lit(1).cast("long"), greatest(length(F.bin(seconds)) - 4, lit(0))
    )
    return seconds + pmod(-seconds, bin_width)
