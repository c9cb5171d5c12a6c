"""Event counts over hopping windows, a cheap approximation of a trailing window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tidemark.distributed.staging import materialize
from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import HALF_HOUR_S, shift_timestamp
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.operators.lateness import has_passed, with_deadlines
from tidemark.operators.trailing import hop_offsets
from tidemark.settings import DEFAULT_SETTINGS, require_at_least
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.job import MicroBatch, StatefulJob


class HoppingCountJob(StatefulJob):
    """Appends each hopping window to the ``counts`` table once, when the watermark passes its end.

    An event is counted in each of its windows that is still open. Events are pre-aggregated per hop,
    so only the per-hop counts are exploded into the windows that contain them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        span_s: int = HALF_HOUR_S,
        hop_s: int = 300,
        watermark_s: int = DEFAULT_SETTINGS.watermark_s,
    ) -> None:
        super().__init__(spark, path, (span_s, hop_s, watermark_s))
        require_at_least(0, watermark_s=watermark_s)
        self.span_s = span_s
        self.hop_s = hop_s
        self.watermark_s = watermark_s
        self.ends = {
            f"end_after_{offset}": offset for offset in hop_offsets(span_s, hop_s)
        }
        self.counts = AppendTable(
            self.folder / "counts",
            "window_start timestamp, window_end timestamp, event_count long",
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_timestamped(arrivals).select(*ARRIVAL_ORDER, "event_time")

    def process(self, batch: MicroBatch) -> None:
        deadlines = {
            name: offset + self.watermark_s for name, offset in self.ends.items()
        }
        annotated = with_deadlines(batch.rows, ARRIVAL_ORDER, self.hop_s, deadlines)
        on_time_counts = (
            count_if(
                ~has_passed(
                    name, shift_timestamp("window_start", offset_s), batch.clock()
                )
            ).alias(name)
            for name, offset_s in deadlines.items()
        )
        windows = (
            {
                "window_end": shift_timestamp("window_start", offset),
                "event_count": col(name),
            }
            for name, offset in self.ends.items()
        )
        partial_counts = (
            annotated.events.groupBy("window_start")
            .agg(*on_time_counts)
            .select(explode_variants(*windows))
        )
        counts = materialize(
            batch.plus_held("windows", partial_counts.filter(col("event_count") > 0))
            .groupBy("window_end")
            .agg(F.sum("event_count").alias("event_count"))
        )
        is_closed = batch.advance(annotated.latest) >= shift_timestamp(
            "window_end", self.watermark_s
        )
        closed_windows = counts.filter(is_closed).withColumn(
            "window_start", shift_timestamp("window_end", -self.span_s)
        )
        batch.append(self.counts, closed_windows)
        batch.hold("windows", counts.filter(~is_closed))

    def result(self) -> DataFrame:
        return self.counts.read()
