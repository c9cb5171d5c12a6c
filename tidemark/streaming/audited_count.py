"""Window count jobs that also record per-batch metrics or per-record outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidemark.distributed.running import running_sum, with_running
from tidemark.operators.clock import RECORD_ORDER
from tidemark.operators.codec import filter_rejected
from tidemark.settings import DEFAULT_SETTINGS, DROPPED, LATE, WindowSettings
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.job import MicroBatch
from tidemark.streaming.ledger import Ledger
from tidemark.streaming.window_count import WindowCountJob


class ProgressCountJob(WindowCountJob):
    """A window count job that appends a metrics row to ``progress`` for each batch with new records."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        *,
        console: bool = False,
    ) -> None:
        super().__init__(spark, path, settings, console=console)
        self.progress = AppendTable(
            self.folder / "progress",
            "portion_no long, records long, rejected_count long, late_count long, dropped_count long, firings long, "
            "records_so_far long, max_event_time timestamp",
        )

    def count(self, batch: MicroBatch, records_df: DataFrame) -> Ledger:
        ledger = super().count(batch, records_df)
        outcomes_df = ledger.events.select("outcome").union(
            filter_rejected(records_df).select(lit(None))
        )
        if counts := dict(outcomes_df.groupBy("outcome").count().collect()):
            for name, increment in (
                ("portion_no", 1),
                ("records_so_far", sum(counts.values())),
            ):
                batch.values[name] = batch.values.get(name, 0) + increment
            metrics = (
                sum(counts.values()),
                *(counts.get(key, 0) for key in (None, LATE, DROPPED)),
                ledger.pane_count,
            )
            row = (
                batch.values["portion_no"],
                *metrics,
                batch.values["records_so_far"],
                batch.clock(),
            )
            progress_df = self.spark.range(1, numPartitions=1).select(*map(lit, row))
            batch.append(self.progress, progress_df.toDF(*self.progress.schema.names))
        return ledger


class TracingCountJob(ProgressCountJob):
    """A ``ProgressCountJob`` that also stores the outcome of every valid record."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        *,
        console: bool = False,
    ) -> None:
        super().__init__(spark, path, settings, console=console)
        self._outcomes = AppendTable(
            self.folder / "outcomes",
            "appended_at timestamp, partition_id long, record_offset long, event_time timestamp, "
            "window_start timestamp, outcome string",
        )

    def count(self, batch: MicroBatch, records_df: DataFrame) -> Ledger:
        ledger = super().count(batch, records_df)
        batch.append(self._outcomes, ledger.events)
        return ledger

    def outcomes(self) -> DataFrame:
        """Return each record's outcome and, for late records, the ``logged_count`` of the firing they triggered."""
        aggregates = {
            "logged_count": running_sum((col("outcome") != DROPPED).cast("long"))
        }
        counted_df = with_running(
            self._outcomes.read(), aggregates, keys=["window_start"], order=RECORD_ORDER
        )
        return counted_df.withColumn(
            "logged_count", when(col("outcome") == LATE, col("logged_count"))
        )
