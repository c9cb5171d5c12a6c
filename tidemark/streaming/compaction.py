"""Ingest arrivals into a table partitioned by event hour, and compact the small files caused by late events."""

from collections.abc import Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit

from tidemark.distributed.sizing import get_rows_per_task
from tidemark.functions.frames import create_empty_df
from tidemark.functions.instants import HOUR_S, floor_timestamp, period_number
from tidemark.settings import require_at_least
from tidemark.sinks.folders import Draft
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.job import StreamJob, format_batch_label

_HOURS_FILE = "_hours.json"


class CompactionJob(StreamJob):
    """A job that appends each batch unchanged and compacts after the 1-based batch numbers in ``compact_after``.

    Each commit is a directory with one segment per event hour written, plus a manifest that lists the table's
    live segments under ``pieces``, which makes compaction atomic. Superseded segments are deleted only if this
    process wrote them. Each file holds at most ``file_rows`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: Container[int] = (),
        file_rows: int | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.compact_after = compact_after
        self.file_rows = get_rows_per_task(spark) if file_rows is None else file_rows
        require_at_least(1, file_rows=self.file_rows)
        self._writes = self.folder / "events"
        self._own_pieces: dict[str, Draft] = {}

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df

    def write(self, batch_df: DataFrame, number: int) -> None:
        if not (self._writes / format_batch_label(number)).exists():
            self._store(batch_df, format_batch_label(number), "appends")
        if number + 1 in self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite each hour partition that has multiple segments as one segment, leaving the others unchanged."""
        segments = [
            path
            for hour in self._hours().values()
            if len(hour["pieces"]) > 1
            for path in hour["pieces"]
        ]
        if segments:
            self._store(
                self._read(segments),
                f"{self._writes.names()[-1]}-compacted",
                "rewrites",
            )
        for segment in self._own_pieces.keys() & segments:
            self._own_pieces.pop(segment).remove()

    def events(self) -> DataFrame:
        return self._read(
            [segment for hour in self._hours().values() for segment in hour["pieces"]]
        )

    def result(self) -> DataFrame:
        """Return each hour partition's event count, arrival time range and number of appends and rewrites."""
        write_counts = [
            (name, hour["appends"], hour["rewrites"])
            for name, hour in self._hours().items()
        ]
        hour_start = floor_timestamp("event_time", HOUR_S).alias("hour_start")
        hourly_stats = self.events().groupBy(
            concat(lit("hour="), _hour_partition()).alias("name"), hour_start
        )
        hourly_stats = hourly_stats.agg(
            count("*").alias("event_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        write_counts_df = self.spark.createDataFrame(
            write_counts, "name string, appends long, rewrites long"
        )
        return hourly_stats.join(write_counts_df, "name").drop("name")

    def _hours(self) -> dict[str, dict]:
        return next(
            (
                (self._writes / name).read_json(_HOURS_FILE)
                for name in reversed(self._writes.names())
            ),
            {},
        )

    def _read(self, segments: list[str]) -> DataFrame:
        if not segments:
            return create_empty_df(self.spark, ARRIVALS.schema)
        return self.spark.read.schema(ARRIVALS.schema).parquet(
            *((self._writes / segment).path for segment in segments)
        )

    def _store(self, df: DataFrame, commit_name: str, write_type: str) -> None:
        manifest = self._hours()
        with self._writes.publishing(commit_name) as commit_dir:
            writer = (
                df.withColumn("hour", _hour_partition())
                .hint("rebalance", "hour")
                .write.partitionBy("hour")
            )
            writer.option("maxRecordsPerFile", self.file_rows).mode("append").parquet(
                commit_dir.path
            )
            written_partitions = commit_dir.names()
            for partition in written_partitions:
                hour = manifest.setdefault(
                    partition, {"pieces": [], "appends": 0, "rewrites": 0}
                )
                hour["pieces"] = [
                    *(hour["pieces"] if write_type == "appends" else ()),
                    f"{commit_name}/{partition}",
                ]
                hour[write_type] += 1
            commit_dir.write_json(_HOURS_FILE, manifest)
        self._own_pieces |= {
            f"{commit_name}/{partition}": commit_dir / partition
            for partition in written_partitions
        }


def _hour_partition() -> Column:
    return coalesce(period_number("event_time", HOUR_S).cast("string"), lit("unknown"))
