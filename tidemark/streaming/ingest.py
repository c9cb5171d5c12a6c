"""Streaming jobs that ingest a raw topic and monitor its reject rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tidemark.functions.instants import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    floor_timestamp,
    period_number,
)
from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.operators.clock import RECORD_ORDER
from tidemark.operators.codec import (
    DECODED_SCHEMA,
    QUARANTINE_SCHEMA,
    REJECT_REASONS,
    filter_accepted,
    filter_rejected,
)
from tidemark.sinks.tables import AppendTable, MergeTable
from tidemark.sources.files import read_file_stream
from tidemark.streaming.job import MicroBatch, StatefulJob
from tidemark.streaming.offsets import ProcessedOffsets


class IngestJob(StatefulJob):
    """Writes each record exactly once: to ``events``, partitioned by UTC event date and hour, or to ``rejects``.

    Records may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.events = AppendTable(
            self.folder / "events",
            f"{DECODED_SCHEMA}, event_date date, event_hour int",
            partition_by=("event_date", "event_hour"),
        )
        self.rejects = AppendTable(self.folder / "rejects", QUARANTINE_SCHEMA)
        self._taken = ProcessedOffsets(self.folder / "taken")

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(*RECORD_ORDER, "record_value")

    def process(self, batch: MicroBatch) -> None:
        records = self._taken.decode_new(batch, *EVENT_FIELDS)
        partition_cols = {
            "event_date": date_from_unix_date(
                period_number("event_time", DAY_S).cast("int")
            ),
            "event_hour": pmod(period_number("event_time", HOUR_S), 24).cast("int"),
        }
        batch.append(self.events, filter_accepted(records).withColumns(partition_cols))
        batch.append(self.rejects, filter_rejected(records))

    def arrivals(self) -> DataFrame:
        """Return the ingested events as a stream of arrivals that any number of window jobs can read.

        Within a partition, arrival ids increase with the offset, starting from a hash of the partition id.
        """
        self.events.folder.create()
        arrival_cols = {
            "arrival_id": shiftrightunsigned(xxhash64("partition_id"), 2)
            + col("record_offset"),
            "arrived_at": col("appended_at"),
            "run_id": lit(None).cast("long"),
        }
        ingested = read_file_stream(self.spark, self.events.folder.path, DECODED_SCHEMA)
        return ingested.withColumns(arrival_cols).drop("record_offset", "appended_at")

    def result(self) -> DataFrame:
        """Summarize the ingested records by destination and hour."""

        def read_with_hour(
            table: AppendTable, destination: str, time_col: str
        ) -> DataFrame:
            hour = floor_timestamp(time_col, HOUR_S).alias("hour_start")
            return table.read().select(
                lit(destination).alias("destination"), hour, "appended_at"
            )

        return (
            read_with_hour(self.events, "events", "event_time")
            .unionByName(read_with_hour(self.rejects, "rejects", "appended_at"))
            .groupBy("destination", "hour_start")
            .agg(
                count("*").alias("records"),
                F.min("appended_at").alias("first_appended_at"),
                F.max("appended_at").alias("last_appended_at"),
            )
        )


class RejectRateJob(StatefulJob):
    """Maintains per-minute record counts, and reject counts by reason, in ``minutes``.

    Records are bucketed by broker timestamp. Redelivered records are counted only once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        count_cols = ("records", *REJECT_REASONS)
        self.minutes = MergeTable(
            self.folder / "minutes",
            ", ".join(
                ["minute_start timestamp", *(f"{name} long" for name in count_cols)]
            ),
            rule={name: F.sum(name) for name in count_cols},
            shard_by=period_number("minute_start", DAY_S),
        )
        self._taken = ProcessedOffsets(self.folder / "taken")

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(*RECORD_ORDER, "record_value")

    def process(self, batch: MicroBatch) -> None:
        records = self._taken.decode_new(batch)
        reject_counts = (
            count_if(col("reason") == reason).alias(reason) for reason in REJECT_REASONS
        )
        by_minute = records.groupBy(
            floor_timestamp("appended_at", MINUTE_S).alias("minute_start")
        )
        batch.merge(
            self.minutes, by_minute.agg(count("*").alias("records"), *reject_counts)
        )

    def result(self) -> DataFrame:
        """Return each minute's reject rate and most frequent reject reason, breaking ties alphabetically."""
        reject_count = sum(col(reason) for reason in REJECT_REASONS)
        sort_keys = (
            struct((-col(reason)).alias("lead"), lit(reason).alias("name"))
            for reason in REJECT_REASONS
        )
        return self.minutes.read().select(
            "minute_start",
            "records",
            reject_count.alias("rejected"),
            (reject_count / col("records")).alias("reject_share"),
            when(reject_count > 0, least(*sort_keys)["name"]).alias("top_reason"),
        )
