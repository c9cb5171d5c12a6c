"""Recorded source tables, each a Parquet file or directory ``NAME.parquet`` with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.wire_format import EVENT_SCHEMA


@dataclass(frozen=True)
class SourceTable:
    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table by name from ``data_dir``."""
        return self.load(spark, f"{data_dir}/{self.name}.parquet")

    def load(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet data at ``path`` with this table's schema."""
        return spark.read.schema(self.schema).parquet(path)


# One row per delivery on a topic. Unparseable event fields are null.
ARRIVALS = SourceTable(
    "event_arrivals",
    f"arrival_id long, arrived_at timestamp, partition_id long, run_id long, {EVENT_SCHEMA}",
)
# Raw topic dump. Rows with the same partition and offset are duplicates.
TOPIC_RECORDS = SourceTable(
    "topic_records",
    "partition_id long, record_offset long, appended_at timestamp, "
    "record_key string, record_value string",
)
# Events as created by their producers. Rows with the same run and sequence number are duplicates.
OUTBOX = SourceTable("event_outbox", f"run_id long, seq long, {EVENT_SCHEMA}")
# One row per producer run. Unspecified options are null.
PRODUCER_RUNS = SourceTable(
    "producer_runs",
    "run_id long, send_mode string, event_count long, interval_ms long, started_at timestamp",
)
# One row per run of a counting job.
JOB_RUNS = SourceTable(
    "job_runs", "job_id long, topic string, setting_id long, started_at timestamp"
)
# Console output of the counting jobs. Rows with the same job and line number are duplicates.
JOB_LOG = SourceTable("job_log", "job_id long, line_no long, line_text string")
# Counting job configurations. Unspecified options are null.
WINDOW_SETTINGS = SourceTable(
    "window_settings",
    "setting_id long, window_s long, watermark_s long, lateness_s long",
)
# Events from an external system. Its timestamps have no time zone; the timestamp type reads them as UTC.
FOREIGN_EVENTS = SourceTable(
    "events",
    "event_id long, ts timestamp, user_id long, event_type string, value double",
)
