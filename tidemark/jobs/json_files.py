"""Import and export events as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.wire_format import EVENT_SCHEMA, serialize_event
from tidemark.jobs.rejects import quarantine_rejects
from tidemark.operators.codec import validate_required_fields
from tidemark.sinks.folders import Folder


def normalize_external_events(external_events: DataFrame) -> DataFrame:
    """Convert a table with numeric IDs and a ``ts`` timestamp column to the four-field event schema."""
    return external_events.select(
        col("event_id").cast("string"),
        col("user_id").cast("string"),
        "event_type",
        col("ts").alias("event_time"),
    )


def export_events(events: DataFrame, path: str) -> str:
    """Write complete events as JSON Lines, quarantine the rest in ``rejects``, and return the output path.

    Exports are never overwritten, so ``path`` must not already contain one.
    """
    folder = Folder(events.sparkSession, path)
    valid_events = quarantine_rejects(
        validate_required_fields(events), (folder / "rejects").path
    )
    with folder.publishing("events") as output_folder:
        valid_events.select(serialize_event()).write.mode("append").text(
            output_folder.path
        )
    return output_folder.path


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from a JSON Lines folder, failing on any line that does not match the schema."""
    return (
        spark.read.schema(EVENT_SCHEMA)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(path)
    )
