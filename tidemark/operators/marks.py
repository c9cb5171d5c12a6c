"""Dashboard refresh times (marks): the end of each minute with at least one arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from tidemark.functions.instants import MINUTE_S, floor_timestamp, shift_timestamp
from tidemark.settings import require_at_least


def mark_time() -> Column:
    """Return the end of the minute in which a row arrived, as ``mark_time``."""
    return shift_timestamp(floor_timestamp("arrived_at", MINUTE_S), MINUTE_S).alias(
        "mark_time"
    )


def aggregate_trailing_minutes(
    per_minute: DataFrame, minutes: int, *aggregates: Column
) -> DataFrame:
    """Aggregate ``per_minute`` over a trailing window of ``minutes`` at each of its ``mark_time`` values."""
    require_at_least(1, minutes=minutes)
    target_mark_time = timestamp_seconds(
        unix_seconds("mark_time") + col("age") * MINUTE_S
    )
    return (
        per_minute.withColumn("age", explode(sequence(lit(0), lit(minutes - 1))))
        .groupBy(target_mark_time.alias("mark_time"))
        .agg(F.min("age").alias("age"), *aggregates)
        .filter(col("age") == 0)
        .drop("age")
    )
