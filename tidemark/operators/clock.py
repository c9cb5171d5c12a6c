"""Compute the stream clock: the maximum event time seen so far."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull

from tidemark.distributed.running import Frame, running_max, with_running

ARRIVAL_ORDER = ("arrived_at", "arrival_id")
RECORD_ORDER = ("appended_at", "partition_id", "record_offset")


def filter_timestamped(arrivals: DataFrame) -> DataFrame:
    """Return rows with a non-null event time. Other rows cannot be assigned to a window."""
    return arrivals.filter(isnotnull("event_time"))


def with_clock(
    events: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    *,
    keys: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Return timestamped events with the stream clock before (``clock``) and after (``clock_after``) each one.

    ``clock`` is null for the first event. If ``keys`` is given, each group is treated as a separate stream.
    """
    clock_agg = {"clock": running_max("event_time", Frame.BEFORE)}
    # Count before filtering so that a Parquet table's row count can be read from its footers.
    row_count = events.count() if row_count is None else row_count
    events_with_clock = with_running(
        filter_timestamped(events),
        clock_agg,
        order=order,
        keys=keys,
        row_count=row_count,
    )
    return events_with_clock.withColumn("clock_after", greatest("clock", "event_time"))
