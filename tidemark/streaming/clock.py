"""Compute the exact stream clock for each event in a micro-batch, continuing from previous batches."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest

from tidemark.functions.instants import shift_timestamp
from tidemark.operators.clock import with_clock
from tidemark.operators.lateness import TimestampedEvents
from tidemark.streaming.job import MicroBatch


def get_events_with_clock(batch: MicroBatch) -> TimestampedEvents:
    """Return the batch's arrivals with ``clock`` and ``clock_after`` columns, and advance the batch's clock."""
    extent = batch.extent("event_time")
    previous_clock = batch.clock()
    events_df = with_clock(batch.rows, row_count=extent.row_count)
    clock_cols = {
        name: greatest(name, previous_clock) for name in ("clock", "clock_after")
    }
    batch.advance(extent.last)
    return TimestampedEvents(
        events_df.withColumns(clock_cols), extent.row_count, batch.values["clock"]
    )


def is_behind_watermark(delay_s: int) -> Column:
    """Return whether an event is more than ``delay_s`` seconds behind the stream clock."""
    return col("event_time") < shift_timestamp("clock_after", -delay_s)
