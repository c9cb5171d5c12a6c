"""Deduplicate a topic's records by offset, handling redelivery and out-of-order delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    unix_micros,
    when,
)

from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.instants import floor_div, timestamp_literal
from tidemark.operators.codec import decode_and_deduplicate
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import AppendTable
from tidemark.streaming.job import MicroBatch

_OFFSETS_PER_ROW = 64
# Number of batches whose append-time high-water mark is kept in state, so a small overlap avoids a full scan.
_RECENT_BATCHES = 16


class ProcessedOffsets:
    """Tracks a job's processed offsets as bitmaps in an append-only table.

    Duplicates share the same append time, so a record appended after everything in earlier batches
    must be new. Only the remaining records need a lookup, and there are none with in-order delivery.
    """

    def __init__(self, folder: Folder) -> None:
        self._table = AppendTable(
            folder,
            "partition_id long, block long, bits long, newest timestamp, batch string",
        )

    def decode_new(self, batch: MicroBatch, *fields: str) -> DataFrame:
        """Return the batch's unprocessed records, deduplicated, with the event ``fields`` or a rejection ``reason``."""
        needs_lookup = coalesce(
            col("appended_at") <= batch.clock("appended"), lit(False)
        )
        append_micros = unix_micros("appended_at")
        metrics = F.max(append_micros), F.min(when(needs_lookup, append_micros))
        records, _, max_append_micros, min_lookup_micros = materialize_with_metrics(
            decode_and_deduplicate(batch.rows, *fields), *metrics, store=batch.spool
        )

        offset = col("record_offset")
        bitmask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(offset, _OFFSETS_PER_ROW).cast("int")
        )
        records = records.withColumn("block", floor_div(offset, _OFFSETS_PER_ROW))
        if min_lookup_micros is not None:
            processed = self._taken_since(batch, min_lookup_micros).toDF(
                "taken_partition", "taken_block", "bits"
            )
            is_same_block = (col("partition_id") == col("taken_partition")) & (
                col("block") == col("taken_block")
            )
            is_processed = is_same_block & (col("bits").bitwiseAND(bitmask) != 0)
            out_of_order_records = batch.spool(
                records.filter(needs_lookup).join(processed, is_processed, "left_anti")
            )
            records = records.filter(~needs_lookup).union(out_of_order_records)

        block_aggs = (
            bit_or(bitmask).alias("bits"),
            F.max("appended_at").alias("newest"),
            lit(batch.label).alias("batch"),
        )
        batch.append(
            self._table, records.groupBy("partition_id", "block").agg(*block_aggs)
        )
        batch.advance(max_append_micros, "appended")
        high_water_marks = [
            *batch.values.get("reaches", []),
            (batch.label, batch.values["appended"]),
        ]
        batch.values["reaches"] = [
            entry for entry in high_water_marks if entry[1] is not None
        ][-_RECENT_BATCHES:]
        return records.drop("block")

    def _taken_since(self, batch: MicroBatch, micros: int) -> DataFrame:
        """Return offset bitmaps for append times from ``micros`` on, excluding earlier attempts at this batch."""
        labels = [
            label
            for label, high_water_mark in batch.values["reaches"]
            if high_water_mark >= micros
        ]
        processed = (
            self._table.read(*labels)
            if len(labels) < _RECENT_BATCHES
            else self._table.read()
        )
        overlapping_blocks = processed.filter(
            (col("newest") >= timestamp_literal(micros)) & (col("batch") != batch.label)
        )
        return overlapping_blocks.select("partition_id", "block", "bits")
