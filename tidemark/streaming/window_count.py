"""The main job: count a topic's JSON events per tumbling event-time window, and log every firing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.summary_lines import format_summary_line
from tidemark.operators.clock import RECORD_ORDER
from tidemark.operators.codec import (
    QUARANTINE_SCHEMA,
    RECORD_ID,
    InvalidRecordError,
    filter_accepted,
    filter_rejected,
)
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings
from tidemark.sinks.tables import AppendTable, text_lines_table
from tidemark.streaming.job import MicroBatch
from tidemark.streaming.ledger import Ledger, WindowJob
from tidemark.streaming.offsets import ProcessedOffsets

WINDOW_LOG = logging.getLogger("tidemark.windows")


class WindowCountJob(WindowJob):
    """Counts all valid records of a topic per window, with allowed lateness.

    Each firing is written to the ``firings`` table and, as a summary line, to the ``lines`` text folder.
    With ``console``, the lines are also logged to ``WINDOW_LOG``, where a retried batch may produce
    duplicates. Invalid records go to ``quarantine``, and redelivered records are deduplicated. If a
    record is delivered out of order, its lateness is evaluated at the point it is first received.

    With ``strict``, the job instead fails on the first invalid record, before any of its batch is written.
    """

    order = RECORD_ORDER

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: WindowSettings = DEFAULT_SETTINGS,
        *,
        console: bool = False,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, path, settings)
        self.console, self.strict = console, strict
        self.firings = AppendTable(
            self.folder / "firings",
            "window_start timestamp, window_end timestamp, pane_no long, event_count long, line string",
        )
        self.lines = text_lines_table(self.folder / "lines")
        self.quarantine = AppendTable(self.folder / "quarantine", QUARANTINE_SCHEMA)
        self.taken = ProcessedOffsets(self.folder / "taken")

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(*RECORD_ORDER, "record_value")

    def process(self, batch: MicroBatch) -> None:
        self.count(batch, self.taken.decode_new(batch, "event_time"))

    def count(self, batch: MicroBatch, records: DataFrame) -> Ledger:
        if self.strict and (
            invalid_record := filter_rejected(records)
            .orderBy(*RECORD_ORDER)
            .select(*RECORD_ID, "reason")
            .first()
        ):
            raise InvalidRecordError(*invalid_record)
        batch.append(self.quarantine, filter_rejected(records))
        window_state = self.post(batch, filter_accepted(records))
        if window_state.pane_count:
            batch.start(
                self._fire,
                window_state.new_panes().withColumn("line", format_summary_line()),
                batch.label,
            )
        return window_state

    def _fire(self, panes: DataFrame, label: str) -> None:
        """Write the firings once, sorted within each file, then read them back to emit the summary lines."""
        self.firings.append(
            panes.sortWithinPartitions("window_start", "pane_no"), label
        )
        self.lines.append(self.firings.read(label), label)
        if self.console:
            for row in self.lines.read(label).toLocalIterator():
                WINDOW_LOG.info(row.line)

    def result(self) -> DataFrame:
        return self.firings.read()
