"""Decode a topic dump into an events table, with lenient or strict validation and repair of rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.distributed.staging import materialize, spooled
from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.operators.codec import (
    DECODED_SCHEMA,
    QUARANTINE_SCHEMA,
    RECORD_ID,
    REPAIRS,
    InvalidRecordError,
    filter_accepted,
    decode,
    decode_and_deduplicate,
    filter_rejected,
)
from tidemark.operators.topic_audit import audit_strict_decoding
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import AppendTable, SnapshotTable


class EventStore:
    """A table of decoded ``events`` and a ``quarantine`` of raw rejects, keyed by partition and offset.

    Every operation skips records that are already stored, so it is safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        repair_flags_schema = ", ".join(f"{name} boolean" for name in REPAIRS)
        self.events = AppendTable(
            folder / "events", f"{DECODED_SCHEMA}, {repair_flags_schema}"
        )
        self.quarantine = SnapshotTable(folder / "quarantine", QUARANTINE_SCHEMA)

    def load(self, records: DataFrame) -> None:
        """Store valid records as events and quarantine invalid ones."""
        with spooled(decode_and_deduplicate(records, *EVENT_FIELDS)) as decoded:
            self._add_rejects(filter_rejected(decoded))
            self._add_events(_with_default_repair_flags(filter_accepted(decoded)))

    def load_rejects(self, records: DataFrame) -> None:
        """Quarantine invalid records without storing any events."""
        self._add_rejects(filter_rejected(decode_and_deduplicate(records)))

    def load_if_clean(self, records: DataFrame) -> DataFrame:
        """Store the events only if every record is valid, and return the per-partition validation report."""
        report = materialize(audit_strict_decoding(decode(records)))
        if report.filter(~col("passed")).isEmpty():
            self._add_events(
                _with_default_repair_flags(
                    filter_accepted(decode_and_deduplicate(records, *EVENT_FIELDS))
                )
            )
        return report

    def load_strictly(self, records: DataFrame) -> None:
        """Store the events, or store nothing and raise ``InvalidRecordError`` identifying an invalid record."""
        failed = self.load_if_clean(records).filter(~col("passed"))
        for partition_id, offset in (
            failed.select("partition_id", "first_bad_offset")
            .orderBy("partition_id")
            .take(1)
        ):
            is_first_invalid = (col("partition_id") == partition_id) & (
                col("record_offset") == offset
            )
            invalid_record = (
                decode(records.filter(is_first_invalid)).select("reason").first()
            )
            raise InvalidRecordError(partition_id, offset, invalid_record.reason)

    def redrive(self) -> None:
        """Apply the two supported repairs to quarantined records and move those that become valid to ``events``."""
        rejects = self.quarantine.read()
        recovered = materialize(
            filter_accepted(decode(rejects.drop("reason"), repair=True))
        )
        self._add_events(recovered)
        self.quarantine.replace(rejects.join(recovered, list(RECORD_ID), "left_anti"))

    def recovered(self) -> DataFrame:
        """Return the stored events that required a repair."""
        return self.events.read().filter(col("removed_members") | col("assumed_utc"))

    def _add_events(self, events: DataFrame) -> None:
        new_events = events.join(self.events.read(), list(RECORD_ID), "left_anti")
        self.events.append(new_events, self.events.next_label())

    def _add_rejects(self, rejects: DataFrame) -> None:
        quarantined = self.quarantine.read()
        existing_keys = quarantined.select(*RECORD_ID).union(
            self.recovered().select(*RECORD_ID)
        )
        new_rejects = rejects.select(*quarantined.columns).join(
            existing_keys, list(RECORD_ID), "left_anti"
        )
        self.quarantine.replace(quarantined.unionByName(new_rejects))


def _with_default_repair_flags(events: DataFrame) -> DataFrame:
    return events.withColumns(dict.fromkeys(REPAIRS, lit(False)))
