"""Quarantine invalid rows along with their rejection reason."""

from pyspark.sql import DataFrame

from tidemark.operators.codec import filter_accepted, filter_rejected
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import SnapshotTable


def quarantine_rejects(validated: DataFrame, path: str) -> DataFrame:
    """Write rows with a rejection ``reason`` to a new snapshot under ``path`` and return the valid rows."""
    table = SnapshotTable(
        Folder(validated.sparkSession, path), validated.schema.toNullable().toDDL()
    )
    table.replace(filter_rejected(validated))
    return filter_accepted(validated)
