"""Load the console logs of counting jobs into a table with the latest count for each window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, min_by, pmod, xxhash64

from tidemark.distributed.staging import spooled
from tidemark.functions.instants import DAY_S, floor_div, period_number
from tidemark.operators.codec import filter_accepted, filter_rejected
from tidemark.operators.job_logs import parse_log_lines, summarize_logged_windows
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import AppendTable, MergeTable

_NUM_SHARDS = 4_096
_JOBS_PER_SHARD = 64
_LINE_KEY_COLUMNS = ["job_id", "line_no"]
_WINDOW_BOUNDS_SCHEMA = "window_start timestamp, window_end timestamp"


class WindowLogStore:
    """Tables of parsed log ``summaries``, the latest window ``counts``, and a ``quarantine`` of malformed lines.

    Loads may overlap and arrive out of order, because only new lines are merged into the counts. The
    tables are sharded by job and day, and each load reads and rewrites only the affected shards.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        # Jobs that start together have adjacent IDs, so a load touches few shards.
        job_bucket = floor_div(col("job_id"), _JOBS_PER_SHARD)
        self._job_shard = pmod(job_bucket, _NUM_SHARDS)
        self._window_shard = pmod(
            xxhash64(job_bucket, period_number("window_start", DAY_S)), _NUM_SHARDS
        )
        line_key_schema = "shard long, job_id long, line_no long"
        self.summaries = AppendTable(
            folder / "summaries",
            f"{line_key_schema}, {_WINDOW_BOUNDS_SCHEMA}, event_count long",
            partition_by=["shard"],
        )
        self.quarantine = AppendTable(
            folder / "quarantine",
            f"{line_key_schema}, line_text string, reason string",
            partition_by=["shard"],
        )
        self.counts = MergeTable(
            folder / "counts",
            f"job_id long, {_WINDOW_BOUNDS_SCHEMA}, firings long, first_count long, event_count long, "
            "first_line_no long, last_line_no long",
            rule={
                "firings": F.sum("firings"),
                "first_count": min_by("first_count", "first_line_no"),
                "event_count": max_by("event_count", "last_line_no"),
                "first_line_no": F.min("first_line_no"),
                "last_line_no": F.max("last_line_no"),
            },
            shard_by=self._window_shard,
            shards=_NUM_SHARDS,
        )

    def load(self, log: DataFrame) -> None:
        with spooled(parse_log_lines(log)) as lines:
            _append_new_lines(
                self.quarantine,
                filter_rejected(lines).withColumn("shard", self._job_shard),
            )
            _append_new_lines(
                self.summaries,
                filter_accepted(lines).withColumn("shard", self._window_shard),
            )
        # This also recovers lines that an interrupted load appended but never merged.
        for label in sorted(set(self.summaries.labels()) - set(self.counts.labels())):
            self.counts.merge(
                summarize_logged_windows(self.summaries.read(label)), label
            )

    def read(self) -> DataFrame:
        return self.counts.read().drop("first_line_no")


def _append_new_lines(table: AppendTable, lines: DataFrame) -> None:
    """Append the ``lines`` that are not already in ``table``.

    Shard assignment is deterministic, so only the affected shards are scanned for duplicates.
    """
    if table.labels():
        [(shards,)] = lines.agg(collect_set("shard")).collect()
        lines = lines.join(
            table.read().filter(col("shard").isin(shards)),
            _LINE_KEY_COLUMNS,
            "left_anti",
        )
    table.append(lines, table.next_label())
