"""Process a recorded backlog in bounded micro-batches, so that windows are logged while it is still being read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.distributed.running import Frame, running_count, with_running
from tidemark.distributed.staging import spooled
from tidemark.functions.instants import floor_div
from tidemark.operators.clock import RECORD_ORDER
from tidemark.operators.codec import RECORD_ID
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings, require_at_least
from tidemark.sources.replay import BATCH, run_micro_batches
from tidemark.streaming.audited_count import ProgressCountJob


def drain_backlog(
    records: DataFrame,
    path: str,
    batch_size: int,
    settings: WindowSettings = DEFAULT_SETTINGS,
    *,
    console: bool = False,
) -> DataFrame:
    """Count a topic dump from its earliest record, ``batch_size`` records at a time, and return per-batch progress.

    Batches are staged in an input folder under ``path``. A rerun after an interruption, or after the dump
    has grown, batches only the records that have not been staged yet.
    """
    require_at_least(1, portion_records=batch_size)
    spark = records.sparkSession
    job = ProgressCountJob(spark, path, settings, console=console)
    input_folder = job.folder / "portions"
    pending = job.prepare(records)
    staged_count = 0
    if staged_batches := input_folder.names():
        staged = spark.read.schema(pending.schema).parquet(input_folder.path)
        pending = pending.join(staged, list(RECORD_ID), "left_anti")
        staged_count = staged.count()

    with spooled(pending.distinct()) as pending:
        pending_count = pending.count()
        rank = {BATCH: running_count(Frame.BEFORE)}
        ranked = with_running(
            pending, rank, order=RECORD_ORDER, row_count=pending_count
        )
        run_micro_batches(
            job,
            [
                ranked.withColumn(
                    BATCH, len(staged_batches) + floor_div(col(BATCH), batch_size)
                )
            ],
            [input_folder],
        )
    remaining = staged_count + pending_count - col("records_so_far")
    progress = job.progress.read().withColumn("records_so_far", remaining)
    return progress.withColumnRenamed("records_so_far", "remaining_records")
