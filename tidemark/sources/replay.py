"""Replay recorded traffic through a streaming job in its original arrival order."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, least, lit, unix_micros

from tidemark.distributed.sizing import get_rows_per_task
from tidemark.distributed.staging import FAST_WRITE_OPTIONS
from tidemark.functions.frames import Extent
from tidemark.functions.instants import floor_div, period_number
from tidemark.operators.clock import ARRIVAL_ORDER
from tidemark.session import shared_folder
from tidemark.sinks.folders import Folder
from tidemark.sources.files import read_file_stream
from tidemark.sources.tables import ARRIVALS, TOPIC_RECORDS
from tidemark.streaming.job import StreamJob

REPLAY_BATCHES = "spark.tidemark.replayBatches"
BATCH = "batch"

# Approximate number of tasks that each core runs per micro-batch.
_WAVES_PER_BATCH = 4


def replay(job: StreamJob, df: DataFrame, time_col: str) -> DataFrame:
    """Run ``job`` over ``df``, ordered by the non-null column ``time_col``, and return its result."""
    return replay_tables(job, [(df, time_col)])


def replay_arrivals(job: StreamJob, data_dir: str, *extra_cols: str) -> DataFrame:
    """Replay the recorded arrivals, selecting the arrival-order columns, event time and ``extra_cols``."""
    arrivals_df = ARRIVALS.read(job.spark, data_dir)
    return replay(
        job, arrivals_df.select(*ARRIVAL_ORDER, "event_time", *extra_cols), "arrived_at"
    )


def replay_topic(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the recorded topic without its record keys."""
    return replay(
        job, TOPIC_RECORDS.read(job.spark, data_dir).drop("record_key"), "appended_at"
    )


def replay_by_period(
    job: StreamJob, df: DataFrame, time_col: str, period_s: int
) -> DataFrame:
    """Replay one micro-batch per non-empty epoch-aligned period, for jobs that depend on batch boundaries."""
    run_micro_batches(job, [df.withColumn(BATCH, period_number(time_col, period_s))])
    return job.result()


def replay_tables(job: StreamJob, tables: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Run ``job`` over one stream per table, each ordered by its given timestamp column.

    The first table's time range is split into equal periods, so the job must not depend on batch boundaries.
    """
    extent = Extent.of(*tables[0])
    num_batches = _period_count(job.spark, extent.row_count)
    start_us = extent.first or 0
    end_us = extent.last or 0

    def get_batch_id(time_col: str) -> Column:
        batch_id = floor_div(
            unix_micros(time_col) - start_us, (end_us - start_us) // num_batches + 1
        )
        return least(greatest(batch_id, lit(0)), lit(num_batches - 1))

    run_micro_batches(
        job, [df.withColumn(BATCH, get_batch_id(time_col)) for df, time_col in tables]
    )
    return job.result()


def run_micro_batches(
    job: StreamJob, tables: Sequence[DataFrame], input_dirs: Sequence[Folder] = ()
) -> None:
    """Run ``job`` over one stream per table, with one micro-batch per distinct value of the ``BATCH`` column.

    Rows are staged once, without a shuffle. Each batch is moved into the stream's input directory after the job
    finishes the previous one. Input directories are deleted afterwards unless supplied as ``input_dirs``.
    """
    spark = job.spark
    with Folder(spark, shared_folder(spark)).scratch() as scratch_dir:
        input_dirs = input_dirs or [
            scratch_dir / f"watched-{n}" for n in range(len(tables))
        ]
        staging_dirs = [scratch_dir / f"waiting-{n}" for n in range(len(tables))]
        streams = []
        for df, staging_dir, input_dir in zip(tables, staging_dirs, input_dirs):
            df.write.options(**FAST_WRITE_OPTIONS).partitionBy(BATCH).parquet(
                staging_dir.path
            )
            input_dir.create()
            streams.append(
                read_file_stream(spark, input_dir.path, df.drop(BATCH).schema)
            )
        batches = sorted(
            {name for d in staging_dirs for name in d.names()},
            key=lambda name: int(name.split("=")[1]),
        )

        with job.running(*streams) as process_available:
            for name in batches:
                for staging_dir, input_dir in zip(staging_dirs, input_dirs):
                    if (staging_dir / name).exists():
                        (staging_dir / name).move_to(input_dir / name)
                process_available()


def _period_count(spark: SparkSession, row_count: int) -> int:
    """Return the configured batch count, or enough batches (at least two) for each to fit the cluster's capacity."""
    rows_per_batch = (
        _WAVES_PER_BATCH
        * spark.sparkContext.defaultParallelism
        * get_rows_per_task(spark)
    )
    return int(
        spark.conf.get(REPLAY_BATCHES, None) or max(2, ceil(row_count / rows_per_batch))
    )
