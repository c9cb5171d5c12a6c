"""Tests for materialized intermediate results, their metrics, and concurrent Spark actions."""

from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.feeding import FileStreamFeeder
from tests.support import make_arrivals
from tidemark.distributed.staging import (
    materialize,
    materialize_with_metrics,
    side_by_side,
    spool,
)
from tidemark.session import shared_folder
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.trailing import TrailingCountJob


@pytest.mark.parametrize("store", [materialize, spool])
def test_retried_task_is_not_double_counted(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    materialized_df, count, total = materialize_with_metrics(
        df, F.sum("id"), store=store
    )

    assert (count, total) == (100, 4_950)
    assert sorted(row.id for row in materialized_df.collect()) == list(range(100))


@pytest.mark.parametrize("store", [materialize, spool])
def test_metrics_are_returned_for_empty_input(spark, store):
    empty_df = spark.range(10).filter("id > 10").distinct()
    materialized_df, count, max_id = materialize_with_metrics(
        empty_df, F.max("id"), store=store
    )

    assert (materialized_df.collect(), count, max_id) == ([], 0, None)


def test_spool_writes_to_shared_folder(spark):
    [file] = spool(spark.range(3, numPartitions=1)).inputFiles()

    assert Path(urlparse(file).path).is_relative_to(shared_folder(spark))


def test_stream_cleans_up_spool_files_after_crash(spark, tmp_path):
    FileStreamFeeder(spark, tmp_path, TrailingCountJob, ARRIVALS).send_with_crash(
        make_arrivals([1, 2])
    )

    assert not list(tmp_path.rglob("_draft-*"))


def test_actions_run_concurrently_and_inherit_job_tags_for_cancellation(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_job_tags():
        barrier.wait()
        return sc.getJobTags()

    sc.addJobTag("caller")
    try:
        with side_by_side(spark) as submit:
            futures = [submit(get_job_tags), submit(get_job_tags)]
    finally:
        sc.removeJobTag("caller")
    assert all("caller" in future.result() for future in futures)


def test_action_failure_propagates_after_other_actions_finish(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(divmod, 1, 0)
        count_future = submit(spark.range(5).count)

    assert count_future.result(timeout=0) == 5
