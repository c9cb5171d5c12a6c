"""The learned watermark accounts for every event and outperforms a fixed watermark delay."""

from collections import Counter
from functools import partial
from math import ceil
from statistics import mean

import pytest

from tests import brute_force
from tests.feeding import FileStreamFeeder, split_into_batches
from tests.support import MINUTE, SECOND, assert_same_rows, micros_at, arrow_to_rows
from tests.test_restarts import held_rows
from tidemark.sources.replay import replay_arrivals
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.job import progress
from tidemark.streaming.learned_watermark import (
    LearnedWatermarkJob,
    WatermarkDelayPolicy,
)


def window_start(row):
    return row["event_time"] - row["event_time"] % (10 * SECOND)


def make_partitioned_arrivals(deliveries):
    """Build sorted arrival rows from (partition, event time, arrival time) tuples, with times in seconds."""
    rows = (
        {
            "partition_id": p,
            "event_time": micros_at(event_s),
            "arrived_at": micros_at(arrival_s),
        }
        for p, event_s, arrival_s in deliveries
    )
    return brute_force.sort_by_arrival(
        row | {"arrival_id": n} for n, row in enumerate(rows)
    )


def assert_no_events_lost(spark, job, rows):
    fired = {window["window_start"]: window for window in arrow_to_rows(job.result())}
    counted = [
        r
        for r in rows
        if window_start(r) in fired
        and r["arrived_at"] < fired[window_start(r)]["fired_at"]
    ]
    missed_ids = [row["arrival_id"] for row in arrow_to_rows(job.missed.read())]

    assert Counter(map(window_start, counted)) == {
        start: window["event_count"] for start, window in fired.items()
    }
    assert len({*missed_ids, *(row["arrival_id"] for row in counted)}) == len(
        missed_ids
    ) + len(counted)
    assert len(counted) + len(missed_ids) + (
        progress(spark, job.folder.path)["open_events"] or 0
    ) == len(rows)


@pytest.mark.parametrize("size", ["recorded", "recorded_dense"])
def test_counts_more_events_than_fixed_delay_with_same_mean(
    spark, request, tmp_path, size
):
    tables = request.getfixturevalue(size)
    job = LearnedWatermarkJob(spark, str(tmp_path))
    windows = arrow_to_rows(replay_arrivals(job, tables.path, "partition_id"))
    rows = brute_force.sort_by_arrival(tables.rows(ARRIVALS))
    fixed_delay_s = ceil(mean(w["wait_s"] for w in windows))

    baseline_count = sum(
        row["arrived_at"] < window_start(row) + (10 + fixed_delay_s) * SECOND
        for row in rows
    )
    assert sum(window["event_count"] for window in windows) > baseline_count
    assert_no_events_lost(spark, job, rows)


def test_window_stays_open_while_events_keep_arriving(spark, tmp_path):
    rows = make_partitioned_arrivals(
        [(0, 1, 2), (0, 2, 14), (0, 3, 19.9), (0, 4, 25), (0, 31, 45), (0, 50, 50)]
    )
    job = FileStreamFeeder(spark, tmp_path, LearnedWatermarkJob, ARRIVALS).send(rows)

    assert_same_rows(
        job.result(), [(micros_at(0), micros_at(10), 3, 5, 15, micros_at(25))]
    )
    assert_same_rows(
        job.missed.read().select("event_time"), [(micros_at(4),), (micros_at(31),)]
    )
    assert progress(spark, job.folder.path)["open_events"] == 1


def test_learns_large_delays_and_new_partition_falls_back_to_topic_delay(
    spark, tmp_path
):
    history = [
        (partition, n, n + delay)
        for n in range(600)
        for partition, delay in ((0, 1_000), (1, 0))
    ]
    probes = [
        (0, 2_000, 2_000),
        (1, 2_010, 2_010),
        (2, 2_020, 2_020),
        (1, 3_500, 3_500),
    ]
    job_factory = partial(
        LearnedWatermarkJob, policy=WatermarkDelayPolicy(blend_events=20)
    )
    fired_df = (
        FileStreamFeeder(spark, tmp_path, job_factory, ARRIVALS)
        .send(make_partitioned_arrivals(history + probes))
        .result()
    )

    learned_delays = {
        row["window_start"]: row["learned_wait_s"] for row in arrow_to_rows(fired_df)
    }
    assert [learned_delays[micros_at(start)] for start in (2_000, 2_010, 2_020)] == [
        1_024,
        0,
        1_024,
    ]


def test_batching_and_crashes_preserve_results_and_expired_state_is_evicted(
    spark, odd, tmp_path
):
    job_factory = partial(
        LearnedWatermarkJob,
        policy=WatermarkDelayPolicy(period_s=300, history_periods=3, blend_events=10),
    )
    rows = brute_force.sort_by_arrival(odd.rows(ARRIVALS))
    feeder = FileStreamFeeder(spark, tmp_path / "cut", job_factory, ARRIVALS)
    single_batch_job = FileStreamFeeder(
        spark, tmp_path / "whole", job_factory, ARRIVALS
    ).send(rows)
    for batch_id, batch in enumerate(split_into_batches(rows, 4, 0)):
        job = feeder.send_with_crash(batch) if batch_id == 1 else feeder.send(batch)

    assert_same_rows(job.result(), arrow_to_rows(single_batch_job.result()))
    assert_no_events_lost(spark, job, rows)
    next_day = rows[-1]["arrived_at"] + 24 * 60 * MINUTE
    next_day_row = rows[-1] | {
        "arrival_id": 10**6,
        "arrived_at": next_day,
        "event_time": next_day,
    }
    assert held_rows(spark, feeder.send([next_day_row])) <= 6
