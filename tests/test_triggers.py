"""With Spark's native watermark, whether an event is late depends only on earlier micro-batches."""

from collections import Counter

import pytest

from tests import brute_force
from tests.feeding import FileStreamFeeder
from tests.support import (
    BASE_TIMESTAMP,
    SECOND,
    make_arrivals,
    assert_same_rows,
    conf,
    group_rows_by,
)
from tidemark.distributed.sizing import ROWS_PER_TASK
from tidemark.plans import window_streams
from tidemark.settings import DEFAULT_SETTINGS
from tidemark.sources.replay import REPLAY_BATCHES
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.native import TriggerCountJob, TriggerPaneJob


def firings_by_batch(batches, settings):
    """Return (window start, pane, count) for each firing, advancing the watermark only between batches."""
    max_event_time, on_time, late = -float("inf"), Counter(), Counter()
    for batch in batches:
        for row in batch:
            start = row["event_time"] - row["event_time"] % (settings.window_s * SECOND)
            if max_event_time < start + settings.purge_after_s * SECOND:
                (
                    on_time
                    if max_event_time < start + settings.fire_after_s * SECOND
                    else late
                )[start] += 1
        max_event_time = max(max_event_time, *(row["event_time"] for row in batch))
    fired = (
        start
        for start in on_time | late
        if max_event_time >= start + settings.fire_after_s * SECOND
    )
    return [
        (start, n, on_time[start] + n)
        for start in fired
        for n in range(not on_time[start], late[start] + 1)
    ]


def test_panes_follow_hourly_batches_regardless_of_task_size(spark, recorded):
    rows = brute_force.sort_by_arrival(recorded.rows(ARRIVALS))
    hourly_batches = group_rows_by(
        rows, lambda row: row["arrived_at"] // (window_streams.TRIGGER_S * SECOND)
    )
    expected = firings_by_batch(
        hourly_batches.values(), window_streams.TRIGGER_SETTINGS
    )
    with conf(
        spark,
        {ROWS_PER_TASK: 100, REPLAY_BATCHES: 7, "spark.sql.shuffle.partitions": 2},
    ):
        panes_df = window_streams.trigger_window_panes(spark, recorded.path)

    assert any(pane for _, pane, _ in expected)
    assert_same_rows(
        panes_df.select("window_start", "pane_no", "event_count"), expected
    )


@pytest.mark.parametrize("make", [TriggerCountJob, TriggerPaneJob])
def test_pre_epoch_windows_fire_once_across_restarts_and_crash(spark, tmp_path, make):
    offset_s = -BASE_TIMESTAMP // SECOND - 1_000
    batches = [
        make_arrivals(offset_s + time for time in times)
        for times in ([1, 3], [2, 15], [4, 1_001], [5, 1_020])
    ]
    feeder = FileStreamFeeder(spark, tmp_path, make, ARRIVALS)
    with conf(spark, {"spark.sql.shuffle.partitions": 2}):
        for i, batch in enumerate(batches):
            job = feeder.send_with_crash(batch) if i == 1 else feeder.send(batch)

    firings = firings_by_batch(batches, DEFAULT_SETTINGS)
    expected = [
        (start, count)
        for start, pane, count in firings
        if make is TriggerPaneJob or not pane
    ]
    assert len(firings) == 4
    assert_same_rows(job.result().select("window_start", "event_count"), expected)
