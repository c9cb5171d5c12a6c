"""Tests for on-time window firings, late firings and dropped events."""

from collections import Counter
from functools import partial

import pytest

from tests import brute_force
from tests.feeding import FileStreamFeeder
from tests.support import (
    BASE_TIMESTAMP,
    SECOND,
    make_arrivals,
    assert_same_rows,
    micros_at,
    frame,
    arrow_to_rows,
)
from tidemark.operators import panes
from tidemark.operators.lateness import classify_lateness
from tidemark.plans import trailing, watermarks
from tidemark.settings import OptionError, WindowSettings
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.native import TriggerPaneJob
from tidemark.streaming.panes import PaneJob

# Event times in seconds for each batch, and the expected firings as (window start, pane, count).
EVENT_TIME_BATCHES = [
    [1, 3, 14.999],
    [2, 15.0],
    [4, 19.999],
    [5, 5.5, 20.0],
    [6, 60],
    [15, 16, 17],
]
EXPECTED_FIRINGS = [(0, 0, 3), (0, 1, 4), (0, 2, 5), (0, 3, 6), (10, 0, 3), (20, 0, 1)]
EXPECTED_DROPPED = [6, 15, 16, 17]


def events(spark, seconds):
    return frame(spark, make_arrivals(seconds), ARRIVALS.schema)


def firings(panes_df):
    rows = arrow_to_rows(panes_df)
    return sorted(
        ((r["window_start"] - BASE_TIMESTAMP) // SECOND, r["pane_no"], r["event_count"])
        for r in rows
    )


def test_batch_fires_expected_panes_and_drops_expired_events(spark):
    events_df = events(spark, [time for batch in EVENT_TIME_BATCHES for time in batch])
    dropped_df = (
        classify_lateness(events_df)
        .events.filter("outcome = 'dropped'")
        .select("event_time")
    )

    assert firings(panes.panes(events_df)) == EXPECTED_FIRINGS
    assert_same_rows(dropped_df, [(micros_at(time),) for time in EXPECTED_DROPPED])


@pytest.mark.parametrize("make", [PaneJob, TriggerPaneJob])
def test_stream_fires_each_pane_in_expected_micro_batch(spark, tmp_path, make):
    feeder = FileStreamFeeder(spark, tmp_path, make, ARRIVALS)
    sent_count = 0
    snapshots = []
    for batch in EVENT_TIME_BATCHES:
        snapshots.append(
            firings(feeder.send(make_arrivals(batch, first_id=sent_count)).result())
        )
        sent_count += len(batch)

    assert snapshots == [EXPECTED_FIRINGS[:count] for count in (0, 1, 2, 4, 6, 6)]


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        ([0, 9.999999, 10, 14.999999], []),
        ([0, 9.999999, 10, 15], [(0, 0, 2)]),
        ([1, 19.999999, 2], [(0, 0, 1), (0, 1, 2)]),
        ([1, 20, 2], [(0, 0, 1)]),
        ([15, 1], [(0, 1, 1)]),
    ],
    ids=[
        "still open",
        "just fired",
        "just in time",
        "just too late",
        "first event is late",
    ],
)
def test_firing_and_lateness_boundaries_have_microsecond_precision(
    spark, seconds, expected
):
    assert firings(panes.panes(events(spark, seconds))) == expected


@pytest.mark.parametrize("options", [(1, 0, 0), (7, 3, 0), (4, 0, 30), (60, 45, 10)])
def test_matches_per_event_simulation_across_window_settings(
    spark, odd_in_small_tasks, tmp_path, options
):
    settings = WindowSettings(*options)
    rows = brute_force.sort_by_arrival(odd_in_small_tasks.rows(ARRIVALS))
    outcomes, expected = brute_force.simulate_windows(
        (row["event_time"] for row in rows), settings
    )
    arrivals_df = ARRIVALS.read(spark, odd_in_small_tasks.path)
    columns = ("window_start", "pane_no", "event_count")
    feeder = FileStreamFeeder(
        spark, tmp_path, partial(PaneJob, settings=settings), ARRIVALS
    )
    feeder.send(rows[:250])

    assert_same_rows(
        classify_lateness(arrivals_df, settings).events.select(
            "window_start", "outcome"
        ),
        outcomes,
    )
    assert_same_rows(
        panes.panes_with_triggering_arrivals(arrivals_df, settings).select(*columns),
        expected,
    )
    assert_same_rows(feeder.send(rows[250:]).result().select(*columns), expected)


def test_in_order_events_are_all_on_time(spark):
    classified = classify_lateness(
        events(spark, [n * 0.7 for n in range(300)]), WindowSettings(10, 0, 0)
    )

    assert Counter(
        row["outcome"] for row in arrow_to_rows(classified.events.select("outcome"))
    ) == {"on_time": 300}


@pytest.mark.parametrize("options", [(0, 5, 5), (10, -1, 5), (10, 5, -1), (2.5, 5, 5)])
def test_rejects_invalid_window_settings(options):
    with pytest.raises(OptionError):
        WindowSettings(*options)


def test_adaptive_watermark_bounds_match_reference(spark, tables):
    expected = brute_force.compute_adaptive_bounds(tables.rows(ARRIVALS))

    assert_same_rows(watermarks.adaptive_watermark(spark, tables.path), expected)


def test_trailing_window_counts_exactly_the_unexpired_events(spark, tables):
    expected = brute_force.compute_trailing_counts(tables.rows(ARRIVALS))

    assert_same_rows(trailing.trailing_30m_job(spark, tables.path), expected)
