"""Tests that a backlog is processed in batches and that each batch is reported exactly once."""

from itertools import batched
from math import ceil

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, test_topics
from tests.feeding import crashing_after_publication
from tests.support import assert_same_rows, frame
from tidemark.jobs.backlog import drain_backlog
from tidemark.plans import topics
from tidemark.sources.tables import TOPIC_RECORDS
from tidemark.streaming.window_count import WindowCountJob


def expected_progress(batches):
    times, prev_firing_count, remaining = [], 0, sum(map(len, batches))
    for batch_number, batch in enumerate(batches, 1):
        valid_times = [row["event_time"] for row in batch if not row["reason"]]
        outcomes, firings = brute_force.simulate_windows(times + valid_times)
        batch_outcomes = [outcome for _, outcome in outcomes[len(times) :]]
        counts = (
            len(batch),
            len(batch) - len(valid_times),
            batch_outcomes.count("late"),
            batch_outcomes.count("dropped"),
        )
        times, remaining = times + valid_times, remaining - len(batch)
        yield batch_number, *counts, len(firings) - prev_firing_count, remaining, max(
            times, default=None
        )
        prev_firing_count = len(firings)


def test_reports_progress_for_each_of_twenty_batches(spark, odd):
    records = test_topics.records(odd)
    batches = list(batched(records, ceil(len(records) / 20)))

    assert_same_rows(
        topics.backlog_drain_job(spark, odd.path), expected_progress(batches)
    )


def test_drain_resumes_after_crash_and_picks_up_new_records(spark, odd, tmp_path):
    records = test_topics.records(odd)
    with crashing_after_publication(3), pytest.raises(StreamingQueryException):
        drain_backlog(
            frame(spark, records[:250], TOPIC_RECORDS.schema), str(tmp_path), 300
        )
    progress = drain_backlog(TOPIC_RECORDS.read(spark, odd.path), str(tmp_path), 300)

    assert_same_rows(
        progress, expected_progress([records[:250], *batched(records[250:], 300)])
    )
    assert_same_rows(
        WindowCountJob(spark, str(tmp_path)).result(), test_topics.expected_firings(odd)
    )
