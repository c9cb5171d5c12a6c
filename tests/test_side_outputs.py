"""Tests for job side outputs: quarantine and reject tables, discarded events and partition layout."""

from operator import itemgetter

import pytest

from tests import brute_force, test_topics
from tests.odd_tables import format_iso_timestamp
from tests.support import SECOND, assert_same_rows
from tests.test_producer import get_outbox_events
from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.operators.watermarks import CLOCK_TOLERANCE_S
from tidemark.plans.catalog import QUERIES
from tidemark.sources.tables import ARRIVALS, PRODUCER_RUNS, WINDOW_SETTINGS


@pytest.fixture
def stored_by(spark, odd, tmp_path):
    """Provide a function that runs a query and returns the single output folder matching a glob pattern."""

    def run_query(query_name, pattern):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                "tidemark.session.shared_folder", lambda session: str(tmp_path)
            )
            QUERIES[query_name](spark, odd.path)
        [folder] = tmp_path.glob(f"*/{pattern}")
        return folder

    return run_query


@pytest.fixture
def read(spark):
    return lambda folder, *columns: spark.read.parquet(str(folder)).select(*columns)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("window_count_job", "quarantine"),
        ("topic_replay_job", "quarantine"),
        ("topic_ingest_job", "rejects"),
    ],
)
def test_invalid_records_are_stored_with_reject_reason(
    odd, stored_by, read, name, table
):
    columns = "partition_id", "record_offset", "record_value", "reason"
    expected = [
        itemgetter(*columns)(row) for row in test_topics.records(odd) if row["reason"]
    ]

    assert_same_rows(read(stored_by(name, table), *columns), expected)


def test_events_are_partitioned_by_utc_date_and_hour(odd, stored_by):
    events_dir = stored_by("topic_ingest_job", "events")
    partitions = {
        (path.parent.name, path.name) for path in events_dir.glob("*/*/event_hour=*")
    }

    timestamps = [
        format_iso_timestamp(row["event_time"])
        for row in test_topics.valid_records(odd)
    ]
    assert partitions == {
        (f"event_date={ts[:10]}", f"event_hour={int(ts[11:13])}") for ts in timestamps
    }


def test_future_dated_events_are_quarantined_with_all_columns(odd, stored_by, read):
    rows = brute_force.sort_by_arrival(odd.rows(ARRIVALS))
    expected = [
        row
        for row in rows
        if row["event_time"] > row["arrived_at"] + CLOCK_TOLERANCE_S * SECOND
    ]

    assert_same_rows(
        read(stored_by("guarded_window_stream", "quarantine"), *expected[0]), expected
    )


def test_events_behind_watermark_are_discarded_with_max_event_time_at_arrival(
    odd, stored_by, read
):
    max_event_time, expected = -float("inf"), []
    for row in brute_force.sort_by_arrival(odd.rows(ARRIVALS)):
        max_event_time = max(max_event_time, row["event_time"])
        if row["event_time"] < max_event_time - 5 * SECOND:
            expected.append((row["arrival_id"], max_event_time))

    assert_same_rows(
        read(stored_by("event_time_sort_stream", "discarded"), "arrival_id", "clock"),
        expected,
    )


def test_invalid_window_settings_are_rejected(odd, stored_by, read):
    minimums = {"window_s": 1, "watermark_s": 0, "lateness_s": 0}
    rows = odd.rows(WINDOW_SETTINGS)
    invalid = [
        row
        for row in rows
        if any(
            row[name] is not None and row[name] < minimums[name] for name in minimums
        )
    ]

    assert_same_rows(
        read(stored_by("settings_sweep", "version=*"), *invalid[0]), invalid
    )


def test_runs_with_unknown_mode_are_reported(odd, stored_by, read):
    runs = odd.rows(PRODUCER_RUNS)
    expected = [
        (run["run_id"], "unknown_mode")
        for run in runs
        if run["run_id"] not in brute_force.get_send_modes(runs)
    ]

    assert expected
    assert_same_rows(
        read(stored_by("synthetic_events", "version=*"), "run_id", "reason"), expected
    )


def test_incomplete_events_are_rejected_with_first_null_field_as_reason(
    odd, stored_by, read
):
    null_fields = {
        key: [name for name in EVENT_FIELDS if row[name] is None]
        for key, row in get_outbox_events(odd).items()
    }
    expected = [
        (*key, f"null_{names[0]}") for key, names in null_fields.items() if names
    ]

    assert expected
    assert_same_rows(
        read(stored_by("event_encode", "version=*"), "run_id", "seq", "reason"),
        expected,
    )
