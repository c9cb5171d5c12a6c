"""Tests for send ordering, publishing and the end-to-end produce-and-count pipeline."""

from collections import Counter
from math import sqrt
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.feeding import crashing_after_publication
from tests.odd_tables import format_iso_timestamp
from tests.support import (
    SECOND,
    assert_same_rows,
    micros_at,
    frame,
    group_rows_by,
    arrow_to_rows,
)
from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.jobs.end_to_end import produce_and_count
from tidemark.jobs.publishing import publish_outbox
from tidemark.operators import producer
from tidemark.plans import producers
from tidemark.sources import topics
from tidemark.sources.tables import OUTBOX, PRODUCER_RUNS


def runs_in_send_order(rows):
    runs = [
        sorted(run, key=itemgetter("send_pos"))
        for run in group_rows_by(rows, "run_id").values()
    ]
    assert all(
        [row["send_pos"] for row in run] == list(range(len(run))) for run in runs
    )
    return runs


def assert_in_order(runs):
    assert all(run == sorted(run, key=itemgetter("seq")) for run in runs)


def assert_reordered(runs):
    """Check the reorder rate and return how often each queue index was picked with at least eight events pending."""
    pick_counts = Counter()
    for run in runs:
        pending = sorted(row["seq"] for row in run)
        for row in run:
            index = pending.index(row["seq"], 0, 8)
            assert row.get("overtook", index > 0) == (index > 0)
            pick_counts[index] += len(pending) >= 8
            del pending[index]
    assert 1 - pick_counts[0] / pick_counts.total() == pytest.approx(
        7 / 32, abs=0.03 + 2 / sqrt(pick_counts.total())
    )
    return pick_counts


def assert_deferred(runs):
    """Assert each run is two ascending sequences, the second with every eighth event and about 12% of the rest."""
    deferred_flags = []
    for run in runs:
        seqs = [row["seq"] for row in run]
        candidate_starts = (
            n for n, seq in enumerate(seqs) if seq % 8 == 7 or (n and seq < seqs[n - 1])
        )
        deferred_start = next(candidate_starts, len(seqs))
        assert seqs[deferred_start:] == sorted(seqs[deferred_start:])
        deferred_flags += [
            n >= deferred_start for n, seq in enumerate(seqs) if seq % 8 != 7
        ]
    assert sum(deferred_flags) / len(deferred_flags) == pytest.approx(
        0.12, abs=0.01 + 2 / sqrt(len(deferred_flags))
    )


def assert_in_mode_order(rows):
    checks = {
        "NORMAL": assert_in_order,
        "OUT_OF_ORDER": assert_reordered,
        "LATE_EVENTS": assert_deferred,
    }
    rows_by_mode = group_rows_by(rows, "send_mode")
    assert rows_by_mode.keys() == checks.keys()
    for mode, check in checks.items():
        check(runs_in_send_order(rows_by_mode[mode]))


def get_outbox_events(tables):
    return {(row["run_id"], row["seq"]): row for row in tables.rows(OUTBOX)}


def get_publishable_events(tables):
    modes = brute_force.get_send_modes(tables.rows(PRODUCER_RUNS))
    complete_events = {
        key: row
        for key, row in get_outbox_events(tables).items()
        if None not in row.values()
    }
    return {
        key: row for key, row in complete_events.items() if modes.get(row["run_id"])
    }


def test_reordering_selects_from_eight_oldest_pending_events(spark, tables):
    rows = arrow_to_rows(producers.arrival_reordered(spark, tables.path))
    runs = runs_in_send_order(rows)

    assert sorted((row["run_id"], row["seq"]) for row in rows) == sorted(
        get_outbox_events(tables)
    )
    assert_reordered(runs)
    for run in runs:
        for rank, row in enumerate(sorted(run, key=itemgetter("seq"))):
            assert row["displacement"] == row["send_pos"] - rank >= -7


def test_long_run_is_reordered_uniformly_across_tasks(spark):
    run_df = spark.range(40_000).select(
        lit(1).cast("long").alias("run_id"), col("id").alias("seq")
    )
    pick_counts = assert_reordered(
        runs_in_send_order(arrow_to_rows(producer.reordered(run_df)))
    )

    assert [
        pick_counts[index] / pick_counts.total() for index in range(1, 8)
    ] == pytest.approx([1 / 32] * 7, rel=0.15)


def test_deferred_events_are_sent_last_after_a_pause(spark, tables):
    rows = arrow_to_rows(producers.arrival_deferred(spark, tables.path))
    runs = runs_in_send_order(rows)

    assert sorted((row["run_id"], row["seq"]) for row in rows) == sorted(
        get_outbox_events(tables)
    )
    assert_deferred(runs)
    assert all(run == sorted(run, key=itemgetter("deferred", "seq")) for run in runs)
    assert all(
        row["send_offset_ms"] == 400 * row["send_pos"] + 15_000 * row["deferred"]
        for row in rows
    )


@pytest.mark.parametrize("order", [producer.reordered, producer.deferred])
def test_send_order_is_independent_of_partitioning_and_row_order(
    spark, odd, request, order
):
    rows = list(get_outbox_events(odd).values())
    schema = "run_id long, seq long"
    expected = arrow_to_rows(order(frame(spark, rows, schema)))
    request.getfixturevalue("small_tasks")

    assert_same_rows(order(frame(spark, rows[::-1], schema).repartition(5)), expected)


def test_outbox_publish_order_matches_send_mode(spark, tables):
    rows = arrow_to_rows(producers.event_publish_job(spark, tables.path))
    expected = get_publishable_events(tables)

    assert sorted((row["run_id"], row["seq"]) for row in rows) == sorted(expected)
    assert_in_mode_order(rows)
    for row in rows:
        event = expected[row["run_id"], row["seq"]]
        decoded = brute_force.decode(row["record_value"])
        assert row["record_key"] == event["event_id"]
        assert itemgetter(*EVENT_FIELDS)(decoded) == itemgetter(*EVENT_FIELDS)(event)


def test_publish_retry_after_crash_is_idempotent(spark, odd, tmp_path):
    topic = topics.FolderTopic(spark, str(tmp_path / "topic"))
    rejects_dir = tmp_path / "rejects"
    publish_args = (
        OUTBOX.read(spark, odd.path),
        PRODUCER_RUNS.read(spark, odd.path),
        topic,
        str(rejects_dir),
    )
    for crash_after in (1, 2):
        with crashing_after_publication(crash_after), pytest.raises(OSError):
            publish_outbox(*publish_args)
    publish_outbox(*publish_args)

    quarantined = arrow_to_rows(spark.read.parquet(str(max(rejects_dir.iterdir()))))
    assert_same_rows(
        topic.read().select("run_id", "seq"), get_publishable_events(odd).keys()
    )
    assert {(row["run_id"], row["seq"]) for row in quarantined} == get_outbox_events(
        odd
    ).keys() - get_publishable_events(odd).keys()
    assert {"unknown_run", "unknown_mode", "null_event_time"} <= {
        row["reason"] for row in quarantined
    }


def test_lateness_is_classified_per_run_in_send_order(spark, tables):
    rows = arrow_to_rows(producers.produce_and_count_job(spark, tables.path))
    events = arrow_to_rows(tables.sql(producers.SYNTHETIC_EVENTS_SQL))
    event_key = itemgetter("run_id", "seq", "event_time")

    assert sorted(map(event_key, rows)) == sorted(map(event_key, events))
    assert_in_mode_order(rows)
    assert {row["outcome"] for row in rows if row["send_mode"] == "NORMAL"} == {
        "on_time"
    }
    for run in runs_in_send_order(rows):
        outcomes, _ = brute_force.simulate_windows(row["event_time"] for row in run)
        assert [(row["window_start"], row["outcome"]) for row in run] == outcomes


def test_produce_and_count_logs_each_run_and_reports_firings_by_mode(spark, tmp_path):
    run_configs = [("NORMAL", 50), ("LATE_EVENTS", 50), ("OUT_OF_ORDER", 5)]
    runs = [
        {
            "run_id": n,
            "send_mode": mode,
            "event_count": count,
            "started_at": micros_at(0),
        }
        for n, (mode, count) in enumerate(run_configs)
    ]
    result = produce_and_count(frame(spark, runs, PRODUCER_RUNS.schema), str(tmp_path))

    expected = [
        (
            run[0]["run_id"],
            start,
            pane,
            f"Window[{format_iso_timestamp(start)} - {format_iso_timestamp(start + 10 * SECOND)}]: count={count}",
        )
        for run in runs_in_send_order(arrow_to_rows(result.outcomes))
        for start, pane, count in brute_force.simulate_windows(
            row["event_time"] for row in run
        )[1]
    ]
    assert_same_rows(result.lines, expected)
    assert result.fired_by_mode == {
        "NORMAL": True,
        "OUT_OF_ORDER": False,
        "LATE_EVENTS": True,
    }
