"""Streaming results are unaffected by batch boundaries, restarts and crashes, and expired state is evicted."""

from functools import partial
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests import brute_force, test_topics
from tests.feeding import FileStreamFeeder, split_into_batches
from tests.support import (
    MINUTE,
    SECOND,
    make_arrivals,
    assert_same_rows,
    frame,
    arrow_to_rows,
)
from tidemark.operators.clock import ARRIVAL_ORDER, RECORD_ORDER
from tidemark.plans.catalog import get_reference_sql
from tidemark.settings import WindowSettings
from tidemark.sources.tables import ARRIVALS, OUTBOX, TOPIC_RECORDS
from tidemark.streaming import offsets, panes, serving
from tidemark.streaming.delivery import DeduplicationJob, DeliveryTimeoutJob
from tidemark.streaming.hopping import HoppingCountJob
from tidemark.streaming.ingest import IngestJob, RejectRateJob
from tidemark.streaming.job import progress
from tidemark.streaming.reordering import EventTimeSortJob, SessionJob
from tidemark.streaming.trailing import TrailingCountJob, UserTrailingCountJob
from tidemark.streaming.window_count import WindowCountJob

ARRIVAL_JOBS = {
    "tumbling_count_closed": partial(
        panes.PaneJob, settings=WindowSettings(lateness_s=0)
    ),
    "pane_changelog_stream": panes.PeriodicPaneJob,
    "user_panes_stream": panes.UserPaneJob,
    "late_drops": panes.LateDropJob,
    "window_upsert_job": serving.LatestCountJob,
    "guarded_window_stream": serving.GuardedCountJob,
    "distinct_event_windows": serving.DistinctCountJob,
    "window_rollup_stream": serving.RollupJob,
    "hopping_30m_stream": HoppingCountJob,
    "event_time_sort_stream": EventTimeSortJob,
    "user_sessions_stream": SessionJob,
    "event_dedup_stream": DeduplicationJob,
    "trailing_30m_stream": UserTrailingCountJob,
    "trailing_30m_job": TrailingCountJob,
}
TOPIC_JOBS = {
    WindowCountJob: test_topics.expected_firings,
    IngestJob: test_topics.expected_landing,
    RejectRateJob: test_topics.expected_reject_rates,
}


def arrivals(tables):
    return sorted(tables.rows(ARRIVALS), key=itemgetter(*ARRIVAL_ORDER))


def send_batches_with_restart(feeder, rows, seed):
    """Send rows in three batches, with an empty batch and a crash in between. Equal timestamps may span batches."""
    first, second, third = split_into_batches(rows, 3, seed)
    feeder.send(first)
    feeder.send([])
    feeder.send_with_crash(second)
    return feeder.send(third)


def assert_matches_reference_sql(result_df, tables, query_name):
    expected = tables.sql(get_reference_sql(query_name))
    assert_same_rows(result_df.select(*expected.column_names), arrow_to_rows(expected))


def held_rows(spark, job):
    """Count the rows in the job's latest state, using recorded counts for tables stored outside the state folder."""
    state = job.state()
    recorded_counts = progress(spark, job.folder.path)["held_rows"]
    tables = (name for name in state.names() if not name.endswith(".json"))
    return sum(
        (
            recorded_counts
            | {name: spark.read.parquet((state / name).path).count() for name in tables}
        ).values()
    )


@pytest.mark.parametrize("name", ARRIVAL_JOBS)
def test_arrival_job_resumes_and_evicts_expired_state(spark, odd, tmp_path, name):
    rows = arrivals(odd)
    feeder = FileStreamFeeder(spark, tmp_path, ARRIVAL_JOBS[name], ARRIVALS)
    job = send_batches_with_restart(feeder, rows, name)

    if isinstance(job, panes.PeriodicPaneJob):
        job.finish()
    if isinstance(job, TrailingCountJob):
        assert_same_rows(job.result(), brute_force.compute_trailing_counts(rows))
    else:
        assert_matches_reference_sql(job.result(), odd, name)

    if not isinstance(job, panes.PeriodicPaneJob):
        next_day = rows[-1]["arrived_at"] + 24 * 60 * MINUTE
        next_day_row = rows[-1] | {
            "arrival_id": 10**6,
            "arrived_at": next_day,
            "event_time": next_day,
        }
        assert held_rows(spark, feeder.send([next_day_row])) <= 6


def test_periodic_watermark_evicts_expired_windows(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path, panes.PeriodicPaneJob, ARRIVALS)

    assert held_rows(spark, feeder.send(make_arrivals([1, 11, 21]))) == 3
    assert held_rows(spark, feeder.send(make_arrivals([501, 502], first_id=3))) == 1


def test_timeout_job_evicts_state_once_both_streams_advance(spark, tmp_path):
    def to_outbox_rows(rows):
        return [row | {"run_id": 0, "seq": row["arrival_id"]} for row in rows]

    early_rows = make_arrivals(range(100, 120))
    later_rows = make_arrivals([10_100], first_id=10_000)
    feeder = FileStreamFeeder(spark, tmp_path, DeliveryTimeoutJob, ARRIVALS, OUTBOX)

    assert (
        held_rows(spark, feeder.send(early_rows[:10], to_outbox_rows(early_rows))) > 20
    )
    assert held_rows(spark, feeder.send(later_rows, to_outbox_rows(later_rows))) == 2
    assert feeder.job().result().count() == 10


@pytest.mark.parametrize("make", TOPIC_JOBS)
def test_topic_job_processes_each_record_exactly_once(spark, odd, tmp_path, make):
    records = sorted(odd.rows(TOPIC_RECORDS), key=itemgetter(*RECORD_ORDER))
    feeder = FileStreamFeeder(spark, tmp_path, make, TOPIC_RECORDS)
    send_batches_with_restart(feeder, records, make.__name__)

    assert_same_rows(feeder.send(records[::2]).result(), TOPIC_JOBS[make](odd))


@pytest.mark.parametrize("make", [IngestJob, RejectRateJob])
def test_topic_job_handles_out_of_order_records(spark, odd, tmp_path, make):
    job = send_batches_with_restart(
        FileStreamFeeder(spark, tmp_path, make, TOPIC_RECORDS),
        odd.rows(TOPIC_RECORDS),
        0,
    )

    assert_same_rows(job.result(), TOPIC_JOBS[make](odd))


def test_late_file_records_are_processed_once_in_arrival_order(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(offsets, "_RECENT_BATCHES", 2)
    records = test_topics.records(odd)
    settings = WindowSettings(lateness_s=10**6)
    on_time = [row for i, row in enumerate(records) if i % 10]
    late = records[::10]
    feeder = FileStreamFeeder(
        spark, tmp_path, partial(WindowCountJob, settings=settings), TOPIC_RECORDS
    )
    feeder.send(on_time)
    feeder.send_with_crash(late + on_time[::3])
    job = feeder.send(records)

    _, firings = brute_force.simulate_windows(
        (row["event_time"] for row in on_time + late if not row["reason"]), settings
    )
    assert_same_rows(
        job.result().select("window_start", "pane_no", "event_count"), firings
    )
    assert job.quarantine.read().count() == sum(bool(row["reason"]) for row in records)


@pytest.mark.parametrize("lead", [0, 1])
def test_timeouts_do_not_depend_on_which_stream_is_ahead(spark, odd, tmp_path, lead):
    outbox = sorted(odd.rows(OUTBOX), key=lambda row: row["event_time"] or 0)
    streams = [
        split_into_batches(arrivals(odd), 3, 0),
        split_into_batches(outbox, 3, 1),
    ]
    streams[lead].append([])
    streams[1 - lead].insert(0, [])
    feeder = FileStreamFeeder(spark, tmp_path, DeliveryTimeoutJob, ARRIVALS, OUTBOX)
    for i, batches in enumerate(zip(*streams)):
        job = feeder.send_with_crash(*batches) if i == 2 else feeder.send(*batches)

    assert_matches_reference_sql(job.result(), odd, "delivery_timeouts_stream")


def test_backlog_catch_up_is_idempotent(spark, odd, tmp_path):
    backlog, live_rows = split_into_batches(arrivals(odd), 2, 0)
    feeder = FileStreamFeeder(spark, tmp_path, panes.CatchUpPaneJob, ARRIVALS)
    feeder.job().catch_up(frame(spark, backlog, ARRIVALS.schema))
    feeder.job().catch_up(frame(spark, backlog, ARRIVALS.schema))
    feeder.send_with_crash(live_rows)
    feeder.job().catch_up(frame(spark, backlog, ARRIVALS.schema))

    _, firings = brute_force.simulate_windows(
        r["event_time"] for r in brute_force.sort_by_arrival(backlog + live_rows)
    )
    assert_same_rows(
        feeder.job().result().select("window_start", "pane_no", "event_count"), firings
    )


def test_backlog_is_rejected_after_stream_starts(spark, tmp_path):
    job = FileStreamFeeder(spark, tmp_path, panes.CatchUpPaneJob, ARRIVALS).send(
        make_arrivals([1])
    )

    with pytest.raises(RuntimeError, match="without a backlog"):
        job.catch_up(frame(spark, [], ARRIVALS.schema))


@pytest.mark.parametrize(
    ("make", "option"),
    [(TrailingCountJob, "span_s"), (serving.GuardedCountJob, "tolerance_s")],
)
def test_resume_fails_when_options_change(spark, tmp_path, make, option):
    feeder = FileStreamFeeder(spark, tmp_path, make, ARRIVALS)
    feeder.send(make_arrivals([1]))
    feeder.make = partial(make, **{option: 77})

    with pytest.raises(Exception, match="cannot resume"):
        feeder.send(make_arrivals([2], first_id=1))


def test_trailing_window_supports_custom_sums(spark, tmp_path):
    weight = when(col("arrival_id") != 1, F.pow(10, "arrival_id"))
    feeder = FileStreamFeeder(
        spark,
        tmp_path,
        partial(TrailingCountJob, span_s=10, sums={"weight": weight}),
        ARRIVALS,
    )
    feeder.send(make_arrivals([0, 1, 5]))
    job = feeder.send(make_arrivals([10, 10.000001, 0], first_id=3))

    assert_same_rows(
        job.result().select("arrival_id", "weight"),
        enumerate([1, 1, 101, 1_101, 11_100, 11_100]),
    )


def test_trailing_window_supports_custom_span(spark, odd, tmp_path):
    rows = arrivals(odd)
    job = FileStreamFeeder(
        spark, tmp_path, partial(TrailingCountJob, span_s=7), ARRIVALS
    ).send(rows)

    assert_same_rows(
        job.result(), brute_force.compute_trailing_counts(rows, 7 * SECOND)
    )
