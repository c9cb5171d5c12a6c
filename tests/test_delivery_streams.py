"""Tests that the delivery jobs limit scans per batch and handle edge cases consistently across batch boundaries."""

import pytest
from pyspark.sql.functions import udf

from tests.support import make_arrivals, assert_same_rows, micros_at, conf, frame
from tidemark.distributed.sizing import BROADCAST_ROWS, ROWS_PER_TASK
from tidemark.sources.tables import ARRIVALS, OUTBOX
from tidemark.streaming.delivery import DeduplicationJob, DeliveryTimeoutJob


def count_batch_scans(job, batch_df, batch_id):
    """Write a batch and return how many times the job scans it. As in streaming, no filter is pushed down to the source."""
    spark = batch_df.sparkSession
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    job.write(batch_df.filter(count_row.asNondeterministic()()), batch_id)
    return rows_read.value / batch_df.count()


def make_arrival_rows(*arrivals, first_id=0):
    return [
        {"arrival_id": n, "event_id": event_id, "arrived_at": micros_at(time)}
        for n, (event_id, time) in enumerate(arrivals, first_id)
    ]


def make_outbox_rows(*events):
    return [
        {
            "run_id": 0,
            "seq": seq,
            "event_id": event_id,
            "event_time": None if time is None else micros_at(time),
        }
        for seq, event_id, time in events
    ]


def prepare_job_input(job, arrivals, outbox):
    return job.prepare(
        frame(job.spark, arrivals, ARRIVALS.schema),
        frame(job.spark, outbox, OUTBOX.schema),
    )


def test_timeout_job_scans_each_batch_twice(spark, tmp_path):
    job = DeliveryTimeoutJob(spark, str(tmp_path))
    for batch_id, ids in enumerate([range(200), range(200, 400)]):
        outbox = make_outbox_rows(*((n, f"event-{n}", 100 + n) for n in ids))
        even_arrivals = make_arrivals(ids, first_id=ids[0])[::2]

        assert (
            count_batch_scans(
                job, prepare_job_input(job, even_arrivals, outbox), batch_id
            )
            == 2
        )

    assert_same_rows(job.result().select("seq"), [(n,) for n in range(1, 338, 2)])


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_timeout_job_handles_nulls_duplicates_and_empty_batches(
    spark, tmp_path, broadcast_rows
):
    lost = (0, "lost", 10)
    same_id_events = [(1, "shared", 0), (2, "shared", 10)]
    batches = [
        ([], []),
        (make_arrival_rows(("shared", 5), ("shared", 5)), []),
        (
            make_arrival_rows((None, 71)),
            make_outbox_rows(
                *same_id_events,
                (3, None, 0),
                (4, "timeless", None),
                (5, "", 1),
                lost,
                lost,
            ),
        ),
        ([], []),
        (
            [],
            make_outbox_rows(
                lost,
                same_id_events[1],
                (6, "prompt", 20),
                (7, "late", 20),
                (8, "pending", 21),
            ),
        ),
        (make_arrival_rows(("prompt", 80), ("late", 80.000001), (None, 81)), []),
    ]
    job = DeliveryTimeoutJob(spark, str(tmp_path))
    with conf(spark, {BROADCAST_ROWS: broadcast_rows}):
        for batch_id, inputs in enumerate(batches):
            job.write(prepare_job_input(job, *inputs), batch_id)

    assert_same_rows(
        job.result(),
        [
            (0, 0, "lost", micros_at(70)),
            (0, 5, "", micros_at(61)),
            (0, 7, "late", micros_at(80)),
        ],
    )


@pytest.mark.parametrize(("memory_s", "passes"), [(10, 4), (1_800, 6)])
def test_deduplication_limits_scans_per_batch(spark, tmp_path, memory_s, passes):
    rows = [
        row | {"event_id": f"event-{(n + 1) // 2}"}
        for n, row in enumerate(make_arrivals(range(400)))
    ]
    job = DeduplicationJob(spark, str(tmp_path), memory_s)
    with conf(spark, {ROWS_PER_TASK: 90}):
        for batch_id, batch in enumerate([rows[:200], rows[200:]]):
            assert (
                count_batch_scans(
                    job, job.prepare(frame(spark, batch, ARRIVALS.schema)), batch_id
                )
                <= passes
            )

    assert_same_rows(
        job.result().select("arrival_id"), [(n,) for n in (0, *range(1, 400, 2))]
    )


@pytest.mark.parametrize("broadcast_rows", [1, 100])
@pytest.mark.parametrize("end", [125, 1_000])
def test_deduplication_handles_nulls_duplicates_and_empty_batches(
    spark, tmp_path, broadcast_rows, end
):
    initial = [
        ("old", 0),
        (None, 50),
        ("edge", 100),
        ("beyond", 100),
        ("renewed", 100),
        ("", 100),
        (None, 100),
    ]
    duplicates = [
        ("", 100),
        ("renewed", 105),
        ("edge", 110),
        ("renewed", 114),
        ("middle", 113),
    ]
    non_duplicates = [
        (None, 100),
        ("beyond", 110.000001),
        ("middle", 112),
        (None, 112),
        ("last", end - 10),
        (None, end),
    ]
    batches = [
        [],
        make_arrival_rows(*initial),
        [],
        make_arrival_rows(*non_duplicates, first_id=10)
        + make_arrival_rows(*duplicates, first_id=20),
    ]
    job = DeduplicationJob(spark, str(tmp_path), memory_s=10)
    with conf(spark, {BROADCAST_ROWS: broadcast_rows}):
        for batch_id, batch in enumerate(
            [*batches, make_arrival_rows(("last", end), first_id=30)]
        ):
            job.write(job.prepare(frame(spark, batch, ARRIVALS.schema)), batch_id)

    assert_same_rows(
        job.result().select("arrival_id"), [(n,) for n in (*range(7), *range(10, 16))]
    )
