"""Tests that compaction rewrites files without changing the data."""

from collections import Counter

import pytest

from tests.feeding import crashing_after_publication
from tests.support import make_arrivals, assert_same_rows, micros_at, frame
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.compaction import CompactionJob

BATCHES = [
    make_arrivals([1, 2, 3, None]),
    make_arrivals([4, 5, 3_600], first_id=10),
    make_arrivals([None, 7_200], first_id=20),
]


def append(job, batch_id):
    job.write(frame(job.spark, BATCHES[batch_id], ARRIVALS.schema), batch_id)


def test_compacts_fragmented_partitions_and_deletes_old_files(spark, tmp_path):
    job = CompactionJob(spark, str(tmp_path), file_rows=4)
    append(job, 0)
    append(job, 1)
    files_before = set(tmp_path.rglob("*.parquet"))
    job.compact()
    files_after = set(tmp_path.rglob("*.parquet"))
    first_partition = f"hour={micros_at(0) // 3_600_000_000}"

    assert {path.parent.name for path in files_before - files_after} == {
        first_partition
    }
    assert Counter(path.parent.name for path in files_after - files_before) == {
        first_partition: 2
    }
    assert_same_rows(job.events(), BATCHES[0] + BATCHES[1])


@pytest.mark.parametrize(
    "publications", [1, 2], ids=["before the compaction", "right after it"]
)
def test_retry_after_crash_writes_each_row_exactly_once(spark, tmp_path, publications):
    append(CompactionJob(spark, str(tmp_path), {2, 3}), 0)
    with crashing_after_publication(publications), pytest.raises(OSError):
        append(CompactionJob(spark, str(tmp_path), {2, 3}), 1)
    job = CompactionJob(spark, str(tmp_path), {2, 3})
    append(job, 1)
    append(job, 2)

    expected = [
        (micros_at(0), 5, 2, 1),
        (micros_at(3_600), 1, 1, 0),
        (micros_at(7_200), 1, 1, 0),
        (None, 2, 2, 1),
    ]
    assert_same_rows(job.events(), [row for batch in BATCHES for row in batch])
    assert_same_rows(
        job.result().select("hour_start", "event_count", "appends", "rewrites"),
        expected,
    )
