"""Jobs with 30-minute state retention write state incrementally per batch and evict expired rows."""

from itertools import batched

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import Tables, make_arrivals, assert_same_rows, frame, arrow_to_rows
from tidemark.plans.catalog import get_reference_sql
from tidemark.sources.tables import ARRIVALS
from tidemark.streaming.delivery import DeduplicationJob
from tidemark.streaming.trailing import TrailingCountJob, UserTrailingCountJob

STEP_S, BATCH_ROWS = 7, 50
HALF_HOUR_ROWS = 1_800 // STEP_S + 1


@pytest.mark.parametrize(
    ("make", "name"),
    [
        (TrailingCountJob, None),
        (UserTrailingCountJob, "trailing_30m_stream"),
        (DeduplicationJob, "event_dedup_stream"),
    ],
)
def test_state_writes_are_bounded_by_batch_size(spark, tmp_path, make, name):
    rows = [
        row
        | {
            "arrived_at": row["event_time"],
            "user_id": f"user-{n // 30 % 7}",
            "event_id": str(n if n % 13 else 0),
        }
        for n, row in enumerate(
            make_arrivals(range(0, 8 * BATCH_ROWS * STEP_S, STEP_S))
        )
    ]
    job, row_counts = make(spark, str(tmp_path / "job")), {}
    for batch_id, batch in enumerate(batched(rows, BATCH_ROWS)):
        job.write(job.prepare(frame(spark, batch, ARRIVALS.schema)), batch_id)
        state_files = (tmp_path / "job/expiring").rglob("*.parquet")
        previous_counts, row_counts = row_counts, {
            path: pq.read_metadata(path).num_rows for path in state_files
        }

        assert (
            sum(row_counts[path] for path in row_counts.keys() - previous_counts)
            <= BATCH_ROWS + 9
        )
        assert sum(row_counts.values()) <= HALF_HOUR_ROWS

    assert sum(row_counts.values()) > 0.9 * HALF_HOUR_ROWS
    tables = Tables.write(tmp_path / "tables", event_arrivals=rows)
    expected = (
        arrow_to_rows(tables.sql(get_reference_sql(name)))
        if name
        else brute_force.compute_trailing_counts(rows)
    )
    assert_same_rows(job.result(), expected)
