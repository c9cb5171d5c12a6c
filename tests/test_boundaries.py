"""Boundary tests with hand-computed results for two short streams with times at, or a microsecond from, each boundary."""

import pytest

from tests.support import Tables, assert_same_rows, micros_at
from tidemark.plans.catalog import QUERIES

# Event time and arrival time in seconds, user id, event type and event id. Arrivals are numbered from 0 and
# alternate between two partitions.
WINDOW_STREAM = [
    (0, 1, "a", "view", "x"),
    (9.999999, 10, "a", "click", "y"),
    (14.999999, 15, "b", "view", "z"),
    (2, 15, "b", "view", "x"),  # still on time
    (15, 15.5, None, "click", None),  # fires the first window
    (3, 15.9, "b", None, None),  # late, but arrives in the same second as the firing
    (19.999999, 20, "a", "view", "u"),
    (4, 20, "c", "view", "v"),  # still within the allowed lateness
    (20, 21, "a", "view", "w"),  # purges the first window
    (5, 25, "a", "view", "t"),  # dropped
    (
        31.000001,
        26,
        "a",
        "view",
        "s",
    ),  # future-dated by clock skew; fires and purges the second window
    (
        16,
        27,
        "a",
        "view",
        "r",
    ),  # dropped because the future-dated event advanced the watermark
]
HALF_HOUR_STREAM = [
    (0, 0, "a", "view", "x"),
    (1_800, 1_800, "a", "click", "x"),
    (1_800.000001, 1_801, "a", "click", "y"),
    (1_800, 1_802, "b", "view", "z"),
    (900, 1_803, "a", None, None),
    (3_605.000001, 3_600.000001, "c", "view", "x"),
]

# Expected values of selected columns for each query, in row order. Timestamps are in seconds.
WINDOW_RESULTS = {
    "tumbling_count": {"window_start": [0, 10, 20, 30], "event_count": [6, 4, 1, 1]},
    "tumbling_count_closed": {"window_start": [0, 10], "event_count": [3, 3]},
    "open_windows": {
        "window_start": [20, 30],
        "status": ["open", "open"],
        "changes_at": [35, 45],
    },
    "pane_changelog": {
        "window_start": [0, 0, 0, 10],
        "event_count": [3, 4, 5, 3],
        "fired_by": [4, 5, 7, 10],
    },
    "pane_changelog_stream": {
        "window_start": [0, 0, 10],
        "pane_no": [0, 1, 0],
        "event_count": [4, 5, 3],
    },
    "window_latest": {
        "window_start": [0, 10],
        "pane_no": [2, 0],
        "event_count": [5, 3],
    },
    "window_upsert_job": {"window_start": [0, 10], "event_count": [5, 3]},
    "window_lifecycle": {
        "opened_at": [1, 15, 21, 26],
        "fired_at": [15.5, 26, None, None],
        "corrected_at": [20, None, None, None],
        "purged_at": [21, 26, None, None],
    },
    "late_drops": {"arrival_id": [9, 11], "max_event_time": [20, 31.000001]},
    "late_backfill_merge": {
        "streamed_count": [5, 3, 1, 1],
        "added_count": [1, 1, 0, 0],
    },
    "guarded_window_stream": {
        "window_start": [0],
        "event_count": [5],
        "late_count": [2],
    },
    "distinct_event_windows": {"delivery_count": [5, 3], "event_count": [4, 3]},
    "event_time_sort_stream": {
        "arrival_id": [0, 1, 2, 4, 6, 8],
        "release_pos": [0, 1, 2, 3, 4, 5],
    },
    "watermark_trace": {
        "arrival_id": range(12),
        "advance_ms": [None, 9_999, 5_000, 0, 1, 0, 4_999, 0, 1, 0, 11_000, 0],
    },
    "watermark_bound_advice": {
        "target_percent": [80, 90, 95, 99],
        "watermark_s": [10, 11, 12, 12],
    },
    "watermark_period_sweep": {
        "on_time_count": [8, 9, 10, 12],
        "late_count": [2, 1, 2, 0],
        "changed_count": [0, 1, 3, 4],
    },
    "watermark_poison_events": {
        "arrival_id": [10],
        "ahead_ms": [5_000],
        "dropped_count": [1],
        "needless_count": [1],
    },
    "partition_watermark_counts": {
        "on_time_count": [6, 4, 1, 1],
        "closed": [True, False, False, False],
    },
    "idle_partition_watermark": {
        "held_watermark": [-5.001, 4.998, 10.999],
        "slowest_partition_id": [0, 1, 1],
    },
    "retained_events_profile": {"peak_events": [8], "peak_windows": [2]},
    "completeness_curve": {
        "wait_s": [0, 1, 5, 10, 15, 30, 60, 300, 1_800],
        "events_in": [7, 7, 8, 11, *5 * [12]],
    },
    "dense_window_series": {
        "window_start": [0, 10, 20],
        "event_count": [6, 4, 1],
        "arrival_count": [1, 5, 6],
    },
    "window_top_users": {
        "user_id": ["a", "b", "c", "a", "b", "a", "a"],
        "user_rank": [1, 2, 3, 1, 2, 1, 1],
        "event_count": [3, 2, 1, 2, 1, 1, 1],
    },
    "window_type_counts": {
        "event_count": [4, 1, 1, 3, 1, 1, 1],
        "user_count": [3, 1, 1, 2, 0, 1, 1],
    },
    "event_id_conflicts": {
        "event_id": ["x"],
        "first_arrival_id": [0],
        "conflict_arrival_id": [3],
    },
    "run_disorder": {
        "out_of_order": [5],
        "inversions": [17],
        "max_depth": [5],
        "max_lag_ms": [15_999],
    },
    "trailing_delay_quantiles": {
        "mark_time": [60],
        "p50_delay_ms": [1_000],
        "p95_delay_ms": [20_000],
    },
}
HALF_HOUR_RESULTS = {
    "trailing_30m": {
        "arrival_id": range(6),
        "all_count": [1, 4, 4, 4, 2, 1],
        "user_clicks": [0, 1, 2, 0, 0, 0],
    },
    "trailing_30m_as_known": {
        "known_count": [1, 2, 2, 1, 2, 1],
        "missed_count": [0, 1, 1, 0, 0, 0],
    },
    "trailing_30m_stream": {"arrival_id": range(4), "event_count": [1, 2, 2, 1]},
    "trailing_30m_distinct_users": {"user_count": [1, 1, 2, 2, 1]},
    "trailing_last_view": {"arrival_id": [1, 2], "gap_ms": [1_800_000, None]},
    "hopping_30m_stream": {
        "window_start": range(-1_500, 1_801, 300),
        "event_count": [*5 * [1], 2, 4, 4, 4, 3, 3, 3],
    },
    "hopping_vs_trailing": {
        "hour_start": [0, 3_600],
        "mean_abs_error": [1.6, 2.0],
        "min_error": [-2, 2],
    },
    "user_sessions_stream": {"user_id": ["b"], "last_time": [1_800]},
    "event_dedup_stream": {"arrival_id": [0, 2, 3, 4, 5]},
}


@pytest.mark.parametrize("name", WINDOW_RESULTS | HALF_HOUR_RESULTS)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    stream = WINDOW_STREAM if name in WINDOW_RESULTS else HALF_HOUR_STREAM
    fields = (
        "arrival_id",
        "partition_id",
        "run_id",
        "event_time",
        "arrived_at",
        "user_id",
        "event_type",
        "event_id",
    )
    rows = [
        dict(zip(fields, (n, n % 2, 1, micros_at(row[0]), micros_at(row[1]), *row[2:])))
        for n, row in enumerate(stream)
    ]
    expected = (WINDOW_RESULTS | HALF_HOUR_RESULTS)[name]
    result = QUERIES[name](
        spark, Tables.write(tmp_path, event_arrivals=rows).path
    ).select(*expected)

    expected_columns = (
        [
            micros_at(value) if dtype == "timestamp" and value is not None else value
            for value in expected[column]
        ]
        for column, dtype in result.dtypes
    )
    assert_same_rows(result, zip(*expected_columns, strict=True))
