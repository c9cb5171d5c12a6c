"""Writes to table sinks, and the batch jobs that maintain them, are atomic and idempotent."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests import test_topics
from tests.feeding import crashing_after_publication
from tests.support import make_arrivals, assert_same_rows, frame, arrow_to_rows
from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.jobs import json_files
from tidemark.jobs.decoding import EventStore
from tidemark.jobs.window_logs import WindowLogStore
from tidemark.jobs.window_tables import (
    BackfilledCounts,
    IncrementalCounts,
    rebuild_from_topic,
)
from tidemark.operators.codec import InvalidRecordError
from tidemark.plans.catalog import get_reference_sql
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import AppendTable, MergeTable, SnapshotTable
from tidemark.sources.tables import ARRIVALS, JOB_LOG, TOPIC_RECORDS


def ids(table):
    return sorted(row.id for row in table.read().collect())


def create_failing_df(spark):
    return spark.range(100).select(
        when(col("id") < 90, col("id")).otherwise(raise_error("no")).alias("id")
    )


def sums(spark, folder):
    aggregations = {"total": F.sum("total")}
    return MergeTable(
        Folder(spark, folder),
        "id long, total long",
        rule=aggregations,
        shard_by=col("id"),
        shards=4,
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), "id long")
    assert ids(table) == []

    table.append(spark.range(2), "a")
    table.append(spark.range(5), "a")
    with pytest.raises(PySparkException):
        table.append(create_failing_df(spark), "b")
    table.append(spark.range(7, 8), "b")
    table.append(spark.range(0), "nothing")

    assert ids(table) == [0, 1, 7]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["part=a", "part=b"]


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(Folder(spark, tmp_path), "id long")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    assert ids(table) == [0, 1]

    table.replace(spark.range(5, 6))
    assert ids(table) == [5]


def test_merge_rewrites_only_affected_shards(spark, tmp_path):
    table = sums(spark, tmp_path)
    table.merge(spark.range(8).withColumn("total", lit(1)), "all")
    for label in ("a", "b", "a", "c"):
        table.merge(spark.range(1).withColumn("total", lit(10)), label)

    assert_same_rows(
        sums(spark, tmp_path).read(), [(0, 31), *((n, 1) for n in range(1, 8))]
    )
    assert Counter(path.name for path in tmp_path.glob("*/shard=*")) == {
        f"shard={n}": 1 + (n == 0) for n in range(4)
    }


def test_writer_does_not_delete_preexisting_files(spark, tmp_path):
    updates_df = spark.range(1).withColumn("total", lit(1))
    sums(spark, tmp_path).merge(updates_df, "earlier")
    existing_paths = set(tmp_path.rglob("*"))
    table = sums(spark, tmp_path)
    for label in "abc":
        table.merge(updates_df, label)

    assert existing_paths <= set(tmp_path.rglob("*"))


def test_repeated_or_interrupted_loads_are_applied_exactly_once(
    spark, recorded, tmp_path
):
    arrivals_df = ARRIVALS.read(spark, recorded.path)
    IncrementalCounts(spark, tmp_path).apply_pending(
        arrivals_df, until=datetime(2026, 3, 14, 23, tzinfo=UTC)
    )
    [first_load] = IncrementalCounts(spark, tmp_path).applied_loads()
    with crashing_after_publication(), pytest.raises(OSError):
        IncrementalCounts(spark, tmp_path).apply_pending(arrivals_df)
    counts = IncrementalCounts(spark, tmp_path)
    counts.apply_pending(arrivals_df)
    counts.apply_load(arrivals_df, first_load)

    assert_same_rows(
        counts.read(),
        arrow_to_rows(recorded.sql(get_reference_sql("incremental_window_merge"))),
    )


def test_partial_and_late_periods_are_backfilled(spark, recorded, tmp_path):
    arrivals_df = ARRIVALS.read(spark, recorded.path)
    arrived_at = col("arrived_at")
    ten_pm, eleven_pm = (datetime(2026, 3, 14, hour, tzinfo=UTC) for hour in (22, 23))
    IncrementalCounts(spark, tmp_path).apply_pending(
        arrivals_df.filter(arrived_at < ten_pm), since=ten_pm
    )
    IncrementalCounts(spark, tmp_path).apply_pending(
        arrivals_df.filter(arrived_at < eleven_pm), since=ten_pm
    )
    counts = IncrementalCounts(spark, tmp_path)
    assert len(counts.applied_loads()) == 1
    counts.apply_pending(arrivals_df)

    assert_same_rows(
        counts.read(),
        arrow_to_rows(recorded.sql(get_reference_sql("incremental_window_merge"))),
    )


def test_log_load_rewrites_only_shards_of_affected_jobs(spark, tmp_path):
    line = "Window[2026-01-01T00:00:00Z - 2026-01-01T00:00:10Z]: count=1"
    log_rows = [
        {"job_id": job_id, "line_no": 1, "line_text": line}
        for job_id in range(0, 1_000, 100)
    ]
    store = WindowLogStore(spark, tmp_path)
    store.load(frame(spark, log_rows, JOB_LOG.schema))
    store.load(
        frame(spark, [log_rows[0], log_rows[0] | {"line_no": 2}], JOB_LOG.schema)
    )

    assert [
        len(list(merge_dir.glob("shard=*")))
        for merge_dir in sorted((tmp_path / "counts").iterdir())
    ] == [10, 1]
    assert sorted(row.firings for row in store.read().collect()) == [*9 * [1], 2]


def test_merging_dropped_events_is_idempotent(spark, tmp_path):
    schema = "window_start timestamp, event_count long, dropped_count long"
    counts_df = frame(
        spark, [{"window_start": 0, "event_count": 3, "dropped_count": 2}], schema
    )
    BackfilledCounts(spark, tmp_path).store_streamed(counts_df)
    for _ in range(2):
        BackfilledCounts(spark, tmp_path).merge_dropped(counts_df)

    assert_same_rows(
        BackfilledCounts(spark, tmp_path).read(), [(0, 3, 2, 5, "updated")]
    )


def test_overlapping_log_loads_are_not_double_counted(spark, odd, tmp_path):
    log_df = JOB_LOG.read(spark, odd.path)
    with crashing_after_publication(2), pytest.raises(OSError):
        WindowLogStore(spark, tmp_path).load(log_df.filter("line_no % 3 = 0"))
    for _ in range(2):
        store = WindowLogStore(spark, tmp_path)
        store.load(log_df)

    expected_keys = {
        (r["job_id"], r["line_no"])
        for r in odd.rows(JOB_LOG)
        if "Window[" in (r["line_text"] or "")
    }
    stored_dfs = (
        table.read().select("job_id", "line_no")
        for table in (store.summaries, store.quarantine)
    )
    assert_same_rows(
        store.read(), arrow_to_rows(odd.sql(get_reference_sql("window_log_job")))
    )
    assert_same_rows(
        [row for df in stored_dfs for row in arrow_to_rows(df)], expected_keys
    )


def test_each_record_is_in_exactly_one_table_after_loads_and_redrives(
    spark, odd, tmp_path
):
    store = EventStore(spark, tmp_path)
    records_df = TOPIC_RECORDS.read(spark, odd.path)
    store.load(records_df)
    with crashing_after_publication(), pytest.raises(OSError):
        store.redrive()
    store.redrive()
    store.load(records_df)

    key_columns = ("partition_id", "record_offset")
    stored_df = (
        store.events.read()
        .select(*key_columns)
        .union(store.quarantine.read().select(*key_columns))
    )
    assert_same_rows(
        stored_df,
        [
            (row["partition_id"], row["record_offset"])
            for row in test_topics.records(odd)
        ],
    )
    assert not store.recovered().isEmpty()


def test_strict_load_is_atomic_and_reports_first_invalid_record(spark, odd, tmp_path):
    store = EventStore(spark, tmp_path)
    records_df = TOPIC_RECORDS.read(spark, odd.path)
    invalid = [
        (r["partition_id"], r["record_offset"], r["reason"])
        for r in test_topics.records(odd)
        if r["reason"]
    ]
    with pytest.raises(InvalidRecordError) as exc_info:
        store.load_strictly(records_df)
    assert (
        exc_info.value.partition_id,
        exc_info.value.record_offset,
        exc_info.value.reason,
    ) == min(invalid)
    assert store.events.read().isEmpty()

    store.load_strictly(records_df.filter("partition_id = 7"))
    assert store.events.read().count() == 3


def test_rebuild_replaces_counts(spark, odd, tmp_path):
    records_df = TOPIC_RECORDS.read(spark, odd.path)
    before_df = rebuild_from_topic(records_df, tmp_path)
    after_df = rebuild_from_topic(records_df.filter("partition_id = 7"), tmp_path)

    assert [row.event_count for row in after_df.collect()] == [3]
    assert before_df.count() > 1


def test_export_has_one_json_object_per_line(spark, tmp_path):
    complete, incomplete = make_arrivals([0.000001, None])
    events_df = frame(
        spark, [complete | {"event_type": "a\r\nb"}, incomplete], ARRIVALS.schema
    )
    export_dir = Path(
        json_files.export_events(events_df.select(*EVENT_FIELDS), tmp_path)
    )

    [line] = (
        line
        for file in export_dir.glob("part-*")
        for line in file.read_text().splitlines()
    )
    assert list(json.loads(line).values()) == [
        "event-0",
        "user-0",
        "a\r\nb",
        "2026-01-01T00:00:00.000001Z",
    ]
    assert [
        row.reason for row in spark.read.parquet(str(tmp_path / "rejects")).collect()
    ] == ["null_event_time"]
