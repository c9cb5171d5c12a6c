"""Queries over a topic dump match a record-at-a-time reference implementation."""

from collections import Counter
from itertools import pairwise, takewhile
from operator import itemgetter

from tests import brute_force
from tests.odd_tables import format_iso_timestamp
from tests.support import MINUTE, SECOND, assert_same_rows, group_rows_by
from tidemark.functions.wire_format import EVENT_FIELDS
from tidemark.operators.codec import RECORD_ID, REPAIRS
from tidemark.plans import topics
from tidemark.sources.tables import TOPIC_RECORDS

JSON_TYPES = {
    str: "string",
    brute_force.Number: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def records(tables):
    return brute_force.decode_topic(tables.rows(TOPIC_RECORDS))


def valid_records(tables):
    return [row for row in records(tables) if not row["reason"]]


def span(rows):
    append_times = [row["appended_at"] for row in rows]
    return len(append_times), min(append_times), max(append_times)


def expected_firings(tables):
    _, firings = brute_force.simulate_windows(
        row["event_time"] for row in valid_records(tables)
    )
    for start, pane, count in firings:
        end = start + 10 * SECOND
        yield start, end, pane, count, f"Window[{format_iso_timestamp(start)} - {format_iso_timestamp(end)}]: count={count}"


def expected_landing(tables):
    def get_table_and_hour(row):
        timestamp = row["appended_at" if row["reason"] else "event_time"]
        return "rejects" if row["reason"] else "events", timestamp - timestamp % (
            60 * MINUTE
        )

    return [
        (*key, *span(rows))
        for key, rows in group_rows_by(records(tables), get_table_and_hour).items()
    ]


def expected_reject_rates(tables):
    rows_by_minute = group_rows_by(
        records(tables), lambda row: row["appended_at"] // MINUTE * MINUTE
    )
    for minute, rows in rows_by_minute.items():
        reason_counts = Counter(row["reason"] for row in rows if row["reason"])
        top_reason = max(sorted(reason_counts), key=reason_counts.get, default=None)
        yield minute, len(rows), reason_counts.total(), reason_counts.total() / len(
            rows
        ), top_reason


def test_valid_records_are_decoded_to_events(spark, tables):
    get_fields = itemgetter(*RECORD_ID, *EVENT_FIELDS)
    expected = [
        (*get_fields(row), row["event_time"] // 1_000) for row in valid_records(tables)
    ]

    assert_same_rows(topics.event_decode(spark, tables.path), expected)


def test_invalid_records_are_quarantined_unchanged(spark, tables):
    get_fields = itemgetter(*RECORD_ID, "record_value", "reason")
    expected = [get_fields(row) for row in records(tables) if row["reason"]]

    assert_same_rows(topics.event_quarantine(spark, tables.path), expected)


def test_redrive_recovers_repairable_records(spark, tables):
    rejects = (row for row in records(tables) if row["reason"])
    repaired = (
        row | brute_force.decode(row["record_value"], repair=True) for row in rejects
    )
    get_fields = itemgetter(*RECORD_ID, *EVENT_FIELDS, *REPAIRS)
    expected = [get_fields(row) for row in repaired if not row["reason"]]

    assert_same_rows(topics.quarantine_redrive(spark, tables.path), expected)


def test_window_count_logs_every_firing(spark, tables):
    assert_same_rows(
        topics.window_count_job(spark, tables.path), expected_firings(tables)
    )


def test_batch_replay_rebuilds_final_counts(spark, tables):
    outcomes, firings = brute_force.simulate_windows(
        row["event_time"] for row in valid_records(tables)
    )
    counts = Counter(outcomes)
    fired_windows = {start for start, _, _ in firings}
    expected = {
        (
            s,
            s + 10 * SECOND,
            counts[s, "on_time"] + counts[s, "late"],
            counts[s, "dropped"],
            s in fired_windows,
        )
        for s, _ in outcomes
    }

    assert_same_rows(topics.topic_replay_job(spark, tables.path), expected)


def test_ingest_writes_each_record_exactly_once(spark, tables):
    assert_same_rows(
        topics.topic_ingest_job(spark, tables.path), expected_landing(tables)
    )


def test_reject_rate_per_minute(spark, tables):
    assert_same_rows(
        topics.reject_rate_stream(spark, tables.path), expected_reject_rates(tables)
    )


def test_strict_reader_stops_at_first_invalid_record(spark, tables):
    expected = []
    for partition, rows in group_rows_by(records(tables), "partition_id").items():
        rows.sort(key=itemgetter("record_offset"))
        invalid = [row["record_offset"] for row in rows if row["reason"]]
        valid_prefix = list(takewhile(lambda row: not row["reason"], rows))
        expected.append(
            (
                partition,
                len(rows),
                len(invalid),
                min(invalid, default=None),
                len(valid_prefix),
                not invalid,
            )
        )

    assert_same_rows(topics.strict_decode_gate(spark, tables.path), expected)


def test_offset_audit_detects_gaps_duplicates_and_key_mismatches(spark, tables):
    raw_counts = Counter(row["partition_id"] for row in tables.rows(TOPIC_RECORDS))
    expected = []
    for partition, rows in group_rows_by(records(tables), "partition_id").items():
        offsets = sorted(row["record_offset"] for row in rows)
        gaps = [high - low - 1 for low, high in pairwise(offsets) if high - low > 1]
        key_mismatches = sum(
            not row["reason"] and row["record_key"] != row["event_id"] for row in rows
        )
        offset_stats = (
            len(rows),
            raw_counts[partition] - len(rows),
            offsets[0],
            offsets[-1],
        )
        expected.append(
            (
                partition,
                *offset_stats,
                len(gaps),
                sum(gaps),
                max(gaps, default=0),
                key_mismatches,
            )
        )

    assert_same_rows(topics.topic_offset_audit(spark, tables.path), expected)


def test_field_profile_lists_every_field_and_type(spark, tables):
    field_rows = (
        row | {"member": (name, JSON_TYPES[type(value)])}
        for row in records(tables)
        for name, value in (brute_force.json_object(row["record_value"]) or {}).items()
    )
    expected = [
        (name, json_type, *span(rows), name in EVENT_FIELDS)
        for (name, json_type), rows in group_rows_by(field_rows, "member").items()
    ]

    assert_same_rows(topics.payload_field_profile(spark, tables.path), expected)
