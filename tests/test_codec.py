"""Tests for decoding and encoding individual records. The corrupt records are synthetic."""

from random import Random

import pytest

from tests import brute_force
from tests.odd_tables import EDGE_CASE_RECORDS, EDGE_CASE_STRINGS
from tests.support import BASE_TIMESTAMP, assert_same_rows, frame, arrow_to_rows
from tidemark.functions.wire_format import EVENT_FIELDS, EVENT_SCHEMA
from tidemark.operators import codec

VALID_RECORD = '{"event_id":"a","user_id":"u","event_type":"click","event_time":"2026-01-01T00:00:00.250Z"}'


def decode(spark, payloads, **options):
    records_df = frame(
        spark,
        ({"record_value": payload} for payload in payloads),
        "record_value string",
    )
    return arrow_to_rows(codec.decode(records_df.repartition(4), **options))


def generate_corrupt_records(count):
    rng = Random(0)
    tokens = [*'{}[]":,\\ \n0-.eE', "null", "true", "\\u00e9", '"x":1,', "", "", ""]
    for _ in range(count):
        payload = rng.choice(
            [VALID_RECORD, rng.choice(EDGE_CASE_RECORDS) or VALID_RECORD]
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randrange(2) :]
            )
        yield payload


def test_decode_reports_rejection_reasons(spark):
    expected_reasons = {
        VALID_RECORD: None,
        f" {VALID_RECORD} trailing": None,
        VALID_RECORD.replace('"a"', "5"): None,
        VALID_RECORD.replace('"2026-01-01T00:00:00.250Z"', "1767225600.25"): None,
        " \n": "empty",
        "null": "malformed",
        VALID_RECORD[:-1]: "malformed",
        VALID_RECORD.replace("user_id", "userId"): "unknown_field",
        VALID_RECORD.replace('"u"', "null"): "missing_field",
        VALID_RECORD.replace('"u"', '["u"]'): "bad_type",
        VALID_RECORD.replace("Z", ""): "bad_time",
    }
    rows = decode(spark, expected_reasons)

    assert {row["record_value"]: row["reason"] for row in rows} == expected_reasons
    assert {row["event_time"] for row in rows if row["reason"] is None} == {
        BASE_TIMESTAMP + 250_000
    }


@pytest.mark.parametrize("repair", [False, True])
def test_decode_matches_reference_json_parser(spark, repair):
    for row in decode(
        spark, [*EDGE_CASE_RECORDS, *generate_corrupt_records(20_000)], repair=repair
    ):
        payload = row.pop("record_value")
        assert row == dict.fromkeys(row) | brute_force.decode(payload, repair), payload


def test_encode_uses_minimal_json_escaping(spark):
    event = {
        "event_id": 'q"\\/',
        "user_id": "\t\n\x1f\x7f",
        "event_type": "é😀",
        "event_time": BASE_TIMESTAMP,
    }
    [record] = arrow_to_rows(codec.encode(frame(spark, [event], EVENT_SCHEMA)))

    assert record == {
        "record_key": 'q"\\/',
        "record_value": '{"event_id":"q\\"\\\\/","user_id":"\\t\\n\\u001F\x7f",'
        '"event_type":"é😀","event_time":"2026-01-01T00:00:00Z"}',
    }


def test_encode_decode_round_trip(spark):
    times = [
        0,
        -1,
        1_000,
        BASE_TIMESTAMP + 120_000,
        -62_135_596_800_000_000,
        253_402_300_799_999_999,
    ]
    events = [
        {"event_id": text, "user_id": text, "event_type": text, "event_time": time}
        for text in (*filter(None, EDGE_CASE_STRINGS), "", '\\"' * 15_000)
        for time in times
    ]
    decoded_df = codec.decode(codec.encode(frame(spark, events, EVENT_SCHEMA)))

    assert_same_rows(decoded_df.select(*EVENT_FIELDS), events)
