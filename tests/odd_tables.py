"""Generators for small, schema-valid tables of edge cases. All data is synthetic.

Timestamps fall on, or one microsecond either side of, the relevant boundaries. The data is skewed:
a third of the rows share the same user, event ID, run, arrival time or event time.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import HALF_HOUR, MINUTE, SECOND, Row

# Shortly before daylight saving time starts in the test session's time zone.
START = int(datetime(2026, 3, 8, 2, 0, tzinfo=UTC).timestamp()) * SECOND

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Click",
    "click ",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
    'a"b\\c',
    "x\ny\t\x1f\x7f\u2028",
]

_EVENT = '"event_id":"a","user_id":"u","event_type":"view"'
_TIME = '"event_time":"2026-03-08T02:30:00Z"'
EDGE_CASE_TIMESTAMPS = [
    '"2026-03-08T02:30:00.123456789Z"',
    '"2026-03-08T05:30:00.5+03:00"',
    '"2026-03-07T23:00:00-03:30"',
    '"2026-03-08T20:30:00+18:00"',
    '"2026-03-09T01:30:00+23:00"',
    '"2026-03-08T02:30:00+24:00"',
    '"2026-03-08T02:30:00+01:60"',
    '"1969-12-31T23:59:59.9999999Z"',
    '"1582-10-10T00:00:00Z"',
    '"0001-01-01T00:00:00Z"',
    '"0001-01-01T00:00:00+00:01"',
    '"0000-06-01T00:00:00Z"',
    '"9999-12-31T23:59:59-00:01"',
    '"2026-03-08T02:30:00"',
    '"2026-03-08T02:30:00.25"',
    '"2026-02-29T00:00:00"',
    '"2026-02-29T00:00:00Z"',
    '"2026-03-08T24:00:00Z"',
    '"2026-03-08T02:30:60Z"',
    '"2026-03-08T02:30:00.Z"',
    '"2026-03-08T02:30:00.1234567890Z"',
    '"2026-03-08 02:30:00Z"',
    '"2026-03-08T02:30:00z"',
    '"2026-03-08T02:30:00Z\\n"',
    '"2026-03-08T02:30:00+0300"',
    '"2026-03-08"',
    '"1772937000"',
    '""',
    "1772937000",
    "1772937000.9999999999999999999999999999999",
    "1.772937E9",
    "1.7729370009999999999999999999999999999e9",
    "17729370009999999999999999999999999999E-28",
    "-0.00000000010000000000000000000000000001e+10",
    "17729370005e-1",
    "1772937000000",
    "-0",
    "-1.0000001",
    "-1e-400",
    "1e-999999999",
    "1e999999999",
    "true",
    "[1]",
    "{}",
]
EDGE_CASE_RECORDS = [
    None,
    "",
    " \t\r\n",
    "\f",
    "null",
    "42",
    '"text"',
    "{}",
    "{",
    f"[{{{_EVENT},{_TIME}}}]",
    f"\ufeff{{{_EVENT},{_TIME}}}",
    f" \n{{ {_TIME} ,\r\n{_EVENT} }}",
    f'{{{_EVENT},{_TIME}}} "trailing {{',
    f"{{{_EVENT},{_TIME},}}",
    f"{{{_EVENT},{_TIME}",
    f"{{{_EVENT},{_TIME}}}".replace('"', "'"),
    f'{{{_EVENT},{_TIME},"extra":{{"event_id":[1,{{"deep":"}}"}}]}}}}',
    f'{{{_EVENT},{_TIME},"extra":{{1:2}}}}',
    f'{{{_EVENT},{_TIME},"extra":[1,]}}',
    f'{{{_EVENT},{_TIME},"":null}}',
    f'{{{_EVENT},{_TIME},"User_id":"v"}}',
    f'{{{_EVENT},"event_time":"2026-03-08T02:30:00","extra":1}}',
    f'{{"user_id":{{"id":1}},"event_id":null,{_EVENT},{_TIME}}}',
    f'{{{_EVENT},{_TIME},"user\\u005fid":"\\ud83d\\ude00\\/\\u0000"}}',
    *(
        f'{{{_EVENT},{_TIME},"user_id":{value}}}'
        for value in (
            *(
                "null",
                "[]",
                '{"id":1}',
                '"{"',
                '":5"',
                "1.50",
                "-0",
                "1E+3",
                "false",
                "1" * 40,
            ),
            *(
                "01",
                "1.",
                ".5",
                "+1",
                "NaN",
                "Infinity",
                "tru",
                "truex",
                '"\\x"',
                '"raw\ttab"',
                "1 2",
            ),
        )
    ),
    *(f'{{{_EVENT},"event_time":{timestamp}}}' for timestamp in EDGE_CASE_TIMESTAMPS),
]


def format_iso_timestamp(micros: int) -> str:
    return f"{(datetime(1970, 1, 1) + timedelta(microseconds=micros)).isoformat()}Z"


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list[Row]]:
    rng = Random(seed)
    arrivals = generate_edge_case_arrivals(rng, size)
    tables = {
        "event_arrivals": arrivals,
        "topic_records": _with_duplicates(rng, _generate_topic_records(rng, arrivals)),
        "event_outbox": _with_duplicates(rng, _generate_outbox(rng, arrivals)),
        "producer_runs": _generate_producer_runs(rng),
        "job_runs": _generate_job_runs(),
        "job_log": _with_duplicates(rng, _generate_job_log(rng, size)),
        "window_settings": _generate_window_settings(),
        "events": _with_duplicates(rng, _generate_external_events(rng, arrivals)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def generate_edge_case_arrivals(rng: Random, size: int) -> list[Row]:
    def sample_skewed(
        typical_value: object, hot_value: object, edge_cases: list
    ) -> object:
        return rng.choices(
            [typical_value, hot_value, rng.choice(edge_cases)], [55, 35, 10]
        )[0]

    arrival_gaps = [
        0,
        1,
        SECOND // 5,
        SECOND,
        5 * SECOND,
        MINUTE,
        5 * MINUTE,
        HALF_HOUR,
    ]
    delays = [
        0,
        SECOND,
        5 * SECOND,
        10 * SECOND,
        15 * SECOND,
        MINUTE,
        HALF_HOUR,
        -6 * SECOND,
        -MINUTE,
    ]
    arrived_at, rows = START, []
    for n, arrival_id in enumerate(rng.sample(range(-size, 10 * size), size)):
        if not size // 3 < n < 2 * size // 3:
            arrived_at += rng.choices(arrival_gaps, [10, 5, 20, 35, 25, 3, 1.5, 1])[0]
        event_time = (
            arrived_at
            - arrived_at % SECOND
            - rng.choices(delays, [50, 15, 10, 10, 8, 3, 2, 1.5, 0.3])[0]
        )
        event_time += rng.choice([0, 0, 0, -1, 1, 1_000, 250_000])
        truncated_time = arrived_at - arrived_at % (10 * SECOND)
        rows.append(
            {
                "arrival_id": arrival_id,
                "arrived_at": arrived_at,
                "partition_id": rng.choices([0, 1, -2, 2**40], [50, 30, 17, 3])[0],
                "run_id": sample_skewed(rng.randrange(12), 1, [None, -5, 99]),
                "event_id": sample_skewed(
                    f"e{rng.randrange(size // 2)}", "0" * 32, EDGE_CASE_STRINGS
                ),
                "user_id": sample_skewed(
                    f"user-{rng.randrange(9)}", "user-hot", EDGE_CASE_STRINGS
                ),
                "event_type": sample_skewed("view", "click", EDGE_CASE_STRINGS),
                "event_time": sample_skewed(
                    event_time, truncated_time, [None, 0, -1, -15 * SECOND, START]
                ),
            }
        )
    return rows


def _with_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )


def _generate_topic_records(rng: Random, arrivals: list[Row]) -> list[Row]:
    def serialize_event(row: Row) -> str:
        event = {name: row[name] for name in ("event_id", "user_id", "event_type")}
        event["event_time"] = (
            None
            if row["event_time"] is None
            else format_iso_timestamp(row["event_time"])
        )
        return json.dumps(event, separators=(",", ":"), ensure_ascii=rng.random() < 0.5)

    messages = [(row, serialize_event(row)) for row in arrivals]
    messages += [(rng.choice(arrivals), payload) for payload in EDGE_CASE_RECORDS]
    offsets = {0: -70, 1: 0, -2: 2**33, 2**40: 62}
    records = []
    for row, payload in sorted(
        messages, key=lambda pair: pair[0]["arrived_at"] + rng.randrange(SECOND)
    ):
        offsets[row["partition_id"]] += rng.choices(
            [1, 2, 7, 64, 1_000], [90, 4, 3, 2, 1]
        )[0]
        records.append(
            {
                "partition_id": row["partition_id"],
                "record_offset": offsets[row["partition_id"]],
                "appended_at": row["arrived_at"],
                "record_key": rng.choices([row["event_id"], None, "other"], [8, 1, 1])[
                    0
                ],
                "record_value": payload,
            }
        )
    clean_partition_fields = {
        "partition_id": 7,
        "appended_at": START,
        "record_key": "a",
    }
    valid_payload = f'{{{_EVENT},"event_time":"{format_iso_timestamp(START)}"}}'
    return records + [
        {**clean_partition_fields, "record_offset": n, "record_value": valid_payload}
        for n in range(3)
    ]


def _generate_outbox(rng: Random, arrivals: list[Row]) -> list[Row]:
    rows = []
    for n, row in enumerate(rng.sample(arrivals, len(arrivals) * 9 // 10)):
        near_deadline = (
            row["arrived_at"] + rng.choice([-MINUTE, MINUTE]) + rng.choice([-1, 0, 1])
        )
        overrides = [{}, {"event_id": f"lost-{n}"}, {"event_time": near_deadline}]
        outbox_fields = {
            "run_id": row["run_id"] or 2,
            "seq": 2 * n - 9 + rng.randrange(2),
        }
        rows.append(row | outbox_fields | rng.choices(overrides, [6, 1, 3])[0])
    return rows


def _generate_producer_runs(rng: Random) -> list[Row]:
    modes = [
        None,
        "OUT_OF_ORDER",
        "late_events",
        "Normal",
        "out_of_order",
        "LATE_EVENTS",
        " NORMAL",
        "",
    ]
    counts = [None, 300, 70, 0, 1, 9, 5, 5, -1, 7, 40, 8]
    return [
        {
            "run_id": run_id,
            "send_mode": modes[run_id % len(modes)],
            "event_count": count,
            "interval_ms": rng.choice([None, -1, 0, 150, 60_000]),
            "started_at": START + 999 if run_id % 5 else -1_500,
        }
        for run_id, count in enumerate(counts)
    ]


def _generate_window_settings() -> list[Row]:
    settings = [
        (10, 5, 5),
        (None, None, None),
        (7, 0, 0),
        (1, 1, None),
        (60, 30, 120),
        (0, 5, 5),
        (10, -1, 5),
    ]
    columns = ("setting_id", "window_s", "watermark_s", "lateness_s")
    return [dict(zip(columns, (n, *values))) for n, values in enumerate(settings)]


def _generate_job_runs() -> list[Row]:
    return [
        {
            "job_id": job_id,
            "topic": f"feed-{job_id // 8}",
            "setting_id": setting_id,
            "started_at": START,
        }
        for job_id, setting_id in enumerate([0, 1, 0, 2, 5, 5, None, 77, 0, 1, 4])
    ]


def _generate_job_log(rng: Random, size: int) -> list[Row]:
    def generate_log_line() -> str | None:
        start = rng.choice(
            [START, START, START + 10 * SECOND, START + 3 * SECOND, -10 * SECOND]
        )
        end = start + rng.choices([10, 7], [9, 1])[0] * SECOND
        summary = f"Window[{format_iso_timestamp(start)} - {format_iso_timestamp(end)}]: count={rng.randrange(3)}"
        edge_case_lines = [
            None,
            "heap 546 MB",
            summary[:30],
            summary.lower(),
            summary.replace("-03-08", "-02-30"),
            summary.replace("2026", "0000"),
            summary.replace("T02", "T24"),
            f"{summary} \t\r\n",
            f"{summary}\nmore",
            f"{summary}{'0' * 17}",
            f"{summary}{'0' * 18}",
            f"{summary}٣",
            f"Window[{summary}9\n{summary}",
        ]
        return rng.choices([f"INFO {summary}", rng.choice(edge_case_lines)], [3, 1])[0]

    job_ids = rng.choices(
        [0, 1, 2, 3, 4, 5, 6, 7, 8, 50], [5, 1, 1, 1, 1, 1, 1, 1, 1, 1], k=size
    )
    valid_prefix = f"Window[{format_iso_timestamp(START)} - {format_iso_timestamp(START + 10 * SECOND)}]: count="
    rows = [
        {"job_id": job_id, "line_no": n, "line_text": generate_log_line()}
        for n, job_id in enumerate(job_ids)
    ]
    return rows + [
        {"job_id": 9, "line_no": n, "line_text": f"{valid_prefix}{n}"} for n in (1, 2)
    ]


def _generate_external_events(rng: Random, arrivals: list[Row]) -> list[Row]:
    edge_case_values = [None, float("nan"), float("inf"), -float("inf"), -0.0]
    rows = [
        {
            "event_id": rng.randrange(-20, len(arrivals)),
            "ts": row["event_time"],
            "user_id": row["run_id"],
            "event_type": row["event_type"],
            "value": rng.choices(
                [rng.uniform(-9, 99), 1.5, rng.choice(edge_case_values)], [5, 3, 2]
            )[0],
        }
        for row in arrivals
    ]
    base_event = {"event_id": 0, "user_id": 0, "event_type": "view"}
    return [
        *rows,
        base_event | {"ts": START, "value": 1e300},
        base_event | {"ts": 2 * START, "value": None},
    ]
