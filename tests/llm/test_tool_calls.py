"""Tests for linking, ordering, validating and serializing tool calls and results. All conversations are synthetic."""

import json
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, parse_json

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import group_rows_by
from tidemark.llm.json_schema import find_violations
from tidemark.llm.tool_calls import link_tool_calls

FORECAST_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "odd.name": {"type": ["boolean", "null"]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_SCHEMA, "any": {}}


def make_tool_call(call_id, *depends_on, name="any", **extra_fields):
    return {"name": name, "id": call_id, "depends_on": depends_on, **extra_fields}


def make_assistant_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_response(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def get_linked_conversations(spark, messages):
    string_fields = dict.fromkeys(
        ("role", "text", "tool_calls", "tool_call_id"), pa.string()
    )
    messages_df = with_conflicting_columns(
        create_df(spark, messages, conv_id=pa.int64(), turn=pa.int64(), **string_fields)
    )
    conversations = group_rows_by(
        sorted(
            link_tool_calls(messages_df, TOOLS).collect(), key=lambda row: row.position
        ),
        "conv_id",
    )
    assert all(
        [row.position for row in rows] == list(range(len(rows)))
        for rows in conversations.values()
    )
    return conversations


def test_conversation_is_ordered_and_serialized_as_canonical_json(spark):
    arguments = (
        '{ "days" : 2.0, "city": "K\\u00f6ln", "stops": [{"z": null, "at": 1.50}] }'
    )
    [conversation] = get_linked_conversations(
        spark,
        [
            (1, 0, "user", 'Is it "wet"?\n', None, None),
            make_tool_response(1, "b", "rain"),
            make_assistant_message(
                2,
                make_tool_call("b", "a", name="forecast", arguments=arguments),
                make_tool_call("a", arguments={"y": 1, "x": 2}),
            ),
            (1, 3, "assistant", "Yes.", "[]", None),
            make_tool_response(9, "a", "Köln"),
        ],
    ).values()

    forecast_args = {"city": "Köln", "days": 2, "stops": [{"at": 1.5, "z": None}]}
    call_fields = {"role": "assistant", "type": "tool_call"}
    result_fields = {"role": "tool", "type": "tool_result"}
    expected = [
        {"role": "user", "type": "message", "content": 'Is it "wet"?\n'},
        call_fields | {"id": "a", "name": "any", "arguments": {"x": 2, "y": 1}},
        result_fields | {"id": "a", "name": "any", "content": "Köln"},
        call_fields
        | {
            "id": "b",
            "name": "forecast",
            "arguments": forecast_args,
            "depends_on": ["a"],
        },
        result_fields | {"id": "b", "name": "forecast", "content": "rain"},
        {"role": "assistant", "type": "message", "content": "Yes."},
    ]
    expected_json = [
        json.dumps(item, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for item in expected
    ]
    assert [(row.json, row.problems) for row in conversation] == [
        (line, []) for line in expected_json
    ]


def test_calls_follow_dependencies_and_immediately_precede_results(spark):
    dependencies, messages = {}, []
    for conv_id in range(40):
        rng = Random(conv_id)
        for n in range(6):
            dependencies[conv_id, f"c{n}"] = [
                f"c{i}" for i in range(n) if rng.random() < 0.4
            ]
            messages.append(
                make_assistant_message(
                    rng.randrange(5),
                    make_tool_call(f"c{n}", *dependencies[conv_id, f"c{n}"]),
                    conv_id=conv_id,
                )
            )
            messages.append(
                make_tool_response(rng.randrange(5), f"c{n}", conv_id=conv_id)
            )
    conversations = get_linked_conversations(spark, messages)

    positions = {
        (row.conv_id, row.call_id, row.kind): row.position
        for rows in conversations.values()
        for row in rows
    }
    assert not any(row.problems for rows in conversations.values() for row in rows)
    for (conv_id, call_id), dependency_ids in dependencies.items():
        assert (
            positions[conv_id, call_id, "tool_result"]
            == positions[conv_id, call_id, "tool_call"] + 1
        )
        assert all(
            positions[conv_id, dependency_id, "tool_result"]
            < positions[conv_id, call_id, "tool_call"]
            for dependency_id in dependency_ids
        )


def test_reversed_dependency_chain_is_topologically_sorted(spark):
    chain = [
        make_tool_call("0"),
        *(make_tool_call(str(n), str(n - 1)) for n in range(1, 7)),
    ]
    conversations = get_linked_conversations(
        spark,
        [
            make_assistant_message(0, *reversed(chain)),
            make_assistant_message(0, *chain[1::-1], conv_id=2),
            make_assistant_message(0, *chain, conv_id=3),
        ],
    )

    assert [
        "".join(row.call_id for row in conversations[conv_id]) for conv_id in (1, 2, 3)
    ] == ["0123456", "01", "0123456"]


def test_reports_validation_errors_without_dropping_rows(spark):
    cases = {
        "missing_id": [make_assistant_message(0, make_tool_call(None))],
        "repeated_id": [
            make_assistant_message(0, make_tool_call("a")),
            make_assistant_message(1, make_tool_call("a")),
            make_tool_response(2, "a"),
        ],
        "unanswered": [make_assistant_message(0, make_tool_call("a"))],
        "unknown_dependency": [
            make_assistant_message(0, make_tool_call("a", "ghost")),
            make_tool_response(1, "a"),
        ],
        "circular_dependency": [
            make_assistant_message(0, make_tool_call("a", "b")),
            make_assistant_message(1, make_tool_call("b", "a")),
            make_tool_response(2, "a"),
            make_tool_response(2, "b"),
        ],
        "unknown_tool": [
            make_assistant_message(0, make_tool_call("a", name=None)),
            make_tool_response(1, "a"),
        ],
        "unreadable_arguments": [
            make_assistant_message(
                0, make_tool_call("a", arguments='{"x": 1} and more')
            ),
            make_tool_response(1, "a"),
        ],
        "$.city: required": [
            make_assistant_message(0, make_tool_call("a", name="forecast")),
            make_tool_response(1, "a"),
            make_tool_response(2, "a", "once more"),
        ],
        "orphan": [make_tool_response(0, "a")],
        "unreadable_calls": [(1, 0, "assistant", "", '[{"id": "a"', None)],
    }
    conversations = get_linked_conversations(
        spark,
        [
            (n, *message[1:])
            for n, case in enumerate(cases.values())
            for message in case
        ],
    )

    for n, (expected_error, messages) in enumerate(cases.items()):
        assert (
            [error for row in conversations[n] for error in row.problems],
            len(conversations[n]),
        ) == ([expected_error], len(messages))


def test_handles_edge_case_rows_and_multi_block_conversation(spark):
    edge_case_messages = [
        (None, None if n < 2 else n // 2, None, text, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS[1:])
    ]
    long_conversation = [
        (2, 1_000 * n, "user", str(n), None, None) for n in range(-20, 20)
    ]
    conversations = get_linked_conversations(
        spark,
        [
            *edge_case_messages,
            *edge_case_messages,
            *long_conversation,
            (3, None, None, None, None, None),
            make_tool_response(0, None, None, conv_id=4),
        ],
    )

    assert sorted(
        json.loads(row.json)["content"] for row in conversations[None]
    ) == sorted(EDGE_CASE_TEXTS[1:])
    assert [row.turn for row in conversations[2]] == [
        turn for _, turn, *_ in long_conversation
    ]
    assert [row.json for row in conversations[3]] == ['{"content":"","type":"message"}']
    assert [row.problems for row in conversations[4]] == [["orphan"]]


def test_empty_input_returns_no_rows(spark):
    assert get_linked_conversations(spark, []) == {}


def test_validates_arguments_against_every_schema_keyword(spark):
    cases = {
        '{"city": "Bern", "days": 7.0, "unit": null, "odd.name": true, "stops": [{"at": 1}]}': [],
        '{"city": null}': ["$.city: type"],
        '{"city": "b"}': ["$.city: pattern", "$.city: minLength"],
        '{"city": 12, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "Bern", "days": 0.5}': ["$.days: type", "$.days: minimum"],
        '{"city": "Bern", "days": 1e3, "unit": "K"}': [
            "$.days: maximum",
            "$.unit: enum",
        ],
        '{"city": "Bern", "stops": [{}, 1, {}]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
            "$.stops[]: type",
        ],
        '{"City": "Bern", "odd.name": 0}': [
            "$.city: required",
            "$: additionalProperties",
            "$.odd.name: type",
        ],
        "[]": ["$: type"],
    }
    arguments_df = create_df(spark, zip(cases), text=pa.string())

    assert (
        dict(
            arguments_df.select(
                "text", find_violations(parse_json("text"), FORECAST_SCHEMA)
            ).collect()
        )
        == cases
    )


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json(lit("1")), {"oneOf": []})
