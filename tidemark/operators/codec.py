"""Decode raw topic records into events, and encode events as keyed records."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_keys,
    size,
    when,
)

from tidemark.functions import json_members, wire_format
from tidemark.functions.frames import prevent_inlining
from tidemark.functions.instants import is_in_calendar_range
from tidemark.functions.wire_format import EVENT_FIELDS, EVENT_SCHEMA, TEXT_FIELDS

RECORD_ID = ("partition_id", "record_offset")
REJECT_REASONS = (
    "empty",
    "malformed",
    "unknown_field",
    "missing_field",
    "bad_type",
    "bad_time",
)
REPAIRS = ("removed_members", "assumed_utc")

_RECORD_METADATA_SCHEMA = "partition_id long, record_offset long, appended_at timestamp"
DECODED_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, {EVENT_SCHEMA}"
QUARANTINE_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, record_value string, reason string"


class InvalidRecordError(ValueError):
    """Raised when a strict reader encounters an invalid record."""

    def __init__(self, partition_id: int, record_offset: int, reason: str) -> None:
        super().__init__(
            f"invalid record in partition {partition_id} at offset {record_offset}: {reason}"
        )
        self.partition_id = partition_id
        self.record_offset = record_offset
        self.reason = reason


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return rows with no rejection ``reason``, dropping that column."""
    return validated_df.filter(isnull("reason")).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return rows with a rejection ``reason``."""
    return validated_df.filter(isnotnull("reason"))


def decode(records: DataFrame, *, repair: bool = False) -> DataFrame:
    """Parse ``record_value`` into the four event fields, or set a rejection ``reason`` if it is invalid.

    A record is valid if it begins with a JSON object of exactly the four event fields, none of them
    null or nested, whose time is an ISO-8601 string with a time zone or a number of epoch seconds. The reason
    is the first of ``REJECT_REASONS`` that applies. Supports streaming DataFrames and never shuffles.

    With ``repair``, unknown members are ignored and timestamps without a time zone are read as UTC. The added
    columns ``removed_members`` and ``assumed_utc`` flag which repairs were applied to each record.
    """
    decoded = reduce(
        lambda df, columns: df.withColumns(columns), _decoding_steps(repair), records
    )
    return decoded.select(
        *records.columns, *EVENT_FIELDS, *(REPAIRS if repair else ()), "reason"
    )


@cache
def _decoding_steps(repair: bool) -> list[dict[str, Column]]:
    """Build the column expressions for each step of ``decode``. Cached because there are many to build.

    Canonical records take a fast path that extracts fields directly from the text. Other records are
    parsed into ``members``, where each field's token is looked up.
    """
    value = col("record_value")
    is_canonical = col("is_plain")
    members = col("members")
    member_keys = {name: json_members.string_token(lit(name)) for name in EVENT_FIELDS}
    tokens = {name: col(f"{name}_token") for name in EVENT_FIELDS}
    unknown_keys = array_except(map_keys(members), array(*member_keys.values()))
    has_unknown = members.isNotNull() & (size(unknown_keys) > 0)
    parse_steps = [
        {"is_plain": wire_format.is_canonical_record(value)},
        {"members": when(~is_canonical, json_members.parse_members(value))},
        {
            f"{name}_token": json_members.get_member(members, member_keys[name])
            for name in EVENT_FIELDS
        },
    ]

    time_token = tokens["event_time"]
    repair_steps = [
        {
            "removed_members": has_unknown,
            "assumed_utc": wire_format.is_missing_timezone(time_token),
        },
        {
            "event_time_token": concat(
                time_token, when(col("assumed_utc"), "Z").otherwise("")
            )
        },
    ]

    canonical_fields = {
        name: when(is_canonical, wire_format.extract_canonical_field(value, name))
        for name in EVENT_FIELDS
    }
    parsed_time = when(
        is_canonical, canonical_fields["event_time"].try_cast("timestamp")
    ).otherwise(wire_format.parse_event_time(time_token))
    is_blank = value.isNull() | value.rlike(rf"\A{json_members.WHITESPACE}\z")
    time_reject_reason = when(is_in_calendar_range("parsed_time"), None).otherwise(
        "bad_time"
    )
    reject_reason = (
        when(is_canonical, time_reject_reason)
        .when(members.isNull(), when(is_blank, "empty").otherwise("malformed"))
        .when(lit(not repair) & has_unknown, "unknown_field")
        .when(greatest(*(token.isNull() for token in tokens.values())), "missing_field")
        .when(
            greatest(*(json_members.is_nested(tokens[name]) for name in TEXT_FIELDS)),
            "bad_type",
        )
        .otherwise(time_reject_reason)
    )
    fields = {
        name: coalesce(canonical_fields[name], json_members.scalar_text(tokens[name]))
        for name in TEXT_FIELDS
    }
    fields |= {
        "event_time": col("parsed_time"),
        **{name: col(name) for name in REPAIRS if repair},
    }
    validation_steps = [
        {"parsed_time": parsed_time},
        {"reason": prevent_inlining(reject_reason)},
        {name: when(isnull("reason"), field) for name, field in fields.items()},
    ]
    return parse_steps + (repair_steps if repair else []) + validation_steps


def decode_and_deduplicate(records: DataFrame, *fields: str) -> DataFrame:
    """Decode a topic dump and remove duplicates, returning one row per record.

    Decoding runs first so that the deduplication shuffle carries only the requested event
    ``fields``, and ``record_value`` only for rejected records.
    """
    raw_value = when(isnotnull("reason"), col("record_value")).alias("record_value")
    columns = (*RECORD_ID, "appended_at", *fields, raw_value, "reason")
    return decode(records).select(*columns).distinct()


def incomplete_reason() -> Column:
    """Return the reason an event cannot be encoded, such as 'null_user_id', or null if it is complete."""
    return concat(lit("null_"), wire_format.first_null_field())


def validate_required_fields(events: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for events that cannot be encoded because a required field is null."""
    return events.withColumn("reason", incomplete_reason())


def encode(events: DataFrame) -> DataFrame:
    """Replace the four fields of complete events with ``record_key`` and ``record_value``."""
    record = {
        "record_key": col("event_id"),
        "record_value": wire_format.serialize_event(),
    }
    return events.withColumns(record).drop(*EVENT_FIELDS)
