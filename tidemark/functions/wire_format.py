"""Serialize and parse the wire format: one JSON object per event, with exactly four members."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnull,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    rtrim,
    struct,
    substring_index,
    timestamp_micros,
    to_json,
    when,
)

from tidemark.functions import json_members
from tidemark.functions.instants import (
    CALENDAR_END_S,
    ISO_SECONDS_PATTERN,
    format_iso_timestamp,
)

TEXT_FIELDS = ("event_id", "user_id", "event_type")
EVENT_FIELDS = (*TEXT_FIELDS, "event_time")
EVENT_SCHEMA = (
    "event_id string, user_id string, event_type string, event_time timestamp"
)

_LOCAL_TIME = rf"{ISO_SECONDS_PATTERN}(?:\.[0-9]{{1,9}})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_NUMBER_PARTS = r"([0-9]++)\.?([0-9]*+)[eE]?(.*)"
_CANONICAL_TEXT_FIELDS = ",".join(
    rf'"{name}":"[^"\\\x00-\x1f]*+"' for name in TEXT_FIELDS
)
_CANONICAL_RECORD = rf'\A\{{{_CANONICAL_TEXT_FIELDS},"event_time":"{_LOCAL_TIME}Z"\}}\z'


def serialize_event() -> Column:
    """Serialize the four event columns as compact JSON."""
    return to_json(
        struct(*TEXT_FIELDS, format_iso_timestamp("event_time").alias("event_time"))
    )


def first_null_field() -> Column:
    """Return the name of the first null event column, or null if the event is complete."""
    return coalesce(*(when(isnull(name), name) for name in EVENT_FIELDS))


def is_canonical_record(value: Column) -> Column:
    """Check whether a record exactly matches the ``serialize_event`` layout and has no escape sequences.

    Nearly all records do, and extracting their fields as substrings is several times cheaper than parsing JSON.
    """
    return coalesce(value.rlike(_CANONICAL_RECORD), lit(False))


def extract_canonical_field(value: Column, name: str) -> Column:
    """Extract an event field from a canonical record, relying on each member having exactly four quotes."""
    members_after = len(EVENT_FIELDS) - 1 - EVENT_FIELDS.index(name)
    return substring_index(substring_index(value, '"', -4 * members_after - 2), '"', 1)


def is_missing_timezone(token: Column) -> Column:
    """Check whether a token is an otherwise complete ISO-8601 timestamp with no time zone."""
    is_local = json_members.scalar_text(token).rlike(rf"\A{_LOCAL_TIME}\z")
    return coalesce(is_local, lit(False))


def parse_event_time(token: Column) -> Column:
    """Parse a zoned ISO-8601 string or numeric epoch seconds into a timestamp, floored to microseconds.

    Returns null for any other input. As in ``java.time``, a zone offset can be at most 18 hours.
    """
    text = json_members.scalar_text(token)
    return when(
        text.rlike(rf"\A{_LOCAL_TIME}{_ZONE}\z"), text.try_cast("timestamp")
    ).when(json_members.json_type(token) == "number", _from_epoch_seconds(text))


def _from_epoch_seconds(number: Column) -> Column:
    """Convert an epoch-seconds string to a timestamp, floored to microseconds.

    The digits are truncated as a string, allowing for the exponent, because a decimal cast would round them.
    """
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    digits_to_keep = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("int"), lit(0))
        + 6
    )
    abs_micros = concat(lit("0"), rpad(digits, digits_to_keep, "0")).try_cast("long")
    has_remainder = length(rtrim(digits, lit("0"))) > digits_to_keep
    exact_micros = when(
        number.startswith("-"), -abs_micros - has_remainder.cast("long")
    ).otherwise(abs_micros)
    # Check the magnitude as a double so that extreme exponents never expand into huge zero-padded strings.
    approx_seconds = number.try_cast("double")
    micros = when(
        F.abs(approx_seconds) < 1e-7, -number.rlike(r"\A-[0.]*+[1-9]").cast("long")
    )
    return timestamp_micros(
        micros.when(F.abs(approx_seconds) <= CALENDAR_END_S, exact_micros)
    )
