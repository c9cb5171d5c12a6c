"""UTC timestamp arithmetic and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    left,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000

MINUTE_S = 60
HALF_HOUR_S = 1_800
HOUR_S = 3_600
DAY_S = 86_400

# ISO-8601 date and time with second precision, without fractional seconds or a time zone.
ISO_SECONDS_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

# Epoch seconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z.
CALENDAR_START_S = -62_135_596_800
CALENDAR_END_S = 253_402_300_800


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round towards negative infinity."""
    return value - pmod(value, step)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def timestamp_literal(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, or null for ``None``."""
    return timestamp_micros(lit(micros).cast("long"))


def floor_timestamp(
    timestamp: Column | str, seconds: int = 0, *, millis: int = 0
) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of the given length."""
    period_micros = seconds * MICROS_PER_SECOND + millis * MICROS_PER_MILLI
    return timestamp_micros(floor_to(unix_micros(timestamp), period_micros))


def shift_timestamp(
    timestamp: Column | str, seconds: int = 0, *, micros: int = 0
) -> Column:
    """Shift ``timestamp`` by a fixed duration."""
    return timestamp_micros(
        unix_micros(timestamp) + (seconds * MICROS_PER_SECOND + micros)
    )


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period that contains ``timestamp``."""
    return floor_div(unix_seconds(timestamp), seconds)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, computed in microseconds and floored to milliseconds."""
    return floor_div(unix_micros(end) - unix_micros(start), MICROS_PER_MILLI)


def delay_ms() -> Column:
    """Return the milliseconds from ``event_time`` to broker arrival (``arrived_at``).

    The delay can be negative if the producer's clock is ahead.
    """
    return unix_millis("arrived_at") - unix_millis("event_time")


def is_in_calendar_range(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls within the years 1 to 9999 in UTC."""
    return unix_seconds(timestamp).between(CALENDAR_START_S, CALENDAR_END_S - 1)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO-8601 in UTC, using the shortest lossless fraction of 0, 3 or 6 digits."""
    iso_seconds = replace(
        to_utc_timestamp_ntz(floor_timestamp(timestamp, 1)).cast("string"),
        lit(" "),
        lit("T"),
    )
    micros = pmod(unix_micros(timestamp), MICROS_PER_SECOND)
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    fraction_length = (
        when(micros == 0, 0).when(micros % MICROS_PER_MILLI == 0, 4).otherwise(7)
    )
    return concat(iso_seconds, left(fraction, fraction_length), lit("Z"))
