"""Format and parse the summary line that a counting job logs whenever a window fires."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_extract, substring_index

from tidemark.functions.instants import ISO_SECONDS_PATTERN, format_iso_timestamp

SUMMARY_FORMAT = "Window[%s - %s]: count=%d"
SUMMARY_PREFIX = "Window["

_TIMESTAMP_PATTERN = f"{ISO_SECONDS_PATTERN}Z"
_SUMMARY_PATTERN = rf"Window\[({_TIMESTAMP_PATTERN} - {_TIMESTAMP_PATTERN}\]: count=[0-9]{{1,18}})[ \t\r\n]*+\z"


def format_summary_line() -> Column:
    """Format ``window_start``, ``window_end`` and ``event_count`` as a summary line."""
    bounds = format_iso_timestamp("window_start"), format_iso_timestamp("window_end")
    return format_string(SUMMARY_FORMAT, *bounds, "event_count")


def extract_summary_text(line: Column) -> Column:
    """Extract ``START - END]: count=N`` from the summary that ends ``line``, or an empty string if absent."""
    return regexp_extract(line, _SUMMARY_PATTERN, 1)


def parse_summary_fields(text: Column) -> dict[str, Column]:
    """Parse the window bounds and count from ``extract_summary_text`` output. Unparseable fields are null."""
    bounds = substring_index(text, "]", 1)
    return {
        "window_start": substring_index(bounds, " ", 1).try_cast("timestamp"),
        "window_end": substring_index(bounds, " ", -1).try_cast("timestamp"),
        "event_count": substring_index(text, "=", -1).try_cast("long"),
    }
