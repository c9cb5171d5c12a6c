"""Window size, watermark delay and allowed lateness, and the fire and purge times derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from tidemark.functions.instants import floor_timestamp, shift_timestamp

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"
OUTCOMES = (ON_TIME, LATE, DROPPED)


class OptionError(ValueError):
    """Raised when a job option is invalid."""


def require_at_least(minimum: int, **options: int) -> None:
    """Raise ``OptionError`` unless every option is an integer of at least ``minimum``."""
    for name, value in options.items():
        if not isinstance(value, int) or value < minimum:
            raise OptionError(
                f"{name} must be a whole number of at least {minimum}, not {value!r}"
            )


def classify_outcome(has_fired: Column, is_purged: Column) -> Column:
    """Classify an event as on time, late or dropped from its window's state. Null flags count as false."""
    return when(is_purged, DROPPED).when(has_fired, LATE).otherwise(ON_TIME)


@dataclass(frozen=True)
class WindowSettings:
    """Settings for epoch-aligned tumbling windows ``[start, end)`` with a bounded-out-of-orderness watermark.

    The stream *clock* is the maximum event time seen so far. A window fires when the clock reaches
    its end plus ``watermark_s``. For another ``lateness_s``, each late event triggers a late firing.
    The window is then purged, and any further events for it are dropped.

    ``start`` reads the ``event_time`` column; the other column properties read ``window_start``.
    """

    window_s: int = 10
    watermark_s: int = 5
    lateness_s: int = 5

    def __post_init__(self) -> None:
        require_at_least(1, window_s=self.window_s)
        require_at_least(0, watermark_s=self.watermark_s, lateness_s=self.lateness_s)

    @property
    def fire_after_s(self) -> int:
        """Seconds of event time from a window's start until it fires."""
        return self.window_s + self.watermark_s

    @property
    def purge_after_s(self) -> int:
        """Seconds of event time from a window's start until it is purged."""
        return self.fire_after_s + self.lateness_s

    @property
    def start(self) -> Column:
        return floor_timestamp("event_time", self.window_s).alias("window_start")

    @property
    def end(self) -> Column:
        return shift_timestamp("window_start", self.window_s).alias("window_end")

    @property
    def fire_time(self) -> Column:
        return shift_timestamp("window_start", self.fire_after_s)

    @property
    def purge_time(self) -> Column:
        return shift_timestamp("window_start", self.purge_after_s)

    def outcome_at(self, clock: Column) -> Column:
        """Return an event's outcome, given the stream ``clock`` at its arrival."""
        return classify_outcome(clock >= self.fire_time, clock >= self.purge_time)


DEFAULT_SETTINGS = WindowSettings()
