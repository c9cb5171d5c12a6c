"""Brute-force, row-by-row reference implementations of the library's operators."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import MAX_EMAX, MIN_EMIN, Decimal, localcontext
from math import floor
from operator import itemgetter

from tests.support import HALF_HOUR, MINUTE, SECOND, Row, group_rows_by
from tidemark.functions.wire_format import EVENT_FIELDS, TEXT_FIELDS
from tidemark.operators.clock import ARRIVAL_ORDER, RECORD_ORDER
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings

_LOCAL_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?"
_ZONE = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Number(str):
    """A JSON number preserved as its original literal."""


def json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    parser = json.JSONDecoder(
        parse_int=Number, parse_float=Number, parse_constant=reject_constant
    )
    try:
        value, _ = parser.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def event_time(value: object) -> int | None:
    if isinstance(value, Number):
        mantissa, _, exponent = value.lower().partition("e")
        # JSON exponents can exceed Decimal's range. Clamping to +/- one million does not affect the result.
        scale = max(-(10**6), min(int(exponent or 0), 10**6))
        with localcontext(prec=100, Emin=MIN_EMIN, Emax=MAX_EMAX):
            micros = Decimal(mantissa).scaleb(scale) * SECOND
    elif isinstance(value, str) and re.fullmatch(_LOCAL_TIME + _ZONE, value, re.A):
        try:
            micros = (datetime.fromisoformat(value) - _EPOCH) // timedelta(
                microseconds=1
            )
        except ValueError:
            return None
    else:
        return None
    return (
        floor(micros)
        if -62_135_596_800 * SECOND <= micros < 253_402_300_800 * SECOND
        else None
    )


def decode(text: str | None, repair: bool = False) -> Row:
    """Return the parsed event fields with a null ``reason``, or only the rejection ``reason`` if invalid."""
    payload = json_object(text)
    if payload is None:
        return {"reason": "malformed" if (text or "").strip(" \t\r\n") else "empty"}
    raw_time = payload.get("event_time")
    repairs = {
        "removed_members": bool(payload.keys() - set(EVENT_FIELDS)),
        "assumed_utc": isinstance(raw_time, str)
        and bool(re.fullmatch(_LOCAL_TIME, raw_time, re.A)),
    }
    if repairs["removed_members"] and not repair:
        return {"reason": "unknown_field"}
    if any(payload.get(name) is None for name in EVENT_FIELDS):
        return {"reason": "missing_field"}
    if any(isinstance(payload[name], dict | list) for name in TEXT_FIELDS):
        return {"reason": "bad_type"}
    micros = event_time(
        f"{raw_time}Z" if repair and repairs["assumed_utc"] else raw_time
    )
    if micros is None:
        return {"reason": "bad_time"}
    fields = {
        n: str(payload[n]) if isinstance(payload[n], str) else json.dumps(payload[n])
        for n in TEXT_FIELDS
    }
    # UTF-8 cannot encode unpaired surrogates, so they are stored as question marks.
    fields = {
        name: text.encode(errors="replace").decode() for name, text in fields.items()
    }
    return {
        **fields,
        "event_time": micros,
        **(repairs if repair else {}),
        "reason": None,
    }


def decode_topic(records: Iterable[Row]) -> list[Row]:
    """Deduplicate and decode records, returning them in arrival order."""
    distinct = {itemgetter(*RECORD_ORDER)(row): row for row in records}
    return [row | decode(row["record_value"]) for _, row in sorted(distinct.items())]


def sort_by_arrival(arrivals: Iterable[Row]) -> list[Row]:
    valid_rows = (row for row in arrivals if row["event_time"] is not None)
    return sorted(valid_rows, key=itemgetter(*ARRIVAL_ORDER))


def get_send_modes(runs: Iterable[Row]) -> dict[int, str]:
    """Map each run ID to its normalized send mode, skipping unrecognized modes."""
    modes = {
        run["run_id"]: (
            "NORMAL" if run["send_mode"] is None else run["send_mode"].upper()
        )
        for run in runs
    }
    return {
        run_id: mode
        for run_id, mode in modes.items()
        if mode in ("NORMAL", "OUT_OF_ORDER", "LATE_EVENTS")
    }


def delay_ms(row: Row) -> int:
    return row["arrived_at"] // 1_000 - row["event_time"] // 1_000


def simulate_windows(
    event_times: Iterable[int], settings: WindowSettings = DEFAULT_SETTINGS
) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
    """Return (window start, outcome) for each event and (window start, pane, count) for each trigger firing."""
    max_event_time, counts, late_counts, pending_windows = (
        -float("inf"),
        Counter(),
        Counter(),
        set(),
    )
    outcomes, firings = [], []
    for event_time in event_times:
        window_start = event_time - event_time % (settings.window_s * SECOND)
        if max_event_time >= window_start + settings.purge_after_s * SECOND:
            outcomes.append((window_start, "dropped"))
            continue
        counts[window_start] += 1
        if max_event_time >= window_start + settings.fire_after_s * SECOND:
            late_counts[window_start] += 1
            outcomes.append((window_start, "late"))
            firings.append(
                (window_start, late_counts[window_start], counts[window_start])
            )
        else:
            outcomes.append((window_start, "on_time"))
            pending_windows.add(window_start)
        max_event_time = max(max_event_time, event_time)
        for due_window in sorted(
            s
            for s in pending_windows
            if max_event_time >= s + settings.fire_after_s * SECOND
        ):
            firings.append((due_window, 0, counts[due_window]))
            pending_windows.remove(due_window)
    return outcomes, firings


def compute_trailing_counts(
    arrivals: Iterable[Row], lookback: int = HALF_HOUR
) -> Iterator[tuple]:
    max_event_time, buffer = -float("inf"), []
    for row in sort_by_arrival(arrivals):
        max_event_time = max(max_event_time, row["event_time"])
        buffer = [
            event
            for event in (*buffer, row)
            if event["event_time"] >= max_event_time - lookback
        ]
        clicks = sum(event["event_type"] == "click" for event in buffer)
        yield row["arrival_id"], max_event_time, len(buffer), clicks, row[
            "event_time"
        ] < max_event_time - lookback


def compute_adaptive_bounds(arrivals: Iterable[Row]) -> Iterator[tuple]:
    bound_s = 5
    max_event_time = -float("inf")
    watermark = -float("inf")
    rows_by_minute = group_rows_by(
        sort_by_arrival(arrivals), lambda row: row["arrived_at"] // MINUTE * MINUTE
    )
    for minute, rows in rows_by_minute.items():
        late_count = 0
        for row in rows:
            late_count += (
                watermark >= (row["event_time"] // (10 * SECOND) + 1) * 10 * SECOND
            )
            max_event_time = max(max_event_time, row["event_time"])
            watermark = max(watermark, max_event_time - bound_s * SECOND)
        yield minute, bound_s, len(rows), late_count
        if 10 * late_count > len(rows):
            bound_s = min(2 * bound_s, 300)
        elif 20 * late_count < len(rows):
            bound_s = max(3 * bound_s // 4, 1)


def median_polish(arrivals: Iterable[Row]) -> Iterator[tuple]:
    rows = [row for row in sort_by_arrival(arrivals) if row["run_id"] is not None]
    groups = {
        factor: group_rows_by(rows, f"{factor}_id") for factor in ("run", "partition")
    }
    effects = {"partition": dict.fromkeys(groups["partition"], 0)}
    for factor, other_factor in 10 * [("run", "partition"), ("partition", "run")]:
        effects[factor] = {}
        for level, group in groups[factor].items():
            residuals = sorted(
                delay_ms(row) - effects[other_factor][row[f"{other_factor}_id"]]
                for row in group
            )
            effects[factor][level] = residuals[(len(group) - 1) // 2]
    for factor, levels in groups.items():
        yield from (
            (factor, level, len(group), effects[factor][level])
            for level, group in levels.items()
        )
