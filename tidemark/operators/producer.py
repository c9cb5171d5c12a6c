"""Generate load for windowing jobs: synthetic events and three send orders for a run's events.

Every pseudo-random value is a hash of the run id and a position in the run, so the output is
deterministic regardless of partitioning or task retries.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sign,
    struct,
    substring,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    upper,
    when,
    xxhash64,
)

from tidemark.distributed.expand import replicate_rows
from tidemark.distributed.running import (
    Frame,
    RunningAggregate,
    running_count,
    running_max,
    running_sum,
    with_running,
)
from tidemark.functions.instants import MICROS_PER_SECOND

NORMAL = "NORMAL"
OUT_OF_ORDER = "OUT_OF_ORDER"
LATE_EVENTS = "LATE_EVENTS"
SEND_MODES = (NORMAL, OUT_OF_ORDER, LATE_EVENTS)

# Defaults for unset run options.
DEFAULT_EVENT_COUNT = 40
DEFAULT_INTERVAL_MS = 400

# Synthetic events cycle through five users, and their clock lags by 0 to 6 steps of 200 ms.
USER_COUNT = 5
CLOCK_LAG_STEPS = 7
CLOCK_LAG_STEP_MS = 200

# OUT_OF_ORDER: a quarter of the sends pick at random from the eight oldest unsent events.
MAX_REORDER_DISTANCE = 8
REORDER_ONE_IN = 4
# Number of sends an event waits. It rarely exceeds the first limit, and exceeds the second with probability < 1e-29.
_USUAL_WAIT, _LONGEST_WAIT = 12, 64

# LATE_EVENTS: every eighth event and 12% of the others are sent last, after a pause of 15 s.
DEFER_EVERY = 8
DEFER_SHARE = 0.12
DEFER_PAUSE_MS = 15_000

# Delays in seconds for simulating late data, keyed by event id modulo 8.
DRILL_DELAYS_S = {3: 3_900, 7: 2_400}


def normalize_send_mode() -> Column:
    """Return ``send_mode`` in upper case, NORMAL if it is unset, or null if it is not recognized."""
    mode = upper(coalesce("send_mode", lit(NORMAL)))
    return when(mode.isin(*SEND_MODES), mode)


def validate_runs(runs: DataFrame) -> DataFrame:
    """Normalize each run's options, apply defaults, and add a rejection ``reason`` for invalid runs."""

    def resolve_option(name: str, default: int) -> Column:
        return greatest(coalesce(name, lit(default)), lit(0))

    return runs.withColumns(
        {
            "send_mode": coalesce(normalize_send_mode(), "send_mode"),
            "event_count": resolve_option("event_count", DEFAULT_EVENT_COUNT),
            "interval_ms": resolve_option("interval_ms", DEFAULT_INTERVAL_MS),
            "reason": when(normalize_send_mode().isNull(), "unknown_mode"),
        }
    )


def with_sequence_numbers(runs: DataFrame) -> DataFrame:
    """Explode each validated run into one row per event, numbered by ``seq``."""
    return replicate_rows(runs, "event_count", "seq")


def with_synthetic_fields(events: DataFrame) -> DataFrame:
    """Add the four event fields, derived only from the run's options and ``seq``."""
    seq = col("seq")
    digest = md5(concat_ws(":", "run_id", "seq"))
    uuid_groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    created_ms = unix_millis("started_at") + seq * col("interval_ms")
    return events.withColumns(
        {
            "event_id": concat_ws(
                "-", *(substring(digest, *group) for group in uuid_groups)
            ),
            "user_id": concat(lit("user-"), seq % USER_COUNT),
            "event_type": when(seq % 2 == 0, "click").otherwise("view"),
            "event_time": timestamp_millis(
                created_ms - seq % CLOCK_LAG_STEPS * CLOCK_LAG_STEP_MS
            ),
        }
    )


def with_sequential_send_order(events: DataFrame) -> DataFrame:
    """Add ``send_pos``, which numbers a run's events by ``seq`` without gaps.

    Like all send orders, this requires one row per ``run_id`` and ``seq``, and scans the input several times.
    """
    return _with_run_counts(events, "rank").withColumnRenamed("rank", "send_pos")


def reordered(events: DataFrame) -> DataFrame:
    """Add an out-of-order ``send_pos``, an ``overtook`` flag and each event's ``displacement``."""
    reordered_events = _with_run_counts(events, "rank", "run_size").withColumn(
        "send", _reordered_send()
    )
    displacement = col("send.send_pos") - col("rank")
    return reordered_events.select(
        *events.columns, "send.*", displacement.alias("displacement")
    )


def deferred(events: DataFrame, interval_ms: int = DEFAULT_INTERVAL_MS) -> DataFrame:
    """Add a ``deferred`` flag, ``send_pos`` and ``send_offset_ms``, with deferred events sent last."""
    return (
        _with_run_counts(events, "rank", "deferred_before", "prompt_count")
        .select(
            *events.columns,
            _is_deferred().alias("deferred"),
            _deferred_pos().alias("send_pos"),
        )
        .withColumn("send_offset_ms", send_offset_ms(interval_ms))
    )


def with_send_order_by_mode(
    events: DataFrame, running: Callable[..., DataFrame] = with_running
) -> DataFrame:
    """Add ``deferred`` and ``send_pos`` according to each run's ``send_mode``.

    ``running`` is the function that computes running aggregates within a run.
    """
    is_late_run = col("send_mode") == LATE_EVENTS
    reordered_pos = when(
        col("send_mode") == OUT_OF_ORDER, _reordered_send()["send_pos"]
    )
    return _with_run_counts(
        events, "rank", "run_size", "deferred_before", "prompt_count", running=running
    ).select(
        *events.columns,
        (is_late_run & _is_deferred()).alias("deferred"),
        reordered_pos.when(is_late_run, _deferred_pos())
        .otherwise(col("rank"))
        .alias("send_pos"),
    )


def with_send_times(
    events: DataFrame, running: Callable[..., DataFrame] = with_running
) -> DataFrame:
    """Add ``send_at``: the scheduled send time, but no earlier than the event time or the previous send."""
    aggregates = {"send_at": running_max("event_time")}
    scheduled_at = timestamp_millis(
        unix_millis("started_at") + send_offset_ms(col("interval_ms"))
    )
    with_earliest_send = running(
        events, aggregates, keys=["run_id"], order=["send_pos"]
    )
    return with_earliest_send.withColumn("send_at", greatest("send_at", scheduled_at))


def send_offset_ms(interval_ms: Column | int) -> Column:
    """Return an event's scheduled send time in milliseconds from the start of its run."""
    return col("send_pos") * interval_ms + when(
        col("deferred"), DEFER_PAUSE_MS
    ).otherwise(0)


def with_simulated_arrivals(
    events: DataFrame,
    delays_s: Mapping[int, int] = DRILL_DELAYS_S,
    modulus: int = DEFER_EVERY,
) -> DataFrame:
    """Add ``arrived_at`` to in-order events with numeric ids, delaying a deterministic subset of them."""
    remainder = pmod("event_id", modulus)
    delays = (
        when(remainder == key, delay * MICROS_PER_SECOND)
        for key, delay in delays_s.items()
    )
    arrival_micros = unix_micros("event_time") + coalesce(*delays, lit(0))
    return events.withColumn("arrived_at", timestamp_micros(arrival_micros))


def _with_run_counts(
    events: DataFrame, *names: str, running: Callable[..., DataFrame] = with_running
) -> DataFrame:
    """Add the named count columns, computed per run in ``seq`` order."""
    is_deferred = _is_deferred().cast("long")
    aggregates: dict[str, RunningAggregate] = {
        "rank": running_count(Frame.BEFORE),
        "run_size": running_count(Frame.WHOLE),
        "deferred_before": running_sum(is_deferred, Frame.BEFORE),
        "prompt_count": running_sum(1 - is_deferred, Frame.WHOLE),
    }
    selected_aggregates = {name: aggregates[name] for name in names}
    return running(events, selected_aggregates, keys=["run_id"], order=["seq"])


def _is_deferred() -> Column:
    random_value = shiftrightunsigned(xxhash64("run_id", "seq"), 32) / 2**32
    return (pmod("seq", DEFER_EVERY) == DEFER_EVERY - 1) | (random_value < DEFER_SHARE)


def _deferred_pos() -> Column:
    deferred_before = col("deferred_before")
    return when(_is_deferred(), col("prompt_count") + deferred_before).otherwise(
        col("rank") - deferred_before
    )


def _reordered_send() -> Column:
    """Return a struct of an event's ``send_pos`` in an out-of-order run and whether it ``overtook`` others.

    The index that each send picks from the queue of unsent events depends only on the run and the
    send position. Each event can therefore track its own queue index across sends (about eight)
    without reading other rows, so a run of any size is ordered in parallel.
    """
    initial_index = least("rank", lit(MAX_REORDER_DISTANCE - 1))
    first_send_pos = col("rank") - initial_index

    def pick_index(step: Column) -> Column:
        queue_size = greatest(
            least(col("run_size") - first_send_pos - step, lit(MAX_REORDER_DISTANCE)),
            lit(1),
        )
        random_value = pmod(
            xxhash64("run_id", first_send_pos + step), REORDER_ONE_IN * queue_size
        )
        return greatest(random_value - (REORDER_ONE_IN - 1) * queue_size, lit(0))

    # The state is one integer: the event's queue index until it is sent, then a negative value whose bitwise
    # complement packs the number of sends waited (high bits) and the overtook flag (lowest bit).
    def update_state(state: Column, step: Column) -> Column:
        sent_state = bitwise_not(2 * step + (state > 0).cast("long"))
        next_states = array(state - 1, sent_state, state)
        return when(state < 0, state).otherwise(
            next_states[sign(pick_index(step) - state).cast("int") + 1]
        )

    def decode_state(state: Column) -> Column:
        send_pos = first_send_pos + shiftright(bitwise_not(state), 1)
        return struct(send_pos.alias("send_pos"), (state % 2 == 0).alias("overtook"))

    def finalize_state(state: Column) -> Column:
        steps = sequence(lit(_USUAL_WAIT), lit(_LONGEST_WAIT))
        return when(state < 0, decode_state(state)).otherwise(
            aggregate(steps, state, update_state, decode_state)
        )

    return aggregate(
        sequence(lit(0), lit(_USUAL_WAIT - 1)),
        initial_index,
        update_state,
        finalize_state,
    )
