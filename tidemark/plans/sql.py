"""Shared fragments for the plain-SQL versions of the queries. Times are in epoch microseconds."""

SECOND = "1000000::BIGINT"
MINUTE = "60000000::BIGINT"
HALF_HOUR = "1800000000::BIGINT"


def floor_sql(value: str, step: str) -> str:
    """Build an expression that rounds ``value`` down to a multiple of ``step``."""
    return f"(({value}) - ((({value}) % ({step})) + ({step})) % ({step}))"


def instant_sql(micros: str) -> str:
    return f"(make_timestamp(({micros})::BIGINT) AT TIME ZONE 'UTC')"


def outcome_sql(stream_time: str, watermark_s: int = 5, lateness_s: int = 5) -> str:
    """Build an expression that classifies a row with window end ``e`` as on time, late or dropped."""
    return f"""CASE WHEN {stream_time} >= e + {watermark_s + lateness_s} * {SECOND} THEN 'dropped'
                    WHEN {stream_time} >= e + {watermark_s} * {SECOND} THEN 'late' ELSE 'on_time' END"""


def stream_sql(
    source_sql: str,
    order: str,
    window_s: int = 10,
    watermark_s: int = 5,
    lateness_s: int = 5,
) -> str:
    """Build the leading CTEs of a WITH clause over ``source_sql``, which must provide the event time ``t``.

    ``stream`` adds the window ``[s, e)``, the maximum event time before the row (``m``) and overall (``final``),
    and the ``outcome``. ``tally`` counts the outcomes per window, and ``panes`` lists the firings.
    """
    start = floor_sql("t", f"{window_s} * {SECOND}")
    return f"""
clocked AS (
    SELECT *, {start} AS s, {start} + {window_s} * {SECOND} AS e, max(t) OVER () AS final,
           max(t) OVER (ORDER BY {order} GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
           row_number() OVER (ORDER BY {order}) AS n
    FROM ({source_sql})),
stream AS (SELECT *, {outcome_sql("m", watermark_s, lateness_s)} AS outcome FROM clocked),
tally AS (
    SELECT s, e, {OUTCOME_COUNTS}, final >= e + {watermark_s} * {SECOND} AS closed
    FROM stream GROUP BY s, e, final),
panes AS (
    SELECT s, e, if(pane_no = 0, 'on_time', 'late') AS pane, pane_no,
           on_time_count + pane_no AS event_count
    FROM (SELECT *, unnest(range(if(on_time_count = 0, 1, 0), late_count + 1)) AS pane_no
          FROM tally WHERE closed))"""


def quantile_sql(value: str, percentile: int) -> str:
    """Build an aggregate expression for the nearest-rank percentile of ``value``."""
    return f"list_sort(list({value}))[(count(*) * {percentile} + 99) // 100]"


OUTCOME_COUNTS = """count(*) FILTER (outcome = 'on_time') AS on_time_count,
           count(*) FILTER (outcome = 'late') AS late_count,
           count(*) FILTER (outcome = 'dropped') AS dropped_count"""
WINDOW_START = f"{instant_sql('s')} AS window_start"
WINDOW_BOUNDS = f"{WINDOW_START}, {instant_sql('e')} AS window_end"
SUMMARY_LINE = """'Window[' || strftime(make_timestamp(s), '%Y-%m-%dT%H:%M:%SZ') || ' - '
    || strftime(make_timestamp(e), '%Y-%m-%dT%H:%M:%SZ') || ']: count=' || event_count AS line"""

TIMED_ARRIVALS = """SELECT *, epoch_us(event_time) AS t, epoch_us(arrived_at) AS a
    FROM event_arrivals WHERE event_time IS NOT NULL"""
ARRIVAL_STREAM = stream_sql(TIMED_ARRIVALS, "a, arrival_id")
DELAY_MS = f"({floor_sql('a', '1000')} - {floor_sql('t', '1000')}) // 1000"
KNOWN_MODE = """CASE WHEN upper(coalesce(send_mode, 'NORMAL')) IN ('NORMAL', 'OUT_OF_ORDER', 'LATE_EVENTS')
    THEN upper(coalesce(send_mode, 'NORMAL')) END"""
