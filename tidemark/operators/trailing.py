"""Exact trailing-window aggregations over ``[t - span, t]``, with microsecond precision."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tidemark.distributed.dominance import (
    PRECEDING_WEIGHT,
    WEIGHT,
    with_preceding_weight,
)
from tidemark.distributed.joins import GROUP_ROWS, join_group_aggregates
from tidemark.distributed.running import running_max, running_sum, with_running
from tidemark.distributed.sliding_sums import with_sliding_sums
from tidemark.distributed.staging import materialize_with_metrics, spool
from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import (
    HALF_HOUR_S,
    HOUR_S,
    MICROS_PER_SECOND,
    floor_timestamp,
    millis_between,
    shift_timestamp,
)
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.settings import OptionError

CLICK = "click"
VIEW = "view"


def click_indicator() -> Column:
    """Return 1 for a click and 0 for any other event."""
    return col("event_type").eqNullSafe(CLICK).cast("long")


def window_expiry_time(timestamp: Column | str, span_s: int) -> Column:
    """Return the first time at which the trailing window no longer contains ``timestamp``."""
    return shift_timestamp(timestamp, span_s, micros=1)


def with_trailing_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    span_s: int = HALF_HOUR_S,
    *,
    keys: Sequence[str] = (),
    row_id: str | None = None,
    row_count: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add integer ``sums`` over each row's trailing ``event_time`` window.

    See ``with_sliding_sums`` for the keyword arguments.
    """
    window_args = {
        "time": unix_micros("event_time"),
        "lifetime": span_s * MICROS_PER_SECOND + 1,
    }
    return with_sliding_sums(
        df,
        sums,
        **window_args,
        keys=keys,
        row_id=row_id,
        row_count=row_count,
        source=source,
    )


def trailing_counts(arrivals: DataFrame, span_s: int = HALF_HOUR_S) -> DataFrame:
    """Count all events, the user's events and the user's clicks in each arrival's trailing window."""
    events = filter_timestamped(arrivals).select(
        "arrival_id", "user_id", "event_time", click_indicator().alias("clicks")
    )
    shared_args = {
        "row_id": "arrival_id",
        "row_count": arrivals.count(),
        "source": events,
    }
    user_sums = {"user_count": lit(1), "user_clicks": col("clicks")}
    user_counts = with_trailing_sums(
        events, user_sums, span_s, keys=["user_id"], **shared_args
    ).drop("user_id", "clicks")
    counts = with_trailing_sums(
        user_counts, {"all_count": lit(1)}, span_s, **shared_args
    )
    return counts.select("arrival_id", "all_count", *user_sums)


def trailing_counts_as_known(
    arrivals: DataFrame, span_s: int = HALF_HOUR_S
) -> DataFrame:
    """Split each arrival's per-user trailing count into events known on arrival and those received later.

    The point-in-time count sums the window entries (+1) and exits (-1) that precede the row in both
    arrival order and event time.
    """
    events = filter_timestamped(arrivals).select(
        *ARRIVAL_ORDER, "user_id", "event_time"
    )
    event_count = arrivals.count()
    deltas = events.select(
        *ARRIVAL_ORDER,
        "user_id",
        explode_variants(
            {"moment": col("event_time"), WEIGHT: 1},
            {"moment": window_expiry_time("event_time", span_s), WEIGHT: -1},
        ),
    )
    as_of_counts = with_preceding_weight(
        deltas,
        keys=["user_id"],
        first=[*ARRIVAL_ORDER, WEIGHT],
        second=["moment", *ARRIVAL_ORDER],
        row_count=2 * event_count,
    ).filter(col(WEIGHT) > 0)
    counts = with_trailing_sums(
        as_of_counts.select(
            "arrival_id", "user_id", col("moment").alias("event_time"), PRECEDING_WEIGHT
        ),
        {"final": lit(1)},
        span_s,
        keys=["user_id"],
        row_id="arrival_id",
        row_count=event_count,
        source=events.drop("arrived_at"),
    )
    known_count = col(PRECEDING_WEIGHT) + 1
    return counts.select(
        "arrival_id",
        known_count.alias("known_count"),
        (col("final") - known_count).alias("missed_count"),
    )


def trailing_distinct_users(
    arrivals: DataFrame, span_s: int = HALF_HOUR_S
) -> DataFrame:
    """Return the exact distinct user count in the trailing window at each event time.

    A user's events within one span-length block form a continuous active interval. Each user thus
    reduces to one interval per block regardless of event volume, truncated where the next begins.
    """
    events = filter_timestamped(arrivals)
    next_interval_start = lead("first").over(
        Window.partitionBy("user_id").orderBy("first")
    )
    user_deltas = (
        events.filter(isnotnull("user_id"))
        .groupBy("user_id", floor_timestamp("event_time", span_s))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn(
            "gone", least(window_expiry_time("last", span_s), next_interval_start)
        )
        .select(
            explode_variants(
                {"event_time": col("first"), "change": 1},
                {"event_time": col("gone"), "change": -1},
            )
        )
    )
    net_deltas = (
        events.select("event_time", lit(True).alias("has_event"))
        .unionByName(user_deltas, allowMissingColumns=True)
        .groupBy("event_time")
        .agg(F.sum("change").alias("change"), F.max("has_event").alias("has_event"))
    )
    net_deltas, row_count = materialize_with_metrics(net_deltas, store=spool)
    user_counts = with_running(
        net_deltas,
        {"user_count": running_sum("change")},
        order=["event_time"],
        row_count=row_count,
    )
    return user_counts.filter("has_event").select("event_time", "user_count")


def rate_alerts(
    arrivals: DataFrame, limit: int = 30, span_s: int = HALF_HOUR_S
) -> DataFrame:
    """Find episodes in which a user has more than ``limit`` events in the trailing window.

    An episode ends at an event time whose count is within the limit, or at an inactivity gap longer
    than the span.
    """
    event_counts = (
        filter_timestamped(arrivals)
        .filter(isnotnull("user_id"))
        .groupBy("user_id", "event_time")
        .count()
    )
    event_counts, row_count = materialize_with_metrics(event_counts, store=spool)
    shared_args = {"keys": ["user_id"], "row_count": row_count}
    window_counts = with_trailing_sums(
        event_counts, {"load": col("count")}, span_s, **shared_args
    )

    event_time = col("event_time")
    trailing_count = col("load")
    follows_gap = trailing_count == col("count")
    episode_boundary = running_max(
        when((trailing_count <= limit) | follows_gap, event_time)
    )
    peak = F.min(struct(-trailing_count, event_time))
    return (
        with_running(
            spool(window_counts),
            {"episode": episode_boundary},
            order=["event_time"],
            **shared_args,
        )
        .filter(trailing_count > limit)
        .groupBy("user_id", "episode")
        .agg(
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            F.max(trailing_count).alias("peak_count"),
            peak["event_time"].alias("peak_time"),
        )
        .drop("episode")
    )


def last_view_before_click(arrivals: DataFrame, span_s: int = HALF_HOUR_S) -> DataFrame:
    """Match each click to the same user's latest view in its trailing window, if any."""
    events = (
        filter_timestamped(arrivals)
        .filter(col("event_type").isin(CLICK, VIEW))
        .select(
            "arrival_id",
            "user_id",
            "event_time",
            (click_indicator() == 1).alias("is_click"),
        )
    )
    is_view = ~col("is_click") & isnotnull("user_id")
    latest_view = running_max(when(is_view, struct("event_time", "arrival_id")))
    order_cols = ["event_time", "is_click", "arrival_id"]
    events_with_view = with_running(
        events,
        {"view": latest_view},
        keys=["user_id"],
        order=order_cols,
        row_count=arrivals.count(),
    )
    view = when(
        col("event_time") < window_expiry_time("view.event_time", span_s), col("view")
    )
    return events_with_view.filter("is_click").select(
        "arrival_id",
        view["arrival_id"].alias("view_arrival_id"),
        millis_between(view["event_time"], "event_time").alias("gap_ms"),
    )


def hop_offsets(span_s: int, hop_s: int) -> range:
    """Return the offsets in seconds from a hop's start to the end of each hopping window containing it."""
    if hop_s < 1 or span_s < hop_s or span_s % hop_s:
        raise OptionError(
            f"the span must be a multiple of the hop: {span_s} s and {hop_s} s"
        )
    return range(hop_s, span_s + 1, hop_s)


def hopping_error(
    arrivals: DataFrame, span_s: int = HALF_HOUR_S, hop_s: int = 300
) -> DataFrame:
    """Compute the hourly error of the latest completed hopping window against each event's exact trailing count."""
    event_counts, row_count = materialize_with_metrics(
        filter_timestamped(arrivals).groupBy("event_time").count(), store=spool
    )
    count = col("count")
    hop = floor_timestamp("event_time", hop_s).alias("hop")
    later_hops = (
        {"hop": shift_timestamp("hop", offset_s), "hopping": count}
        for offset_s in hop_offsets(span_s, hop_s)
    )
    hops, hop_count = materialize_with_metrics(
        event_counts.groupBy(hop)
        .agg(F.sum(count).alias("count"))
        .select(
            explode_variants(
                {"hop": col("hop"), "hopping": 0, GROUP_ROWS: count}, *later_hops
            )
        )
        .groupBy("hop")
        .agg(F.sum("hopping").alias("hopping"), F.sum(GROUP_ROWS).alias(GROUP_ROWS))
    )
    exact_counts = with_trailing_sums(
        event_counts, {"exact": count}, span_s, row_count=row_count
    ).select("*", hop)
    error = col("hopping") - col("exact")
    return (
        join_group_aggregates(exact_counts, hops, ["hop"], hop_count)
        .groupBy(floor_timestamp("event_time", HOUR_S).alias("hour_start"))
        .agg(
            F.sum(count).alias("event_count"),
            (F.sum(F.abs(error).cast("double") * count) / F.sum(count)).alias(
                "mean_abs_error"
            ),
            F.min(error).alias("min_error"),
            F.max(error).alias("max_error"),
        )
    )
