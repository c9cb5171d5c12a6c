"""Sums, min/max and exact quantiles of a measure over trailing windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tidemark.distributed.quantiles import nearest_rank, quantile_value
from tidemark.distributed.running import (
    Frame,
    running_max,
    running_min,
    running_sum,
    with_running,
)
from tidemark.distributed.sliding_quantiles import sliding_order_statistics
from tidemark.distributed.staging import materialize_with_metrics, spool
from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import (
    HALF_HOUR_S,
    MINUTE_S,
    delay_ms,
    floor_timestamp,
    shift_timestamp,
)
from tidemark.operators.clock import filter_timestamped
from tidemark.operators.marks import mark_time, aggregate_trailing_minutes

_STATISTICS = {
    "event_count": running_sum,
    "value_count": running_sum,
    "value_sum": running_sum,
    "value_min": running_min,
    "value_max": running_max,
}


def trailing_statistics(events: DataFrame, span_s: int = HALF_HOUR_S) -> DataFrame:
    """Compute the trailing count, sum, mean, min, max and lower median of ``value`` per ``event_time``.

    Null, NaN and infinite values count as events but are excluded from the other statistics.
    """
    value, count = col("value"), col("count")
    finite_value = when(F.abs(value) < float("inf"), value).alias("value")
    value_counts = (
        filter_timestamped(events)
        .groupBy(col("event_time").alias("time"), finite_value)
        .count()
    )
    value_counts, row_count = materialize_with_metrics(value_counts, store=spool)
    timestamp_stats = value_counts.groupBy("time").agg(
        F.sum(count).alias("event_count"),
        F.sum(when(value.isNotNull(), count)).alias("value_count"),
        F.sum(value * count).alias("value_sum"),
        F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
    )
    windows = _window_statistics(spool(timestamp_stats), span_s, row_count)
    windows, _, max_window_size = materialize_with_metrics(
        windows, F.max("value_count"), store=spool
    )

    has_values = col("value_count") > 0
    rank_queries = windows.filter(has_values).withColumn(
        "rank", nearest_rank(col("value_count"), 50)
    )
    medians = sliding_order_statistics(
        value_counts.filter(value.isNotNull()), rank_queries, span_s, max_window_size
    )
    windows_without_values = windows.filter(~has_values).select("time", "event_count")
    return medians.unionByName(windows_without_values, allowMissingColumns=True).select(
        col("time").alias("event_time"),
        "event_count",
        "value_sum",
        (col("value_sum") / col("value_count")).alias("value_mean"),
        "value_min",
        "value_max",
        value.alias("value_median"),
    )


def _window_statistics(
    timestamp_stats: DataFrame, span_s: int, row_count: int
) -> DataFrame:
    """Aggregate per-timestamp statistics over trailing windows.

    With time split into span-length blocks, a window is a prefix (head) of one block plus a suffix
    (tail) of the previous one. Both are running aggregates and need no subtraction, so a large value
    causes no residual floating-point error after it leaves the window.
    """
    head_cols = {f"head_{name}": col(name) for name in _STATISTICS}
    tail_cols = {f"tail_{name}": col(name) for name in _STATISTICS}
    block_parts = timestamp_stats.select(
        explode_variants(
            {"time": col("time"), "is_tail": False, **head_cols},
            {"time": shift_timestamp("time", span_s), "is_tail": True, **tail_cols},
        )
    ).withColumn("block", floor_timestamp("time", span_s))
    running_aggs = {
        f"{part}_{name}": agg_fn(f"{part}_{name}", frame)
        for name, agg_fn in _STATISTICS.items()
        for part, frame in (("head", Frame.SO_FAR), ("tail", Frame.FROM_HERE))
    }
    merged_cols = (
        running_aggs[f"head_{name}"]
        .merge(col(f"head_{name}"), col(f"tail_{name}"))
        .alias(name)
        for name in _STATISTICS
    )
    running_stats = with_running(
        block_parts,
        running_aggs,
        keys=["block"],
        order=["time", "is_tail"],
        row_count=2 * row_count,
    )
    return running_stats.filter(~col("is_tail")).select("time", *merged_cols)


def trailing_delay_quantiles(
    arrivals: DataFrame, minutes: int = 30, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact delay quantiles over the trailing ``minutes`` at the end of each minute with arrivals."""
    delay_counts = spool(
        filter_timestamped(arrivals)
        .groupBy(mark_time(), delay_ms().alias("value"))
        .count()
    )
    minute_counts = delay_counts.groupBy("mark_time").agg(
        F.sum("count").alias("event_count"), F.count("*").alias("delays")
    )
    count_aggs = (F.sum(name).alias(name) for name in ("event_count", "delays"))
    rank_queries = (
        aggregate_trailing_minutes(minute_counts, minutes, *count_aggs)
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("rank", nearest_rank(col("event_count"), col("percent")))
    )
    rank_queries, _, max_window_size = materialize_with_metrics(
        rank_queries, F.max("delays")
    )
    order_stats = sliding_order_statistics(
        delay_counts.withColumnRenamed("mark_time", "time"),
        rank_queries.withColumnRenamed("mark_time", "time"),
        (minutes - 1) * MINUTE_S,
        max_window_size,
    )
    return order_stats.groupBy(col("time").alias("mark_time"), "event_count").agg(
        *(quantile_value(percent).alias(f"p{percent}_delay_ms") for percent in percents)
    )
