"""Attribute delivery delay to producer runs and partitions, and cluster delays into regimes."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from tidemark.distributed.joins import (
    GROUP_ROWS,
    join_group_aggregates,
    join_lookup_table,
)
from tidemark.distributed.quantiles import exact_quantiles
from tidemark.distributed.sizing import get_rows_per_task
from tidemark.distributed.staging import materialize, materialize_with_metrics, spool
from tidemark.functions.frames import create_empty_df
from tidemark.functions.instants import delay_ms
from tidemark.operators.clock import filter_timestamped
from tidemark.settings import require_at_least

_RUN = ("run_id", "run_effect")
_RUN_ROW_DELIVERIES = 10_000
_REGIME_SCHEMA = "regime long, weight double, x_mean double, x_stddev double"
_MIN_STDDEV = 0.01
# |x| is below 32 for any two timestamps, so there are at most 128,000 bins.
_BIN_WIDTH = 0.0005


def attribute_delays(arrivals: DataFrame, max_sweeps: int = 10) -> DataFrame:
    """Decompose delay into per-run and per-partition effects using Tukey's median polish.

    Each sweep adds the median residual to every run's effect, then does the same for every partition. After
    the first sweep, each update is bounded by the largest preceding update in the other dimension. Later
    sweeps are therefore cheaper, and a step with no updates means the fit has converged.

    Delays are shuffled once into one row per run, from which each sweep computes the run's median. Only the few
    runs too large for a single row are re-aggregated. Each topic partition needs just one scalar effect.
    """
    require_at_least(1, max_sweeps=max_sweeps)
    spark = arrivals.sparkSession
    events = filter_timestamped(arrivals).where(isnotnull("run_id"))
    partitions = (
        events.groupBy("partition_id")
        .count()
        .toPandas()
        .sort_values("partition_id", ignore_index=True)
    )
    partitions["effect"] = 0
    slots = spark.createDataFrame(
        partitions.reset_index()[["index", "partition_id"]],
        "slot int, partition_id long",
    )
    delays = join_lookup_table(
        events,
        slots,
        "partition_id",
        spread_by=["arrival_id"],
        table_count=len(partitions),
    )
    short_delays, long_delays, long_runs, long_count = _split_runs(
        delays.select("run_id", "slot", delay_ms().alias("delay"))
    )

    max_delta = None
    for _ in range(max_sweeps):
        effects = from_json(
            lit(partitions["effect"].to_json(orient="values")), "array<long>"
        )
        sorted_residuals = sort_array(
            transform(
                "deliveries", lambda delivery: delivery.delay - effects[delivery.slot]
            )
        )
        short_runs = short_delays.withColumn(
            "run_effect", get(sorted_residuals, shiftright(size("deliveries") - 1, 1))
        )
        deliveries = short_runs.select("run_id", "run_effect", inline("deliveries"))
        if long_count:
            deltas = _median_residuals(
                join_group_aggregates(long_delays, long_runs, ["run_id"], long_count),
                effects,
                _RUN,
                max_delta,
            )
            updated = deltas.select(
                "run_id",
                GROUP_ROWS,
                (col("run_effect") + col("value")).alias("run_effect"),
            )
            long_runs = materialize(updated)
            deliveries = deliveries.unionByName(
                join_group_aggregates(long_delays, long_runs, ["run_id"], long_count)
            )
        deltas = (
            _median_residuals(deliveries, effects, ["slot"], max_delta)
            .toPandas()
            .set_index("slot")["value"]
        )
        partitions["effect"] += deltas
        if not (max_delta := max(map(abs, deltas.tolist()), default=0)):
            break

    runs = (
        short_runs.drop("deliveries")
        .unionByName(long_runs)
        .select("run_id", GROUP_ROWS, "run_effect")
    )
    by_partition = spark.createDataFrame(
        partitions, "source_id long, event_count long, effect_ms long"
    )
    return by_partition.select(lit("partition").alias("source_kind"), "*").union(
        runs.select(lit("run"), "*")
    )


def _split_runs(delays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Split runs by size into (short runs with their ``deliveries``, long-run rows, long runs, long-run count)."""
    limit = min(_RUN_ROW_DELIVERIES, get_rows_per_task(delays.sparkSession))
    run_sizes = delays.groupBy("run_id").agg(count("*").alias(GROUP_ROWS))
    long_runs, long_count = materialize_with_metrics(
        run_sizes.where(col(GROUP_ROWS) > limit)
    )
    joined = join_lookup_table(
        delays, long_runs, "run_id", spread_by=["slot", "delay"], table_count=long_count
    )
    aggregations = count("*").alias(GROUP_ROWS), collect_list(
        struct("slot", "delay")
    ).alias("deliveries")
    short_delays = spool(
        joined.where(isnull(GROUP_ROWS)).groupBy("run_id").agg(*aggregations)
    )
    long_delays = joined.where(isnotnull(GROUP_ROWS)).drop(GROUP_ROWS)
    return (
        short_delays,
        spool(long_delays) if long_count else long_delays,
        long_runs.withColumn("run_effect", lit(0)),
        long_count,
    )


def _median_residuals(
    deliveries: DataFrame, effects: Column, keys: Sequence[str], max_delta: int | None
) -> DataFrame:
    residual = col("delay") - col("run_effect") - effects[col("slot")]
    return exact_quantiles(
        deliveries.withColumns({"value": residual, "count": lit(1)}),
        keys,
        [50],
        within=max_delta,
    )


def delay_regimes(arrivals: DataFrame, num_regimes: int = 3) -> DataFrame:
    """Fit a Gaussian mixture to ``x``, the inverse hyperbolic sine of the delay in seconds.

    A single pass aggregates the delays into bins whose width is a twentieth of the minimum standard
    deviation. Expectation maximization then iterates over the bins rather than the arrivals.
    """
    spark = arrivals.sparkSession
    x = asinh(col("delay") / 1_000)
    delays = filter_timestamped(arrivals).select(delay_ms().alias("delay"))
    # Exact integer sums keep the bins, and therefore the fit, independent of partitioning.
    mean_delay = F.sum(col("delay").cast("decimal(28,0)")).cast("double") / count("*")
    bins = delays.groupBy(floor(x / _BIN_WIDTH)).agg(
        asinh(mean_delay / 1_000), count("*")
    )
    bins = np.array(sorted(bins.collect()))
    if (
        len(bins) < num_regimes
        and delays.distinct().limit(num_regimes).count() < num_regimes
    ):
        return create_empty_df(spark, _REGIME_SCHEMA)

    components = _fit_mixture(
        bins[:, 1], bins[:, 2] / bins[:, 2].sum(), num_regimes
    ).sort_values("x_mean")
    components.insert(0, "regime", range(1, num_regimes + 1))
    return spark.createDataFrame(components, _REGIME_SCHEMA)


def _fit_mixture(
    x: np.ndarray, sample_weights: np.ndarray, num_regimes: int
) -> pd.DataFrame:
    """Fit a Gaussian mixture to sorted, weighted points by EM, initializing the means at evenly spaced quantiles."""
    weights = np.full((num_regimes, 1), 1 / num_regimes)
    means = x[
        np.searchsorted(
            np.cumsum(sample_weights), (np.arange(num_regimes) + 0.5) / num_regimes
        ),
        None,
    ]
    overall_stddev = np.sqrt(sample_weights @ (x - sample_weights @ x) ** 2)
    stddevs = np.full((num_regimes, 1), max(overall_stddev, _MIN_STDDEV))
    prev_log_likelihood = -np.inf
    for _ in range(2_000):
        log_density = np.log(weights / stddevs) - ((x - means) / stddevs) ** 2 / 2
        log_total = np.logaddexp.reduce(log_density)
        if sample_weights @ log_total - prev_log_likelihood < 1e-9:
            break
        prev_log_likelihood = sample_weights @ log_total
        responsibilities = (
            np.exp(log_density - log_total) * sample_weights + np.finfo(float).tiny
        )
        weights = responsibilities.sum(axis=1, keepdims=True)
        means = (responsibilities * x).sum(axis=1, keepdims=True) / weights
        variances = (responsibilities * (x - means) ** 2).sum(
            axis=1, keepdims=True
        ) / weights
        stddevs = np.maximum(np.sqrt(variances), _MIN_STDDEV)
    return pd.DataFrame(
        np.hstack([weights, means, stddevs]), columns=["weight", "x_mean", "x_stddev"]
    )
