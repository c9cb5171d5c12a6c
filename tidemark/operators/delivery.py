"""Event delivery metrics: latency, out-of-order arrivals, loss, duplicates and id conflicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from tidemark.distributed.dominance import (
    PRECEDING_WEIGHT,
    WEIGHT,
    with_preceding_weight,
)
from tidemark.distributed.joins import (
    GROUP_ROWS,
    is_skewed_group,
    join_group_aggregates,
    join_lookup_table,
)
from tidemark.distributed.quantiles import exact_quantiles, quantile_value
from tidemark.distributed.staging import materialize, materialize_with_metrics, spool
from tidemark.functions.instants import delay_ms
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped, with_clock
from tidemark.operators.producer import normalize_send_mode
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings

UNKNOWN_MODE = "UNKNOWN"


def lateness_by_mode(
    arrivals: DataFrame, runs: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return event counts and exact quantiles of lag behind the event-time clock, per send mode and outcome."""
    lag_ms = greatest(unix_millis("clock") - unix_millis("event_time"), lit(0))
    send_mode = coalesce("send_mode", lit(UNKNOWN_MODE)).alias("send_mode")
    run_modes = runs.select("run_id", normalize_send_mode().alias("send_mode"))
    lag_counts = (
        join_lookup_table(
            with_clock(arrivals),
            run_modes,
            "run_id",
            spread_by=["arrival_id"],
            source=arrivals,
        )
        .select("*", settings.start)
        .groupBy(
            send_mode,
            settings.outcome_at(col("clock")).alias("outcome"),
            lag_ms.alias("value"),
        )
        .count()
    )
    percentiles = {
        "p50_lag_ms": 50,
        "p90_lag_ms": 90,
        "p99_lag_ms": 99,
        "max_lag_ms": 100,
    }
    keys = ["send_mode", "outcome"]
    return (
        exact_quantiles(materialize(lag_counts), keys, list(percentiles.values()))
        .groupBy(*keys, col(GROUP_ROWS).alias("event_count"))
        .agg(
            *(
                quantile_value(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def disorder_by_run(arrivals: DataFrame) -> DataFrame:
    """Measure how far each run's events arrive out of event-time order.

    An arrival's depth is the number of earlier arrivals in its run with a later event time. The
    maximum depth is the buffer size needed to restore event-time order.
    """
    events = (
        filter_timestamped(arrivals)
        .filter(isnotnull("run_id"))
        .select("run_id", *ARRIVAL_ORDER, "event_time")
    )
    per_run_kwargs = {"keys": ["run_id"], "row_count": arrivals.count()}
    # Sort by event time descending. Break ties in reverse arrival order so that they add no depth.
    descending_sort_keys = {
        "time_back": bitwise_not(unix_micros("event_time")),
        "arrival_back": bitwise_not(unix_micros("arrived_at")),
        "id_back": bitwise_not("arrival_id"),
    }
    weighted = events.withColumns({**descending_sort_keys, WEIGHT: lit(1)}).drop(
        "event_time"
    )
    depth = col(PRECEDING_WEIGHT)
    depth_stats = (
        with_preceding_weight(
            weighted,
            first=ARRIVAL_ORDER,
            second=list(descending_sort_keys),
            **per_run_kwargs,
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("arrivals"),
            count_if(depth > 0).alias("out_of_order"),
            F.sum(depth).alias("inversions"),
            F.max(depth).alias("max_depth"),
        )
    )
    lag_ms = unix_millis("clock_after") - unix_millis("event_time")
    max_lags = (
        with_clock(events, **per_run_kwargs)
        .groupBy("run_id")
        .agg(F.max(lag_ms).alias("max_lag_ms"))
    )
    return depth_stats.join(max_lags, "run_id")


def find_delivery_mismatches(outbox: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return event ids whose arrival count differs from the number of times they were produced."""
    sent = outbox.select("run_id", "seq", "event_id").distinct().select("event_id")
    sent_count = col("sent_count")
    arrived_count = col("arrived_count")
    status = (
        when(sent_count == 0, "unknown")
        .when(arrived_count < sent_count, "lost")
        .otherwise("repeated")
    )
    return (
        arrivals.select("event_id", "arrived_at")
        .unionByName(sent, allowMissingColumns=True)
        .filter(isnotnull("event_id"))
        .groupBy("event_id")
        .agg(
            count_if(isnull("arrived_at")).alias("sent_count"),
            count("arrived_at").alias("arrived_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(sent_count != arrived_count)
        .select(
            "event_id",
            sent_count,
            arrived_count,
            status.alias("status"),
            "first_arrived_at",
            "last_arrived_at",
        )
    )


def find_conflicting_ids(arrivals: DataFrame) -> DataFrame:
    """Return event ids with conflicting payloads, and the first arrival of each id's first two versions."""
    events = arrivals.filter(isnotnull("event_id")).select(
        "event_id",
        xxhash64("event_id").alias("id_hash"),
        struct("event_time", "user_id", "event_type").alias("version"),
        struct(*ARRIVAL_ORDER).alias("position"),
    )
    # Conflicts are rare, so find candidates in one aggregation before grouping by version. Ids can be arbitrarily
    # long, so group by their hash; a hash collision only adds a false positive that is filtered out below.
    candidates, candidate_count = materialize_with_metrics(
        events.groupBy("id_hash")
        .agg(
            count("*").alias(GROUP_ROWS),
            (F.min("version") != F.max("version")).alias("differs"),
        )
        .filter(col("differs") | is_skewed_group(arrivals.sparkSession))
    )
    versions = (
        join_group_aggregates(events, candidates, ["id_hash"], candidate_count)
        .groupBy("event_id", "version")
        .agg(count("*").alias("arrivals"), F.min("position").alias("first"))
    )
    versions = spool(versions.drop("version"))
    totals = versions.groupBy("event_id").agg(
        F.sum("arrivals").alias("arrivals"), count("*").alias("versions")
    )
    first_two_versions = (
        versions.withColumn(
            "nth", row_number().over(Window.partitionBy("event_id").orderBy("first"))
        )
        .filter(col("nth") <= 2)
        .groupBy("event_id")
        .agg(
            F.min("first")["arrival_id"].alias("first_arrival_id"),
            F.max("first")["arrival_id"].alias("conflict_arrival_id"),
        )
    )
    return totals.filter(col("versions") > 1).join(first_two_versions, "event_id")


def estimated_delay_quantiles(
    arrivals: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return approximate delay quantiles per partition and overall (null ``partition_id``).

    Each quantile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    delay_quantiles = percentile_approx(
        delay_ms(), [percent / 100 for percent in percentiles], accuracy
    )
    delay_by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<long>"), "delays"
    )
    return (
        filter_timestamped(arrivals)
        .rollup("partition_id")
        .agg(count("*").alias("event_count"), delay_quantiles.alias("delays"))
        .select("*", explode(delay_by_percentile).alias("quantile_percent", "delay_ms"))
        .select("partition_id", "quantile_percent", "event_count", "delay_ms")
    )
