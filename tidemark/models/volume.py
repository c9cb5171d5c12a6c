"""Predict traffic volume: each window's final count and the next minute's arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.frames import Extent
from tidemark.functions.instants import MINUTE_S, timestamp_literal, period_number
from tidemark.models.fitting import fit_least_squares
from tidemark.operators.clock import filter_timestamped
from tidemark.operators.lateness import classify_lateness
from tidemark.operators.trailing import with_trailing_sums
from tidemark.settings import DEFAULT_SETTINGS, ON_TIME, WindowSettings

_RECENT_WINDOWS = 60
_LOOKBACK_MINUTES = (1, 10, 60)
_CLOSING_SECONDS = 10
# A difference above this multiple of the mean absolute minute-to-minute change is a level shift, not noise.
_NOISE_JUMPS = 2


def nowcast_final_counts(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the final count of each window that fires in the second half of the traffic.

    The count still missing at the first firing is modelled from the on-time counts of the window and
    its preceding windows, which have all fired by then. The model is fitted to the first half
    as of the midpoint, so no later arrivals leak into training.
    """
    cutoff = timestamp_literal(
        Extent.of(filter_timestamped(arrivals), "arrived_at").midpoint
    )
    on_time = col("on_time_count")
    fired_windows, window_count = materialize_with_metrics(
        classify_lateness(arrivals, settings)
        .events.groupBy(col("window_start").alias("event_time"))
        .agg(
            count_if(col("outcome") == ON_TIME).alias("on_time_count"),
            F.count("*").alias("final_count"),
            count_if(col("arrived_at") < cutoff).alias("count_at_cut"),
            F.min("fired_by.arrived_at").alias("fired_at"),
        )
        .filter((on_time > 0) & isnotnull("fired_at"))
    )
    windows = with_trailing_sums(
        fired_windows,
        {"recent": on_time},
        _RECENT_WINDOWS * settings.window_s,
        row_count=window_count,
    )
    train_df = windows.filter(col("fired_at") < cutoff)
    predicted_late = fit_least_squares(
        train_df, [on_time, col("recent")], col("count_at_cut") - on_time
    )
    return windows.filter(col("fired_at") >= cutoff).select(
        col("event_time").alias("window_start"),
        on_time,
        "final_count",
        (on_time + greatest(predicted_late, lit(0.0))).alias("predicted_count"),
    )


def forecast_arrivals(arrivals: DataFrame) -> DataFrame:
    """Forecast the arrival count of each minute in the second half of the traffic from the preceding minutes.

    The model is fitted to the first half. It adjusts the previous minute's count towards the means of longer
    lookback periods and the rate in that minute's final seconds, which reflects the runs that are still
    sending. Corrections are clipped to the noise level, so a burst or stall neither skews the fit nor
    propagates through the lookback features. This matters most in dense traffic, which has little noise.
    """
    is_end_of_minute = (
        pmod(unix_seconds("arrived_at"), MINUTE_S) >= MINUTE_S - _CLOSING_SECONDS
    )
    counts = arrivals.groupBy(
        period_number("arrived_at", MINUTE_S).alias("minute")
    ).agg(
        F.count("*").alias("arrival_count"), count_if(is_end_of_minute).alias("closing")
    )
    counts, _, first_minute, num_minutes = materialize_with_metrics(
        counts, F.min("minute"), F.max("minute") - F.min("minute") + 1
    )
    lag, step = col("age"), col("step")
    history = (
        counts.withColumn("age", explode(sequence(lit(0), lit(max(_LOOKBACK_MINUTES)))))
        .groupBy((col("minute") + lag).alias("minute"))
        .agg(
            F.sum(when(lag == 0, col("arrival_count"))).alias("arrival_count"),
            F.sum(when(lag == 1, col("closing"))).alias("closing"),
            *(
                F.sum(when(lag.between(1, lookback), col("arrival_count"))).alias(
                    f"last_{lookback}"
                )
                for lookback in _LOOKBACK_MINUTES
            ),
        )
    )
    minutes = (
        arrivals.sparkSession.range(num_minutes or 0)
        .toDF("step")
        .withColumn("minute", step + lit(first_minute))
    )
    count = col("arrival_count")
    prev_count = col("last_1")
    is_training = 2 * step < lit(num_minutes)
    is_example = is_training & (step > 0)
    series = minutes.join(history, "minute", "left").fillna(0)
    series, _, mean_abs_change = materialize_with_metrics(
        series, avg(when(is_example, F.abs(count - prev_count)))
    )
    max_delta = _NOISE_JUMPS * (mean_abs_change or 0.0)

    def clip_delta(level: Column) -> Column:
        return least(greatest(level - prev_count, lit(-max_delta)), lit(max_delta))

    levels = [
        try_divide(f"last_{lookback}", least(step, lit(lookback)))
        for lookback in _LOOKBACK_MINUTES[1:]
    ]
    levels.append(col("closing") * MINUTE_S / _CLOSING_SECONDS)
    correction = fit_least_squares(
        series.filter(is_example), [*map(clip_delta, levels)], clip_delta(count)
    )
    predicted = greatest(prev_count + correction, lit(0.0))
    return series.filter(~is_training).select(
        timestamp_seconds(col("minute") * MINUTE_S).alias("minute_start"),
        "arrival_count",
        predicted.alias("predicted_count"),
    )
