"""Predict the risk that a producer's next event will be dropped as too late."""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, unix_millis

from tidemark.distributed.running import (
    Frame,
    running_count,
    running_max,
    running_sum,
    with_running,
)
from tidemark.distributed.staging import materialize, spool
from tidemark.models.fitting import feature_vector, is_held_out
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings


def build_drop_examples(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a ``dropped`` label for each timestamped arrival, with ``features`` from earlier arrivals only.

    The features cover the stream state just before the arrival (such as whether the clock is ahead of broker
    time) and its run's history (last event delay, idle time and drop rate).
    """
    events = filter_timestamped(arrivals).select(*ARRIVAL_ORDER, "run_id", "event_time")
    running_kwargs = {"order": ARRIVAL_ORDER, "row_count": arrivals.count()}
    stream_aggs = {
        "clock": running_max("event_time", Frame.BEFORE),
        "last": running_max(struct(*ARRIVAL_ORDER, "event_time"), Frame.BEFORE),
    }
    labelled = spool(
        with_running(events, stream_aggs, **running_kwargs)
        .select("*", settings.start)
        .withColumn(
            "dropped", coalesce(col("clock") >= settings.purge_time, lit(False))
        )
    )
    run_aggs = {
        "run_last": running_max(
            struct(*ARRIVAL_ORDER, "event_time", "dropped"), Frame.BEFORE
        ),
        "run_events": running_count(Frame.BEFORE),
        "run_drops": running_sum(col("dropped").cast("long"), Frame.BEFORE),
    }

    def diff_ms(start_col: str, end_col: str) -> Column:
        return unix_millis(end_col) - unix_millis(start_col)

    features = [
        diff_ms("last.arrived_at", "clock") > 1_000 * settings.watermark_s,
        diff_ms("last.arrived_at", "clock"),
        diff_ms("last.event_time", "clock"),
        diff_ms("run_last.event_time", "run_last.arrived_at"),
        diff_ms("run_last.event_time", "clock"),
        diff_ms("run_last.arrived_at", "last.arrived_at"),
        col("run_last.dropped"),
        col("run_events"),
        try_divide("run_drops", "run_events"),
    ]
    return with_running(labelled, run_aggs, keys=["run_id"], **running_kwargs).select(
        "arrival_id",
        "dropped",
        is_held_out().alias("held_out"),
        feature_vector(features).alias("features"),
    )


def predict_drop_risk(
    arrivals: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each timestamped arrival's ``risk`` as the drop rate of its leaf in a regression tree.

    The tree is trained on the arrivals outside the holdout set. If there are none, the risk is 0.
    """
    examples = materialize(build_drop_examples(arrivals, settings))
    train_df = examples.filter(~col("held_out")).withColumn(
        "label", col("dropped").cast("double")
    )
    if not train_df.isEmpty():
        tree = DecisionTreeRegressor(
            maxDepth=7, minInstancesPerNode=30, predictionCol="risk", seed=0
        )
        predictions = tree.fit(train_df).transform(examples)
    else:
        predictions = examples.withColumn("risk", lit(0.0))
    return predictions.drop("features")
