"""Classify a producer run's send mode from its arrival pattern."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    unix_millis,
)

from tidemark.distributed.running import Frame, running_max, running_min, with_running
from tidemark.distributed.staging import materialize
from tidemark.functions.instants import delay_ms
from tidemark.models.fitting import (
    feature_vector,
    repartition_deterministically,
    is_held_out,
)
from tidemark.operators.clock import ARRIVAL_ORDER, filter_timestamped
from tidemark.operators.producer import DEFER_PAUSE_MS, SEND_MODES, normalize_send_mode

_LAG_STEPS_MS = (0, 500, 1_500, 5_000, 15_000)
_EXTRA_DELAY_STEPS_MS = (700, 1_500, 3_000, 8_000, 14_000)


def extract_arrival_features(arrivals: DataFrame) -> DataFrame:
    """Return each run's ``arrivals`` count and the ``features`` describing their order and delay.

    Delays are relative to the run's minimum delay, which cancels out clock skew. Reordering shows up as many
    short lags behind the run's own clock, and deferred sending as a consistently delayed tail.
    """
    running_aggs = {
        "clock": running_max("event_time"),
        "least_delay": running_min(delay_ms(), Frame.WHOLE),
        "least_delay_from_here": running_min(delay_ms(), Frame.FROM_HERE),
    }
    events = (
        filter_timestamped(arrivals)
        .filter(isnotnull("run_id"))
        .select("run_id", *ARRIVAL_ORDER, "event_time")
    )
    lag = unix_millis("clock") - unix_millis("event_time")
    extra_delay = delay_ms() - col("least_delay")
    in_delayed_tail = (
        col("least_delay_from_here") - col("least_delay") > DEFER_PAUSE_MS * 0.9
    )
    indicators = [
        *(lag > threshold for threshold in _LAG_STEPS_MS),
        *(extra_delay > threshold for threshold in _EXTRA_DELAY_STEPS_MS),
        in_delayed_tail,
        in_delayed_tail & (lag > 0),
    ]
    count = F.count("*")
    interval_ms = (
        unix_millis(F.max("event_time")) - unix_millis(F.min("event_time"))
    ) / count
    features = [
        count,
        interval_ms,
        F.min("least_delay"),
        *(count_if(indicator) / count for indicator in indicators),
    ]
    return (
        with_running(
            events,
            running_aggs,
            keys=["run_id"],
            order=ARRIVAL_ORDER,
            row_count=arrivals.count(),
        )
        .groupBy("run_id")
        .agg(count.alias("arrivals"), feature_vector(features).alias("features"))
    )


def classify_runs(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's recorded send mode and the mode a random forest predicts from its arrivals.

    The forest is trained on the runs outside the holdout set that have a known mode. If there are none,
    every run is predicted to be NORMAL.
    """
    modes = lit(list(SEND_MODES))
    examples = materialize(
        extract_arrival_features(arrivals)
        .join(
            runs.select("run_id", normalize_send_mode().alias("send_mode")),
            "run_id",
            "left",
        )
        .withColumn("held_out", is_held_out())
    )
    train_df = examples.filter(isnotnull("send_mode") & ~col("held_out")).select(
        "run_id",
        "features",
        (array_position(modes, col("send_mode")) - 1).alias("label"),
    )
    if train_count := train_df.count():
        forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=0)
        predictions = forest.fit(
            repartition_deterministically(train_df, "run_id", train_count)
        ).transform(examples)
    else:
        predictions = examples.withColumn("prediction", lit(0))
    predicted_mode = get(modes, col("prediction").cast("int")).alias("predicted_mode")
    return predictions.select(
        "run_id", "arrivals", "send_mode", "held_out", predicted_mode
    )
