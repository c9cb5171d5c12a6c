"""Shared helpers for fitting models on Spark."""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from tidemark.distributed.sizing import get_task_count

# Every fifth run is held out of training for model evaluation.
HOLD_OUT_EVERY = 5


def is_held_out() -> Column:
    return (col("run_id") % HOLD_OUT_EVERY).eqNullSafe(0)


def feature_vector(features: Sequence[Column], fill_value: float = -1.0) -> Column:
    return array_to_vector(
        array(
            *(coalesce(feature.cast("double"), lit(fill_value)) for feature in features)
        )
    )


def repartition_deterministically(
    examples: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Repartition and sort examples by their unique ``key`` so that MLlib's seeded sampling is reproducible."""
    num_partitions = get_task_count(examples.sparkSession, row_count)
    return examples.repartition(num_partitions, key).sortWithinPartitions(key)


def fit_least_squares(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Regress ``target`` on ``features`` and return the prediction column, which is 0 if there are no examples.

    The model has no intercept, so predictions scale with traffic. The normal equations are
    computed in a single aggregation.
    """
    terms = [term.cast("double") for term in (*features, target)]
    products = (coalesce(F.sum(a * b), lit(0.0)) for a in terms[:-1] for b in terms)
    sums = np.reshape(examples.agg(*products).collect(), (len(features), len(terms)))
    weights, *_ = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-10)
    return reduce(
        add, (feature * float(weight) for feature, weight in zip(features, weights))
    )
