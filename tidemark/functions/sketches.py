"""Mergeable, bounded-size HyperLogLog sketches for approximate distinct user counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def user_sketch() -> Column:
    """Aggregate a group's non-null ``user_id`` values into a HyperLogLog sketch.

    The IDs are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(xxhash64("user_id"), _LOG2_REGISTERS).alias("sketch")


def estimate_distinct_users() -> Column:
    """Merge a group's sketches and estimate the number of distinct users."""
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users")
