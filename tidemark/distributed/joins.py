"""Many-to-one joins that tolerate arbitrarily skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidemark.distributed.sizing import broadcast_rows, get_rows_per_task
from tidemark.distributed.staging import materialize

GROUP_ROWS = "group_rows"


def join_group_aggregates(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    group_count: int | None = None,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups_df``, which has one row per key with the group size in ``GROUP_ROWS``.

    If ``groups_df`` is within the broadcast limit, it is broadcast to avoid a shuffle. Otherwise only
    hot groups, those with more than ``1 / limit`` of the rows, are broadcast; there can be at most
    ``limit`` of them. The rest are shuffled, and none of them is large enough to overload a task.
    ``group_count`` is an upper bound on the number of groups; pass it to skip a count.

    ``groups_df`` may omit unwanted keys, but not those matching ``is_skewed_group``: their rows would all
    be shuffled to one task despite having no match. Rows with a null key are never shuffled.
    """
    keys = list(keys)
    limit = broadcast_rows(df.sparkSession)
    if (groups_df.count() if group_count is None else group_count) <= limit:
        return df.join(broadcast(groups_df.drop(GROUP_ROWS)), keys, how)

    [(total_rows,)] = groups_df.agg(F.sum(GROUP_ROWS)).collect()
    is_hot = col(GROUP_ROWS) > (total_rows or 0) // limit
    hot_groups_df = broadcast(groups_df.filter(is_hot))
    cold_groups_df = groups_df.filter(~is_hot)
    has_null_key = reduce(or_, map(isnull, keys))
    broadcast_joined_df = df.join(hot_groups_df, keys, how).filter(
        isnotnull(GROUP_ROWS) | has_null_key
    )
    cold_rows_df = df.filter(~has_null_key).join(hot_groups_df, keys, "left_anti")
    return broadcast_joined_df.unionByName(
        cold_rows_df.join(cold_groups_df, keys, how)
    ).drop(GROUP_ROWS)


def is_skewed_group(spark: SparkSession) -> Column:
    """Return whether a group's ``GROUP_ROWS`` exceeds the per-task row limit."""
    return col(GROUP_ROWS) > get_rows_per_task(spark)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    spread_by: Sequence[str],
    source: DataFrame | None = None,
    table_count: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per ``join_key``.

    A lookup table within the broadcast limit is broadcast. Otherwise hot keys are salted: their rows
    are hashed on the ``spread_by`` columns into as many buckets as needed, and their lookup rows are
    replicated to each bucket. If ``df`` is expensive to derive, pass its ``source`` to count keys there.
    ``table_count`` is an upper bound on the size of the lookup table; pass it to skip a count.
    """
    if (lookup_df.count() if table_count is None else table_count) <= broadcast_rows(
        df.sparkSession
    ):
        return df.join(broadcast(lookup_df), join_key, "left")

    hot_keys_df = broadcast(_find_hot_keys(df if source is None else source, join_key))
    is_hot = col(join_key).eqNullSafe(col("_hot_key"))
    salt_count = coalesce("_shares", lit(1))
    salted_df = df.join(hot_keys_df, is_hot, "left").select(
        *df.columns, pmod(xxhash64(*spread_by), salt_count).alias("_salt")
    )
    salted_lookup_df = lookup_df.join(hot_keys_df, is_hot, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), salt_count - 1)).alias("_salt")
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def _find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Return each ``_hot_key`` that needs more than one salt bucket, with its bucket count in ``_shares``.

    A bucket holds at least ``1 / broadcast limit`` of the rows, so the result is small enough to broadcast.
    """
    spark = df.sparkSession
    bucket_size = max(get_rows_per_task(spark), df.count() // broadcast_rows(spark))
    buckets_df = df.groupBy(col(join_key).alias("_hot_key")).agg(
        ceil(count("*") / bucket_size).alias("_shares")
    )
    return materialize(buckets_df.filter(col("_shares") > 1))
