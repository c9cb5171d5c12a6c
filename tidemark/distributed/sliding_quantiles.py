"""Exact quantiles over a sliding window of any size.

Each value becomes two *deltas* on the timeline: its count is added on entry and subtracted on expiry.
A quantile at a given time is a *rank query*: which value has a given rank among the deltas up to then?

The timeline is partitioned into equal-sized *time slices*. If no window is larger than a slice, each slice
receives its active values and resolves its own queries. Otherwise the values are also partitioned into
equal-sized *bands*: the time slices find the band that contains each result and the rank within it, and a
second pass routes the queries to their bands. The load per task therefore does not grow with the window.

Time slices and bands are sized for one Python UDF call, and a task processes several of them sequentially,
so Python worker memory does not grow with the table either.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.distributed.sizing import get_udf_call_count, get_task_count
from tidemark.distributed.slices import SLICE, Slices
from tidemark.distributed.staging import materialize, spool
from tidemark.functions.frames import explode_variants
from tidemark.functions.instants import MICROS_PER_SECOND


def sliding_order_statistics(
    values_df: DataFrame, queries_df: DataFrame, span_s: int, widest: int | None = None
) -> DataFrame:
    """For each query, return the ``rank``-th smallest ``value`` in ``[time - span_s, time]``.

    ``values_df`` has one row per distinct ``time`` and non-null ``value``, with its ``count``.
    ``queries_df`` has a ``time`` and a ``rank`` between 1 and the size of its window; other columns
    are preserved. Both are scanned several times, so materialize them if they are expensive.
    ``widest`` is the maximum number of values in any window, if known.
    """
    value_count = values_df.count()
    query_count = queries_df.count()
    values_df = values_df.select(unix_micros("time").alias("_at"), "value", "count")
    rank_queries_df = queries_df.withColumns(
        {"_at": unix_micros("time"), "_rank": col("rank")}
    )
    lifetime = span_s * MICROS_PER_SECOND + 1

    row_count = 2 * value_count + query_count
    task_count = get_task_count(values_df.sparkSession, row_count)
    call_count = get_udf_call_count(values_df.sparkSession, row_count)
    if (
        value_count if widest is None else min(widest, value_count)
    ) * call_count <= value_count:
        result_df = _query_by_time_slice(
            values_df, rank_queries_df, lifetime, task_count, call_count, row_count
        )
    else:
        result_df = _query_by_value_band(
            values_df,
            rank_queries_df,
            lifetime,
            task_count,
            call_count,
            value_count,
            query_count,
        )
    return result_df.select(*queries_df.columns, "value")


def _build_time_slices(
    values_df: DataFrame,
    queries_df: DataFrame,
    lifetime: int,
    max_slices: int,
    row_count: int,
) -> Slices:
    delta_times_df = values_df.select(
        explode(array("_at", col("_at") + lifetime)).alias("_at")
    )
    return Slices.of(
        delta_times_df.unionByName(queries_df.select("_at")),
        ["_at"],
        max_slices,
        row_count,
    )


def _query_by_time_slice(
    values_df: DataFrame,
    queries_df: DataFrame,
    lifetime: int,
    task_count: int,
    call_count: int,
    row_count: int,
) -> DataFrame:
    time_slices = _build_time_slices(
        values_df, queries_df, lifetime, call_count, row_count
    )
    intervals_df = time_slices.assign(values_df, "_first").withColumns(
        {"_since": col("_at"), "_at": col("_at") + lifetime}
    )
    active_df = time_slices.assign(intervals_df, "_last").withColumn(
        SLICE, explode(sequence("_first", "_last"))
    )
    entry = {"_at": col("_since"), "count": col("count")}
    expiry = {"_at": col("_at"), "count": -col("count")}
    return _resolve_rank_queries(
        active_df.select(SLICE, "value", explode_variants(entry, expiry)),
        time_slices.assign(queries_df),
        "value",
        task_count,
    )


def _query_by_value_band(
    values_df: DataFrame,
    queries_df: DataFrame,
    lifetime: int,
    task_count: int,
    call_count: int,
    value_count: int,
    query_count: int,
) -> DataFrame:
    time_slices = _build_time_slices(
        values_df, queries_df, lifetime, call_count, 2 * value_count + query_count
    )
    bands = Slices.of(values_df, ["value", "_at"], call_count, value_count)
    deltas_df = bands.assign(values_df, "_band").select(
        "_band",
        "value",
        explode_variants(
            {"_at": col("_at"), "count": col("count")},
            {"_at": col("_at") + lifetime, "count": -col("count")},
        ),
    )
    banded_queries_df = spool(
        _assign_value_bands(deltas_df, queries_df, time_slices, task_count)
    )

    # Quantiles change slowly, so queries are skewed toward a few bands. Salt those across several UDF calls.
    calls_per_band = ceil(count("*") / (query_count // call_count + 1)).cast("int")
    last_call_id = F.sum("_calls").over(Window.orderBy("_band")).cast("int")
    # One row per band, so at most MAX_TASKS rows.
    band_calls_df = (
        banded_queries_df.groupBy("_band")
        .agg(calls_per_band.alias("_calls"))
        .withColumn("_last", last_call_id)
    )
    band_calls_df = broadcast(materialize(band_calls_df))
    replicated_deltas_df = deltas_df.join(band_calls_df, "_band").withColumn(
        SLICE, explode(sequence(col("_last") - col("_calls") + 1, "_last"))
    )
    salted_queries_df = banded_queries_df.join(band_calls_df, "_band").withColumn(
        SLICE, col("_last") - pmod(F.hash("_at"), "_calls")
    )
    return _resolve_rank_queries(
        replicated_deltas_df,
        salted_queries_df.drop("_band", "_calls", "_last"),
        "value",
        2 * task_count,
    )


def _assign_value_bands(
    deltas_df: DataFrame, queries_df: DataFrame, time_slices: Slices, task_count: int
) -> DataFrame:
    """Assign each query the ``_band`` that contains its result, and its ``_rank`` within that band."""
    deltas_df = time_slices.assign(deltas_df)

    # Seed each time slice with every band's count at its start, as deltas that sort before all others.
    band_window = Window.partitionBy("_band").orderBy(SLICE)
    last_valid_slice = lead(SLICE, default=time_slices.count - 1).over(band_window)
    initial_counts_df = (
        deltas_df.groupBy("_band", SLICE)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {"count": F.sum("count").over(band_window), "_last": last_valid_slice}
        )
        .where((col("count") > 0) & (col("_last") > col(SLICE)))
        .withColumn(SLICE, explode(sequence(col(SLICE) + 1, "_last")))
        .select(SLICE, "_band", lit(np.iinfo(np.int64).min).alias("_at"), "count")
    )
    # A timestamp with more deltas than fit in one slice is a boundary, so pre-aggregate those deltas per band.
    is_boundary = col("_at").eqNullSafe(time_slices.end())
    timeline_df = (
        deltas_df.where(is_boundary)
        .groupBy(SLICE, "_band", "_at")
        .agg(F.sum("count").alias("count"))
        .unionByName(deltas_df.where(~is_boundary).drop("value"))
        .unionByName(initial_counts_df)
    )
    return _resolve_rank_queries(
        timeline_df, time_slices.assign(queries_df), "_band", task_count
    ).drop(SLICE)


def _resolve_rank_queries(
    deltas_df: DataFrame, queries_df: DataFrame, value_col: str, task_count: int
) -> DataFrame:
    """Within each ``SLICE``, add ``value_col`` with the value at each query's ``_rank`` as of its time ``_at``.

    ``_rank`` becomes the rank among duplicates of that value. Slices are assigned to tasks round-robin.
    """
    schema = StructType([*queries_df.schema, deltas_df.schema[value_col]])
    arrow_schema = to_arrow_schema(schema)

    def select_by_rank(deltas: pa.Table, queries: pa.Table) -> pa.Table:
        # Build a wavelet matrix over the time-ordered deltas level by level, traversing it for all
        # queries at once. Each level determines one bit of every result's index.
        times = deltas["_at"].to_numpy()
        time_order = np.argsort(times)
        distinct_values, codes = np.unique(
            deltas[value_col].to_numpy()[time_order], return_inverse=True
        )
        counts = deltas["count"].to_numpy()[time_order]
        ranks = queries["_rank"].to_numpy()
        stop = np.searchsorted(
            times[time_order], queries["_at"].to_numpy(), side="right"
        )
        start, value_index = np.zeros_like(stop), np.zeros_like(stop)
        for bit in reversed(range(len(distinct_values).bit_length())):
            is_low = (codes >> bit) & 1 == 0
            low_offsets = np.concatenate(([0], np.cumsum(is_low)))
            low_cumsum = np.concatenate(([0], np.cumsum(counts * is_low)))
            low_count = low_cumsum[stop] - low_cumsum[start]
            is_high = ranks > low_count
            ranks = ranks - low_count * is_high
            value_index = 2 * value_index + is_high
            start, stop = (
                np.where(
                    is_high,
                    low_offsets[-1] + bound - low_offsets[bound],
                    low_offsets[bound],
                )
                for bound in (start, stop)
            )
            permutation = np.argsort(~is_low, kind="stable")
            codes = codes[permutation]
            counts = counts[permutation]
        queries = queries.set_column(
            queries.column_names.index("_rank"), "_rank", pa.array(ranks)
        )
        return queries.append_column(
            value_col, pa.array(distinct_values[value_index])
        ).cast(arrow_schema)

    input_dfs = deltas_df.select(SLICE, value_col, "_at", "count"), queries_df
    deltas_df, queries_df = (
        df.repartitionById(task_count, SLICE).groupBy(SLICE) for df in input_dfs
    )
    return deltas_df.cogroup(queries_df).applyInArrow(select_by_rank, schema)
