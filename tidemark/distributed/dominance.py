"""Weighted dominance counting: for each row, sum the rows that precede it in both of two orderings.

This answers questions like "how many earlier arrivals have a later event time" without a
self-join. Both orderings are range-partitioned into slices. A row that precedes another in both is

* in the same slice of the first ordering, or
* in an earlier slice of the first and the same slice of the second, or
* in earlier slices of both.

The first two cases are computed within each slice. The third is solved recursively on the much
smaller grid of slice pairs. Only groups that span a slice boundary need the last two cases.

Each slice is sized for one Python UDF call, and a task processes several slices sequentially.
"""

from collections.abc import Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.distributed.joins import GROUP_ROWS, join_group_aggregates
from tidemark.distributed.sizing import get_udf_call_count, get_task_count
from tidemark.distributed.slices import SLICE, Slices
from tidemark.distributed.staging import materialize, materialize_with_metrics, spool

WEIGHT = "weight"
PRECEDING_WEIGHT = "preceding_weight"

_SortKeys = list[tuple[str, str]]


def with_preceding_weight(
    df: DataFrame,
    *,
    first: Sequence[str],
    second: Sequence[str],
    keys: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add ``PRECEDING_WEIGHT``, the total ``WEIGHT`` of the group's rows that are earlier in both orderings.

    Each ordering is ascending, must have no nulls or strings, and must be unique within a group. ``df``
    is scanned several times, so materialize it if it is expensive. ``row_count`` is an upper bound on its size.
    """
    row_count = df.count() if row_count is None else row_count
    # Cap the slice count so the grid is much smaller than the input and the recursion terminates.
    slice_count = max(
        1, min(get_udf_call_count(df.sparkSession, row_count), isqrt(row_count) // 2)
    )
    first_slices = Slices.of(df, first, slice_count, row_count, keys)
    df = first_slices.assign(df, "_first").withColumn(
        PRECEDING_WEIGHT, lit(0).cast("long")
    )
    if first_slices.cuts():
        spans_slices = first_slices.is_cut(name="_first")
        spanning_df = _add_cross_slice_weight(
            df.where(spans_slices), second, keys, slice_count
        )
        df = df.where(~spans_slices).unionByName(spanning_df)
    sliced_df = _distribute_slices(
        df.withColumnRenamed("_first", SLICE), first_slices, row_count
    )
    return _add_intra_slice_weight(
        sliced_df, _ascending(first), _ascending(second), keys
    ).drop(SLICE)


def _add_cross_slice_weight(
    df: DataFrame, second: Sequence[str], keys: Sequence[str], max_slices: int
) -> DataFrame:
    """Add the preceding weight contributed by earlier slices of the first ordering."""
    df, row_count = materialize_with_metrics(df, store=spool)
    slice_count = min(get_udf_call_count(df.sparkSession, row_count), max_slices)
    second_slices = Slices.of(df, second, slice_count, row_count, keys)
    sliced_df = second_slices.assign(df)
    if second_slices.cuts():
        # Each ordering breaks ties by the reverse of the other, so tied cells never precede in both.
        with_cell_df = sliced_df.drop(PRECEDING_WEIGHT).withColumn(
            "_cell", struct(*keys, "_first", SLICE)
        )
        grid_df = with_cell_df.groupBy(
            *keys,
            col("_cell").alias("_of_cell"),
            (col("_first").cast("long") * max_slices - col(SLICE)).alias("_across"),
            (col(SLICE).cast("long") * max_slices - col("_first")).alias("_down"),
        ).agg(F.sum(WEIGHT).alias(WEIGHT), count("*").alias(GROUP_ROWS))
        grid_df, cell_count = materialize_with_metrics(grid_df)
        grid_df = with_preceding_weight(
            grid_df,
            first=["_across"],
            second=["_down"],
            keys=keys,
            row_count=cell_count,
        )
        cell_weights_df = materialize(
            grid_df.select(col("_of_cell").alias("_cell"), PRECEDING_WEIGHT, GROUP_ROWS)
        )
        sliced_df = join_group_aggregates(
            with_cell_df, cell_weights_df, ["_cell"], cell_count
        ).drop("_cell")
    slice_order = _ascending(["_first"]) + _descending(second)
    sliced_df = _distribute_slices(sliced_df, second_slices, row_count)
    return _add_intra_slice_weight(
        sliced_df, slice_order, _ascending(second), keys
    ).drop(SLICE)


def _distribute_slices(df: DataFrame, slices: Slices, row_count: int) -> DataFrame:
    """Repartition ``df`` by its ``SLICE`` column, assigning slices to tasks round-robin."""
    return df.repartitionById(
        min(get_task_count(df.sparkSession, row_count), slices.count), SLICE
    )


def _add_intra_slice_weight(
    df: DataFrame, first: _SortKeys, second: _SortKeys, keys: Sequence[str]
) -> DataFrame:
    """Add the preceding weight contributed by rows in the same slice."""
    # Group keys are reversed in the second ordering, so rows of other groups never precede in both.
    orderings = _ascending(keys) + first, _descending(keys) + second
    # Timestamps arrive in the session time zone and must be returned in UTC.
    arrow_schema = to_arrow_schema(df.schema)

    def add_preceding_weight(table: pa.Table) -> pa.Table:
        # Dictionary-encode the keys: integer codes are faster to compare and never null.
        sort_table = table.drop_columns(keys)
        for key in keys:
            encoded = (
                table[key].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            sort_table = sort_table.append_column(key, encoded.indices)
        first_order, second_order = (
            pc.sort_indices(sort_table, sort_keys).to_numpy() for sort_keys in orderings
        )
        ranks = np.argsort(second_order).astype(np.int32)[first_order]
        weights = table[WEIGHT].to_numpy()[first_order]
        totals = table[PRECEDING_WEIGHT].to_numpy()[first_order]

        # MSD radix sort from the first ordering into the second. At each bit, a row with the bit set
        # is preceded in both orderings by the earlier rows in its bucket that have the bit unset.
        for bit in reversed(range(len(ranks).bit_length())):
            prefix = ranks >> bit
            is_bit_set = prefix & 1
            bucket_start = prefix >> 1 << (bit + 1)
            unset_cumsum = np.concatenate(
                ([0], np.cumsum(weights * (1 - is_bit_set), dtype=np.int64))
            )
            totals += is_bit_set * (unset_cumsum[:-1] - unset_cumsum[bucket_start])
            permutation = np.argsort(prefix, kind="stable")
            ranks = ranks[permutation]
            weights = weights[permutation]
            totals = totals[permutation]
        col_index = table.column_names.index(PRECEDING_WEIGHT)
        return (
            table.take(second_order)
            .set_column(col_index, table.field(col_index), pa.array(totals))
            .cast(arrow_schema)
        )

    return df.groupBy(SLICE).applyInArrow(add_preceding_weight, df.schema)


def _ascending(columns: Sequence[str]) -> _SortKeys:
    return [(column, "ascending") for column in columns]


def _descending(columns: Sequence[str]) -> _SortKeys:
    return [(column, "descending") for column in columns]
