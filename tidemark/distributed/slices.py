"""Deterministic range partitioning of rows into contiguous slices of roughly equal size.

``repartitionByRange`` is similar, but resamples its boundaries each time the DataFrame is evaluated.
Here they are sampled once and embedded as literals, so a row's slice is a pure function of its values.
It is the same in every branch of a plan, and in tasks that are retried after an executor is lost.

A boundary inside a small group is moved to the end of that group, so only hot groups are split. If there
are none, the slices can be processed independently.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    nanvl,
    unix_micros,
    when,
    xxhash64,
)

from tidemark.functions.frames import prevent_inlining

SLICE = "_slice"

_SAMPLE_PER_SLICE = 400
_MAX_SAMPLE = 2_000_000
# A group is not split if it has at most this fraction of a slice's rows.
_SMALL_GROUP_FRACTION = 1 / 8

_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")
_MIN_LONG = -(2**63)

# A slice's inclusive upper bound, as a sort key prefix. Other rows with that prefix are in the slice too.
Boundary = tuple[int | float, ...]


@dataclass(frozen=True)
class Slices:
    """A range partitioning by group ``keys``, then order columns, with their numeric sort keys in ``numbers``."""

    keys: Sequence[str]
    numbers: Mapping[str, Column]
    boundaries: Sequence[Boundary] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        max_slices: int,
        row_count: int,
        keys: Sequence[str] = (),
    ) -> "Slices":
        """Build up to ``max_slices`` slices from a bounded sample of ``df``, which has at most ``row_count`` rows.

        ``order`` columns must be numeric or timestamps. Rows of a group that tie on them share a slice.
        """
        dtypes = dict(df.dtypes)
        sort_keys = {
            name: _to_numeric_sort_key(name, dtypes[name], is_key=name in keys)
            for name in (*keys, *order)
        }
        if max_slices == 1:
            return cls(keys, sort_keys)
        fraction = min(max_slices * _SAMPLE_PER_SLICE, _MAX_SAMPLE) / max(row_count, 1)
        sample_df = (
            df.withColumns(sort_keys)
            .select(*sort_keys)
            .sample(min(fraction, 1.0), seed=0)
        )
        return cls(
            keys, sort_keys, _compute_boundaries(sample_df.toArrow(), max_slices)
        )

    @property
    def count(self) -> int:
        return len(self.boundaries) + 1

    def assign(self, df: DataFrame, name: str = SLICE) -> DataFrame:
        """Add each row's slice ID, which is the number of boundaries below it.

        The binary search uses one projection per step, so that it runs as generated code.
        """
        prefix_length = max(map(len, self.boundaries), default=0)
        sort_cols = {
            f"_number_{i}": sort_key
            for i, sort_key in zip(range(prefix_length), self.numbers.values())
        }
        df, node = df.withColumns(sort_cols), lit(0)
        for bit in reversed(range(len(self.boundaries).bit_length())):
            pivots, is_greater = self.boundaries[(1 << bit) - 1 :: 2 << bit], lit(False)
            for i, sort_key in reversed(list(enumerate(map(col, sort_cols)))):
                bound = _lookup_constant(
                    [boundary[i] if i < len(boundary) else None for boundary in pivots],
                    node,
                )
                is_greater = (bound < sort_key) | ((bound == sort_key) & is_greater)
            df = df.withColumn(name, 2 * node + when(is_greater, 1).otherwise(0))
            node = col(name)
        return df.drop(*sort_cols).withColumn(name, prevent_inlining(node))

    def end(self) -> Column:
        """Return the first sort key of the upper bound of a row's slice, or null in the last slice."""
        return _lookup_constant(
            [boundary[0] for boundary in self.boundaries], col(SLICE)
        )

    def cuts(self, *tie_cols: str) -> bool:
        """Return whether any boundary splits a group or, given ``tie_cols``, rows of a group that tie on them."""
        return any(
            len(boundary) > len(self.keys) + len(tie_cols)
            for boundary in self.boundaries
        )

    def is_cut(self, *tie_cols: str, name: str = SLICE) -> Column:
        """Return whether a row's group, or its subset that ties on ``tie_cols``, may span multiple slices."""
        prefix_keys = [self.numbers[column] for column in (*self.keys, *tie_cols)]
        spans_lower = spans_upper = lit(self.cuts(*tie_cols))
        for i, sort_key in enumerate(prefix_keys):
            bounds = [
                boundary[i] if len(boundary) > len(prefix_keys) else None
                for boundary in self.boundaries
            ]
            spans_lower &= sort_key.eqNullSafe(_lookup_constant(bounds, col(name) - 1))
            spans_upper &= sort_key.eqNullSafe(_lookup_constant(bounds, col(name)))
        return spans_lower | spans_upper

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by its assigned ``SLICE`` column, with one partition per slice."""
        return df.repartitionById(self.count, SLICE)

    def window(self) -> WindowSpec:
        """Return a window partitioned by group and slice. It needs no shuffle after ``distribute``.

        Spark sorts fastest when rows differ in their eight-byte sort prefix, so a numeric key comes first.
        """
        return Window.partitionBy(
            *(self.numbers[key] for key in self.keys[:1]), *self.keys, SLICE
        )


def _to_numeric_sort_key(name: str, dtype: str, is_key: bool) -> Column:
    """Convert a column to a non-null numeric sort key. Group keys may sort in any order, so strings are hashed."""
    if dtype == "timestamp" or dtype in _INTEGRAL_TYPES:
        return coalesce(
            unix_micros(name) if dtype == "timestamp" else col(name).cast("long"),
            lit(_MIN_LONG),
        )
    if is_key:
        return xxhash64(name)
    if dtype == "double":
        return coalesce(nanvl(name, lit(np.inf)), lit(-np.inf))
    raise TypeError(
        f"rows cannot be sliced in the order of {name}, which is of type {dtype}"
    )


def _compute_boundaries(sample: pa.Table, max_slices: int) -> list[Boundary]:
    """Pick evenly spaced rows of the sorted sample, truncating each to the shortest prefix that few rows share."""
    if not sample.num_rows:
        return []
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names]
    )
    columns = [column.to_numpy() for column in sorted_sample.columns]
    indices = np.arange(1, max_slices) * sample.num_rows // max_slices
    prefix_lengths, is_group_start = np.ones_like(indices), np.zeros(
        sample.num_rows, bool
    )
    for column in columns[:-1]:
        is_group_start[1:] |= column[1:] != column[:-1]
        group_ids = np.cumsum(is_group_start)
        prefix_lengths += np.bincount(group_ids)[group_ids[indices]] > max(
            1, _SMALL_GROUP_FRACTION * sample.num_rows / max_slices
        )
    boundary_rows = zip(*(column[indices].tolist() for column in columns))
    return list(
        dict.fromkeys(
            row[:length] for row, length in zip(boundary_rows, prefix_lengths)
        )
    )


def _lookup_constant(constants: Sequence[int | float | None], index: Column) -> Column:
    """Return ``constants[index]``, or null if out of range. The array is one JSON literal that is constant-folded."""
    dtype = (
        "double"
        if any(isinstance(constant, float) for constant in constants)
        else "long"
    )
    return get(expr(f"from_json('{json.dumps(constants)}', 'array<{dtype}>')"), index)
