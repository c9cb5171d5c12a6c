"""Running sums, maxima and minima over a whole table, or over groups of any size.

A window function sorts each group in one task. This module instead range-partitions rows into equal-sized
slices, regardless of group size. Each slice is aggregated independently, and groups that span slices then
merge in the other slices' partial aggregates. Rows are shuffled once; the partials are a few rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tidemark.distributed.sizing import get_task_count
from tidemark.distributed.slices import SLICE, Slices

_TIE = "_tie"


class Frame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    BEFORE = auto()
    SO_FAR = auto()
    FROM_HERE = auto()
    WHOLE = auto()

    def window(self, group_window: WindowSpec, order: Sequence[str]) -> WindowSpec:
        # Spark recomputes a shrinking frame for every row, so reverse the order to make it a growing frame.
        ordered_window = group_window.orderBy(
            *map(desc if self is Frame.FROM_HERE else asc, order)
        )
        frame_end = {Frame.BEFORE: -1, Frame.WHOLE: Window.unboundedFollowing}.get(
            self, Window.currentRow
        )
        return ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a ``frame``, with a function to ``merge`` two partial results."""

    value: Column | str
    frame: Frame
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str, frame: Frame = Frame.SO_FAR) -> RunningAggregate:
    """Return a running sum of the non-null values, defaulting to 0 if there are none."""
    return RunningAggregate(
        value, frame, F.sum, lambda a, b: coalesce(a + b, a, b, lit(0))
    )


def running_count(frame: Frame = Frame.SO_FAR) -> RunningAggregate:
    return running_sum(lit(1), frame)


def running_max(value: Column | str, frame: Frame = Frame.SO_FAR) -> RunningAggregate:
    return RunningAggregate(value, frame, F.max, greatest)


def running_min(value: Column | str, frame: Frame = Frame.SO_FAR) -> RunningAggregate:
    return RunningAggregate(value, frame, F.min, least)


def with_running(
    rows: DataFrame,
    totals: Mapping[str, RunningAggregate],
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add the running aggregates in ``totals``, grouped by ``keys`` and sorted ascending by ``order``.

    Null is treated as a regular key value, and ``order`` must be unique within a group.

    ``rows`` is scanned several times, so materialize it if it is expensive. ``row_count`` is an upper
    bound on its size; pass it to skip a count.
    """
    row_count = rows.count() if row_count is None else row_count
    slices = Slices.of(
        rows, order, get_task_count(rows.sparkSession, row_count), row_count, keys
    )
    sliced_df = slices.assign(rows)
    window = slices.window()
    local_aggs = {
        name: agg.aggregate(agg.value).over(agg.frame.window(window, order))
        for name, agg in totals.items()
    }
    merged_df = merge_cross_slice_totals(
        slices.distribute(sliced_df).withColumns(local_aggs), sliced_df, slices, totals
    )
    return merged_df.select(
        *(name for name in rows.columns if name not in totals), *totals
    )


def with_running_in_tasks(
    rows: DataFrame,
    totals: Mapping[str, RunningAggregate],
    *,
    order: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Like ``with_running``, for groups known to fit in one task. Input partitioned by ``keys`` is not reshuffled."""
    window = Window.partitionBy(*keys)
    local_aggs = {
        name: agg.aggregate(agg.value).over(agg.frame.window(window, order))
        for name, agg in totals.items()
    }
    return rows.withColumns(
        {name: agg.merge(local_aggs[name], lit(None)) for name, agg in totals.items()}
    )


def merge_cross_slice_totals(
    local_df: DataFrame,
    sliced_df: DataFrame,
    slices: Slices,
    totals: Mapping[str, RunningAggregate],
    tied_by: str | None = None,
) -> DataFrame:
    """Merge the slice-local ``totals`` in ``local_df`` with partial aggregates from other slices of ``sliced_df``.

    Rows of a group that tie on the non-null column ``tied_by`` are window peers, even across slices.
    """
    cross_slice_aggs = dict.fromkeys(totals, lit(None))
    if slices.cuts():
        partial_keys = {f"_part_{name}": col(name) for name in (SLICE, *slices.keys)}
        if tied_by and slices.cuts(tied_by):
            partial_keys[_TIE] = when(slices.is_cut(tied_by), col(tied_by))
        partials = (
            sliced_df.filter(slices.is_cut())
            .withColumns(partial_keys)
            .groupBy(*partial_keys)
        )
        partials = partials.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in totals.items())
        )
        join_cond = reduce(
            and_,
            (key_expr.eqNullSafe(col(name)) for name, key_expr in partial_keys.items()),
        )
        local_df = local_df.join(
            broadcast(_compute_cross_slice_totals(partials, totals, slices.keys)),
            join_cond,
            "left",
        )
        cross_slice_aggs = {name: col(f"_elsewhere_{name}") for name in totals}
    return local_df.withColumns(
        {
            name: agg.merge(col(name), cross_slice_aggs[name])
            for name, agg in totals.items()
        }
    )


def _compute_cross_slice_totals(
    partials_df: DataFrame, totals: Mapping[str, RunningAggregate], keys: Sequence[str]
) -> DataFrame:
    """Compute what other slices contribute to each partial aggregate (a group or set of ties at a slice boundary).

    A slice has two boundaries, so there are at most four partials for each of at most ``MAX_TASKS`` slices.
    """
    group_cols = [f"_part_{key}" for key in keys]
    slice_id = col(f"_part_{SLICE}")
    exclusive_window = Window.rangeBetween(Window.unboundedPreceding, -1)
    preceding_window = exclusive_window.partitionBy(*group_cols).orderBy(slice_id)
    following_window = exclusive_window.partitionBy(*group_cols).orderBy(
        slice_id.desc()
    )

    def build_cross_slice_agg(name: str, agg: RunningAggregate) -> Column:
        agg_expr = agg.aggregate(name)
        contributions = (
            [] if agg.frame is Frame.FROM_HERE else [agg_expr.over(preceding_window)]
        )
        if agg.frame in (Frame.FROM_HERE, Frame.WHOLE):
            contributions.append(agg_expr.over(following_window))
        if _TIE in partials_df.columns:
            following_peers_agg = agg_expr.over(
                following_window.partitionBy(*group_cols, _TIE)
            )
            contributions.append(when(isnotnull(_TIE), following_peers_agg))
        return reduce(agg.merge, contributions).alias(f"_elsewhere_{name}")

    return (
        partials_df.coalesce(1)
        .select(
            "*", *(build_cross_slice_agg(name, agg) for name, agg in totals.items())
        )
        .drop(*totals)
    )
