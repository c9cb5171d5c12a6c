"""Sliding window sums whose cost does not depend on the number of rows in the window.

A row enters the window at its own time and exits one lifetime later, so a sliding sum is a running sum
of entry and exit deltas. An exit in the same slice as its entry is derived from the entry row. Only
cross-slice exits are shuffled as separate rows, and a group that fits in one slice has none.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from tidemark.distributed.running import merge_cross_slice_totals, running_sum
from tidemark.distributed.sizing import get_task_count
from tidemark.distributed.slices import SLICE, Slices
from tidemark.functions.frames import explode_variants


def with_sliding_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    *,
    time: Column,
    lifetime: int,
    keys: Sequence[str] = (),
    row_id: str | None = None,
    row_count: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add integer ``sums`` over each row's group within the window ``(time - lifetime, time]``.

    ``time`` must be a non-null integer. Rows with the same group and time are window peers; if there can be
    many, pass a ``row_id`` column to spread them across tasks. ``df`` is scanned several times. If it is
    expensive, materialize it, or pass a cheaper ``source`` with the same rows in all columns used here,
    so that ``df`` is scanned only once. ``row_count`` is an upper bound on its size.
    """
    source = df if source is None else source
    delta_count = 2 * (source.count() if row_count is None else row_count)
    id_cols = [row_id] if row_id else []
    delta_times_df = source.withColumn("_at", explode(array(time, time + lifetime)))
    slices = Slices.of(
        delta_times_df,
        ["_at", *id_cols],
        get_task_count(df.sparkSession, delta_count),
        delta_count,
        keys,
    )

    def build_deltas(input_df: DataFrame) -> DataFrame:
        sliced_df = slices.assign(
            input_df.withColumn("_at", time + lifetime), "_exit_slice"
        )
        sliced_df = slices.assign(sliced_df.withColumn("_at", time))
        passthrough_cols = {
            name: col(name)
            for name in input_df.columns
            if name not in (*keys, *id_cols)
        }
        entry_cols = {
            **passthrough_cols,
            **sums,
            "_enters": True,
            "_at": time,
            SLICE: col(SLICE),
        }
        exit_cols = {name: -value for name, value in sums.items()}
        exit_cols |= {
            "_enters": False,
            "_at": time + lifetime,
            SLICE: col("_exit_slice"),
        }
        is_same_slice = col(SLICE) == col("_exit_slice")
        return sliced_df.select(
            *keys,
            *id_cols,
            is_same_slice.alias("_stays"),
            explode_variants(entry_cols, exit_cols),
        )

    deltas_df = build_deltas(df)
    source_deltas_df = deltas_df if source is df else build_deltas(source)
    running_window = slices.window().orderBy("_at")
    expired_window = running_window.rangeBetween(Window.unboundedPreceding, -lifetime)

    def sum_within_slice(name: str) -> Column:
        expired_sum = F.sum(when(col("_stays"), col(name))).over(expired_window)
        return F.sum(name).over(running_window) - coalesce(expired_sum, lit(0))

    local_df = (
        slices.distribute(deltas_df.filter(col("_enters") | ~col("_stays")))
        .withColumns({name: sum_within_slice(name) for name in sums})
        .filter("_enters")
    )
    totals = {name: running_sum(name) for name in sums}
    merged_df = merge_cross_slice_totals(
        local_df, source_deltas_df, slices, totals, tied_by="_at"
    )
    return merged_df.select(*df.columns, *sums)
