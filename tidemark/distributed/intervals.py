"""Aggregate the intervals that cover each point, without a range join."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    sequence,
    when,
)

_TOP_LEVEL = 45
# Greater than any epoch second that a timestamp can represent.
UNBOUNDED_END = 1 << (_TOP_LEVEL - 1)


def aggregate_covering(
    intervals_df: DataFrame,
    points_df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each covered ``point``, aggregate the intervals ``[start, stop)`` that contain it.

    ``agg_funcs`` maps a column of ``intervals_df`` to ``F.sum``, ``F.min`` or ``F.max``. Each interval is
    decomposed into aligned power-of-two (dyadic) blocks, at most two per level, and each point falls
    in one block per level. Long intervals therefore cost little more than short ones.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    levels = sequence(lit(0), length(F.bin(col("stop") - col("start"))) - 1)
    start_block = expr("-shiftright(-start, level)")
    stop_block = expr("shiftright(stop, level)")
    # Fully covered blocks merge pairwise into the next level, leaving at most one at each end.
    edge_blocks = array(
        when(start_block % 2 != 0, start_block),
        when(stop_block % 2 != 0, stop_block - 1),
    )
    blocks_df = (
        intervals_df.filter(col("start") < col("stop"))
        .withColumn("level", explode(levels))
        .filter(start_block < stop_block)
        .withColumn("block", explode(edge_blocks))
        .filter(isnotnull("block"))
        .groupBy("level", "block")
        .agg(*agg_exprs)
    )
    return (
        points_df.withColumn("level", explode(sequence(lit(0), lit(_TOP_LEVEL))))
        .withColumn("block", expr("shiftright(point, level)"))
        .join(blocks_df, ["level", "block"])
        .groupBy("point")
        .agg(*agg_exprs)
    )
