"""Exact per-group quantiles of integers, without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from tidemark.distributed.joins import GROUP_ROWS

_BAND_BITS = 14


def nearest_rank(count: Column, percent: Column | int) -> Column:
    """Return ``ceil(percent * count / 100)`` using exact integer arithmetic."""
    return call_function("div", count * percent + 99, lit(100))


def quantile_value(percent: int) -> Column:
    """Return an aggregate that selects one quantile from a group's ``percent`` and ``value`` rows."""
    return F.max(when(col("percent") == percent, col("value")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    within: int | None = None,
) -> DataFrame:
    """Return the nearest-rank quantile ``value`` and ``GROUP_ROWS`` for each group and ``percent``.

    ``df`` has non-null keys and a non-null ``value`` with its frequency in ``count``; it is scanned twice.
    Values are bucketed into bands of 16,384 consecutive integers. A group's band totals identify the
    band that contains a rank, which is then looked up in that band's histogram.

    If the quantiles are known to lie in ``[-within, within]``, values are clamped to that range.
    This leaves few rows to shuffle, and takes only one pass if the range fits in one band.
    """
    output_cols = [*keys, GROUP_ROWS, "percent", "value"]
    if within is not None:
        df = df.withColumn("value", least(greatest("value", lit(-within)), lit(within)))
        if 2 * within < 1 << _BAND_BITS:
            return _find_quantile_bins(df, keys, "value", percents).select(*output_cols)

    band_keys = [*keys, "_band"]
    band_expr = shiftright("value", _BAND_BITS).alias("_band")
    return (
        df.groupBy(*keys, "value")
        .agg(F.sum("count").alias("count"))
        .select("*", band_expr)
        .withColumn(
            "_so_far",
            F.sum("count").over(Window.partitionBy(*band_keys).orderBy("value")),
        )
        .join(
            _find_quantile_bins(df.select("*", band_expr), keys, "_band", percents),
            band_keys,
        )
        .filter(col("_rank").between(col("_so_far") - col("count") + 1, col("_so_far")))
        .select(*output_cols)
    )


def _find_quantile_bins(
    df: DataFrame, keys: Sequence[str], bin_col: str, percents: Sequence[int]
) -> DataFrame:
    """For each group and ``percent``, find the quantile's histogram bin and its ``_rank`` within that bin."""
    window = Window.partitionBy(*keys).orderBy(bin_col)
    totals = {
        "_below": F.sum("count").over(window) - col("count"),
        GROUP_ROWS: F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    return (
        df.groupBy(*keys, bin_col)
        .agg(F.sum("count").alias("count"))
        .withColumns(totals)
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn(
            "_rank", nearest_rank(col(GROUP_ROWS), col("percent")) - col("_below")
        )
        .filter(col("_rank").between(1, col("count")))
        .drop("count")
    )
