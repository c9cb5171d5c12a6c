"""Sort-based exact deduplication using only DataFrame functions.

Texts are range-partitioned in byte order, using sampled bounds that give equally sized partitions. Each
partition is sorted, spilling to disk if needed, so duplicates are adjacent, and each text is compared in
full with the previous one. Equality is never decided by a hash.

A range bound holds only a prefix of the text. To avoid skew, texts with the same prefix are spread over
partitions by a hash of the full text, and duplicates of a hot text are salted with a hash of their ids.
"""

import json
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    floor,
    from_json,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from tidemark.distributed.sizing import MAX_TASKS
from tidemark.llm.corpus import deterministic_uniform, text_or_empty

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

RANGE_BYTES = 128 * 2**20

_PREFIX_BYTES = 32
_ROW_OVERHEAD_BYTES = 64
_SAMPLED_SHARE = 0.01
_MIN_SAMPLE, _MAX_SAMPLE = 10_000, 2_000_000
# Duplicates of a text stay in one partition unless they fill more than this fraction of it.
_HOT_SHARE = 1 / 8
# Sorts after every hexadecimal digit, so a bound with this suffix sorts after all duplicates of its text.
_AFTER_ALL_IDS = "~"


def unchanged(text: Column) -> Column:
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    return trim(regexp_replace(lower(text), r"\s+", " "))


def mark_duplicates(
    documents: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, normalised ``content`` and ``row`` for every row.

    Exactly one row is kept per distinct content, even if its id or the whole row is duplicated.
    ``keep`` selects the smallest or the largest id; a null id is kept only if its group has no other id.
    Null and empty texts are equal, texts may have any length, and empty input produces empty output.
    ``row`` is a struct of all input columns, regardless of their names.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    keep_agg, sort_order = (
        (F.min, asc_nulls_last) if keep == "smallest" else (F.max, desc_nulls_last)
    )

    # Alias columns by position to avoid name collisions and shuffle the text only once.
    column_names = documents.columns
    aliases = [
        name if name in ("doc_id", "text") else f"column_{n}"
        for n, name in enumerate(column_names)
    ]
    content = normalise(text_or_empty()).cast("binary")
    keyed = documents.toDF(*aliases).withColumn("key", _content_key(content))
    bounds = _sample_range_bounds(
        keyed, length(content) + _ROW_OVERHEAD_BYTES, range_bytes
    )
    with_range = keyed.withColumn("place", _range_partition_key()).withColumn(
        "range", _find_range_index(col("place"), bounds)
    )

    ordered_window = Window.partitionBy("range").orderBy(
        "content", sort_order("doc_id")
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    marked = (
        with_range.repartitionById(len(bounds) + 1, "range")
        .withColumn("content", content)
        .withColumn(
            "kept", ~lag("content").over(ordered_window).eqNullSafe(col("content"))
        )
        .withColumn("run", count_if("kept").over(cumulative_window))
        .withColumns(
            {
                "keep_id": keep_agg("doc_id").over(run_window),
                "group_size": count("*").over(run_window),
            }
        )
    )
    if hot_keys := sorted(
        {bound.rpartition("-")[0] for bound in bounds if bound[-1] != _AFTER_ALL_IDS}
    ):
        hot_rows = with_range.filter(col("key").isin(hot_keys)).withColumn(
            "content", content
        )
        marked = _merge_split_groups(marked, hot_rows, keep_agg)
    row = struct(
        *(col(alias).alias(name) for alias, name in zip(aliases, column_names))
    )
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", "content", row.alias("row")
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, unchanged."""
    return (
        mark_duplicates(documents, normalise=normalise, keep=keep)
        .filter("kept")
        .select("row.*")
    )


def _content_key(content: Column) -> Column:
    """Build a short key that is equal for equal content and sorts by the content's prefix."""
    return concat_ws(
        "-", F.hex(substring(content, 1, _PREFIX_BYTES)), F.hex(xxhash64(content))
    )


def _range_partition_key() -> Column:
    return concat_ws("-", "key", F.hex(xxhash64("doc_id")))


def _sample_range_bounds(keyed: DataFrame, size: Column, range_bytes: int) -> list[str]:
    """Estimate upper bounds for all ranges but the last from a capped sample. Returns fewer than ``MAX_TASKS``."""
    row_count = max(keyed.count(), 1)
    fraction = min(
        max(_SAMPLED_SHARE, _MIN_SAMPLE / row_count), _MAX_SAMPLE / row_count, 1.0
    )
    sampled = keyed.filter(deterministic_uniform("splitters", "doc_id") < fraction)
    key_sizes = (
        sampled.groupBy("key", _range_partition_key().alias("place"))
        .agg((F.sum(size) / fraction).alias("bytes"))
        .coalesce(1)
    )

    total_bytes = F.sum("bytes").over(Window.partitionBy())
    min_ranges = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = total_bytes / least(
        greatest(ceil(total_bytes / range_bytes), lit(min_ranges)), lit(MAX_TASKS)
    )
    offset = F.sum("bytes").over(Window.orderBy("place"))
    ends_range = (floor(offset / width) > floor((offset - col("bytes")) / width)) & (
        offset < total_bytes
    )
    key_window = Window.partitionBy("key")
    is_hot = (count("*").over(key_window) > 1) & (
        F.sum("bytes").over(key_window) > _HOT_SHARE * width
    )
    bound = when(is_hot, col("place")).otherwise(
        concat_ws("-", "key", lit(_AFTER_ALL_IDS))
    )
    return sorted(
        {
            value
            for (value,) in key_sizes.select(when(ends_range, bound).alias("at"))
            .dropna()
            .collect()
        }
    )


def _find_range_index(place: Column, bounds: Sequence[str]) -> Column:
    """Count the bounds below the partition key ``place``, using binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<string>")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length() + 1))])

    def advance(state: Column, step: Column) -> Column:
        exceeds_bound = get(bounds_array, state.below + step - 1) < state.place
        return state.withField(
            "below", when(exceeds_bound, state.below + step).otherwise(state.below)
        )

    return aggregate(
        steps, struct(place.alias("place"), lit(0).alias("below")), advance
    ).below


def _merge_split_groups(
    marked: DataFrame, hot_rows: DataFrame, keep_agg: Callable[[str], Column]
) -> DataFrame:
    """Merge the duplicate groups of a hot text that was split across range partitions.

    Duplicates are pre-aggregated before the shuffle, then combined by their full content. Groups can be split
    only at the two ends of a range, so at most about ``2 * MAX_TASKS`` small rows are broadcast.
    """
    runs = hot_rows.groupBy("content", "key", "range").agg(
        keep_agg("doc_id").alias("head"), count("*").alias("size")
    )
    window = Window.partitionBy("content")
    runs = runs.withColumns(
        {
            "whole_id": keep_agg("head").over(window),
            "whole_size": F.sum("size").over(window),
        }
    )
    keep_range = F.min(
        when(col("head").eqNullSafe(col("whole_id")), col("range"))
    ).over(window)
    groups = runs.select(
        struct("key", "range", col("head").alias("keep_id")).alias("run"),
        "whole_id",
        "whole_size",
        (col("range") == keep_range).alias("keeps"),
    )
    joined = marked.withColumn("run", struct("key", "range", "keep_id")).join(
        broadcast(groups), "run", "left"
    )
    return joined.withColumns(
        {
            "keep_id": coalesce("whole_id", "keep_id"),
            "group_size": coalesce("whole_size", "group_size"),
            "kept": col("kept") & coalesce("keeps", lit(True)),
        }
    )
