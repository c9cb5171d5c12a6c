"""Replicate rows by a per-row count, even when a single row needs billions of copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from tidemark.distributed.sizing import get_task_count

_CHUNKS_PER_TASK = 16


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, total_copies: int | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding the zero-based copy index as ``index_col``.

    Each row is first split into chunks of copies, which are distributed across tasks and then exploded.
    ``df`` is scanned twice unless ``total_copies`` is given.
    """
    df = df.filter(col(count_col) > 0)
    if total_copies is None:
        [(total_copies,)] = df.agg(coalesce(F.sum(count_col), lit(0))).collect()
    task_count = get_task_count(df.sparkSession, total_copies)
    chunk_size = total_copies // (task_count * _CHUNKS_PER_TASK) + 1
    last_index = col(count_col).cast("long") - 1
    chunks_df = df.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(chunk_size)))
    )
    if task_count > 1:
        chunks_df = chunks_df.repartition(task_count)
    indices = sequence("_first", least(col("_first") + (chunk_size - 1), last_index))
    return chunks_df.withColumn(index_col, explode(indices)).drop("_first")
