"""Row limits for tasks, Python UDF calls and broadcasts."""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tidemark.rowsPerTask"
ROWS_PER_CALL = "spark.tidemark.rowsPerCall"
BROADCAST_ROWS = "spark.tidemark.broadcastRows"

# Bounds everything that has one entry per task or slice, such as slice boundaries and partial aggregates.
MAX_TASKS = 100_000
# Below this many rows, a separate task is not worth the overhead, even when cores are idle.
_MIN_ROWS_PER_TASK = 10_000


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, "2000000"))


def get_rows_per_call(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_CALL, "250000"))


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS, "500000"))


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for ``row_count`` rows."""
    required_tasks = ceil(row_count / get_rows_per_task(spark))
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return min(max(required_tasks, useful_parallelism, 1), MAX_TASKS)


def get_udf_call_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of Python UDF calls (one per slice) for ``row_count`` rows, divided evenly among tasks.

    Spark can spill to disk, but a UDF holds its entire input in memory, along with several arrays of
    the same length. Larger tasks therefore make more sequential calls rather than larger ones.
    """
    task_count = get_task_count(spark, row_count)
    calls_per_task = ceil(row_count / (task_count * get_rows_per_call(spark)))
    return min(task_count * max(calls_per_task, 1), MAX_TASKS)
