"""Materialize reused intermediate results in the shared folder, where they survive executor loss."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tidemark.session import shared_folder
from tidemark.sinks.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]

# Temporary data needs neither a _SUCCESS marker nor dictionary encoding, which takes half the write time.
FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a summary DataFrame as a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame that grows with event volume as Parquet in a new ``folder``.

    This has more setup overhead than a checkpoint, but later scans benefit from column pruning and
    read several times faster. Without a ``folder``, the files are kept until the application exits.
    """
    spark = rows.sparkSession
    if folder is None:
        with Folder(spark, shared_folder(spark)).drafting() as staging_dir:
            staging_dir.remove_at_exit()
            return spool(rows, staging_dir / "rows")
    rows.write.options(**FAST_WRITE_OPTIONS).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Spool ``rows`` to a temporary folder that is deleted when the context exits."""
    with Folder(
        rows.sparkSession, shared_folder(rows.sparkSession)
    ).scratch() as temp_dir:
        yield spool(rows, temp_dir / "rows")


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, store: Materializer = materialize
) -> tuple[DataFrame, int, *tuple[Any, ...]]:
    """Materialize ``rows`` and return the result with its row count and ``metrics``, all in a single pass."""
    observation = Observation()
    metric_exprs = [
        metric.alias(f"total_{i}") for i, metric in enumerate((count("*"), *metrics))
    ]
    materialized_df = store(rows.observe(observation, *metric_exprs))
    metric_values = observation.get
    return materialized_df, *(
        metric_values[f"total_{i}"] for i in range(len(metric_exprs))
    )


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action and its arguments to a thread pool without blocking.

    Concurrent actions can use cores that would otherwise be idle. On exit, the context waits for all
    actions to finish and raises if any of them failed.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args: Any) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
