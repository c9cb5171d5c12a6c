"""Streaming source for a directory of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and newly added Parquet files under ``path``, oldest first.

    Streaming jobs sort the rows within each micro-batch but rely on the source for ordering across batches,
    so file modification times should follow arrival order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
