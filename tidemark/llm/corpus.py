"""Corpus table definitions and helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    nvl,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tidemark.sources.tables import SourceTable

DOCUMENTS = SourceTable(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
# Binary (0 or 1) labels for a subset of the documents.
LABELS = SourceTable("labels", "doc_id long, quality int, toxic int")
CONVERSATIONS = SourceTable(
    "conversations", "conv_id long, turn long, role string, text string"
)

# Composite grouping key that identifies a document even when its id is null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Maximum number of texts converted to Python strings at a time.
_TEXT_BATCH_SIZE = 512
_UNIFORM_RESOLUTION = 2**53


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def deterministic_uniform(salt: str, *columns: Column | str) -> Column:
    """Hash the arguments to a uniform value in [0, 1), so that task retries produce the same value."""
    return (
        pmod(xxhash64(*columns, lit(salt)), lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal. Unlike ``createDataFrame``, this starts no Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def map_text_batches(
    batch_fn: Callable[..., Iterable], result_type: str, *extra_columns: Column | str
) -> Column:
    """Apply ``batch_fn`` in an Arrow UDF, passing a list of texts and one list for each of ``extra_columns``."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                columns = batch.slice(start, _TEXT_BATCH_SIZE).flatten()
                yield pa.array(
                    list(batch_fn(*(column.to_pylist() for column in columns))),
                    arrow_type,
                )

    return process_batches(struct(valid_utf8_text(), *extra_columns))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents uniformly by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are dropped. A duplicated id
    yields one example, with its maximum label and text.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sample_key = deterministic_uniform("sample", "doc_id")
    candidates = valid_labels.where(
        sample_key < 2 * limit / max(valid_labels.count(), 1)
    )
    sampled = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    examples = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def select_documents_by_key(
    documents: DataFrame, selected_keys: DataFrame, copies: Column | int = 1
) -> DataFrame:
    """Return ``copies`` full rows for each document whose ``DOCUMENT_KEY`` is in ``selected_keys``."""
    # Non-null join keys let the join and the subsequent deduplication share one shuffle.
    key = {
        "id": nvl("doc_id", lit(0)),
        "check": xxhash64("text_hash", isnull("doc_id")),
    }
    copy_counts = selected_keys.withColumns(key).select(
        *key, lit(copies).cast("int").alias("copies")
    )
    rows = (
        documents.select(*document_key_columns(), struct("*").alias("row"))
        .withColumns(key)
        .select(*key, "row")
    )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    deduped = (
        rows.join(copy_counts.where("copies > 0"), [*key])
        .withColumn("repeat", row_number)
        .where("repeat = 1")
    )
    return deduped.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
