import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, duplicate rows, an ID with two texts, and null IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 60_000)]
    duplicates = [
        *3 * [(100, generate_text("thrice"))],
        (101, generate_text("first")),
        (101, generate_text("second")),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, generate_text("nameless")),
        (None, None),
        (-(2**63), "least id"),
    ]


@pytest.fixture
def odd_documents(spark: SparkSession, odd_rows: list) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, odd_rows))


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
