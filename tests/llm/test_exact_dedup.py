"""Tests that sort-based exact deduplication correctly groups identical texts."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_same_rows, group_rows_by
from tidemark.llm import exact_dedup, queries
from tidemark.llm.exact_dedup import (
    drop_exact_duplicates,
    ignoring_case_and_spacing,
    mark_duplicates,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_dedup_rows(rows, select_keep_id):
    for group in group_rows_by(rows, lambda row: row[1] or "").values():
        ids = [doc_id for doc_id, _ in group]
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(ids), n == ids.index(keep_id))
            for n, doc_id in enumerate(ids)
        )


def test_report_matches_reference_sql(spark, recorded):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{recorded.path}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()

    assert_same_rows(queries.exact_copies(spark, recorded.path), expected)


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_edge_case_text(odd_documents, odd_rows, keep, best):
    assert_same_rows(
        mark_duplicates(odd_documents, keep=keep).select(*DEDUP_COLUMNS),
        expected_dedup_rows(odd_rows, best),
    )


def test_deduplication_preserves_all_columns(odd_documents, odd_rows):
    deduped_df = drop_exact_duplicates(odd_documents)

    assert deduped_df.columns == odd_documents.columns
    assert len(set(deduped_df.collect()) & set(odd_documents.collect())) == len(
        {text or "" for _, text in odd_rows}
    )


def test_frequent_text_and_shared_prefix_do_not_skew_partitions(spark):
    header = "The same first line opens very many pages of this made-up site.\n"
    rows = [
        (n, [header, header + generate_text(n // 6, 2), generate_text(n, 12)][n % 3])
        for n in range(3_000)
    ]
    marked_df = mark_duplicates(create_documents_df(spark, rows), range_bytes=20_000)
    actual = marked_df.select(
        *DEDUP_COLUMNS, spark_partition_id().alias("task")
    ).collect()

    assert_same_rows([row[:-1] for row in actual], expected_dedup_rows(rows, min))
    assert max(map(len, group_rows_by(actual, "task").values())) < len(rows) / 12


def test_distinguishes_texts_with_colliding_keys(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_content_key", lambda content: F.hex(length(content))
    )
    rows = [(n, f"text {n % 7}") for n in range(200)]

    assert_same_rows(
        mark_duplicates(create_documents_df(spark, rows)).select(*DEDUP_COLUMNS),
        expected_dedup_rows(rows, min),
    )


def test_deduplicates_on_normalized_text(spark):
    docs_df = create_documents_df(spark, enumerate(["A  b\n", "a b", "ab"]))

    assert_same_rows(
        drop_exact_duplicates(docs_df, normalise=ignoring_case_and_spacing),
        [(0, "A  b\n"), (2, "ab")],
    )


def test_texts_are_shuffled_once(odd_documents, capsys):
    mark_duplicates(odd_documents.filter("doc_id < 10")).explain()
    main_plan_branch = capsys.readouterr().out.partition("BroadcastExchange")[0]

    assert main_plan_branch.count("Exchange") == 1
