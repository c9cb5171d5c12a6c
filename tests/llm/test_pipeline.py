"""Tests that the pipeline stages run in sequence and that every report handles an empty corpus."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import generate_text, write_corpus
from tests.support import assert_same_rows
from tidemark.distributed.staging import spool
from tidemark.llm import queries
from tidemark.llm.__main__ import main
from tidemark.llm.corpus import DOCUMENTS
from tidemark.llm.packing import pack_by_retrieval, assemble_sequences

JVM_ONLY_QUERIES = [
    queries.soft_domain_mixing,
    queries.personal_data_spans,
    queries.exact_copies,
    queries.license_notices,
]
PYTHON_UDF_QUERIES = [
    queries.retrieval_packing,
    queries.simhash_groups,
    queries.secret_spans,
    queries.quality_verdicts,
    queries.toxicity_scores,
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    languages = ["en", "de", "fr"]
    clean = [
        (n, generate_text(n, 100, languages[n % 3]), languages[n % 3])
        for n in range(300)
    ]
    # Use a nonsense word as a placeholder for an insult.
    toxic = [
        (n, f"{generate_text(n, 50)} snarfblat {generate_text(-n, 50)}", "en")
        for n in range(300, 380)
    ]
    duplicates = [(400 + n, text, language) for n, text, language in clean[:10]]
    near_duplicates = [
        (500 + n, text.replace(" ", "  "), language)
        for n, text, language in clean[10:20]
    ]
    labels = [(n, 1, int(n >= 300)) for n in range(360)]
    corpus_dir = write_corpus(
        tmp_path, [*clean, *toxic, *duplicates, *near_duplicates], labels
    )

    documents_df, removed_ids = DOCUMENTS.read(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, documents_df = set(documents_df.collect()), spool(
            stage(spark, documents_df, corpus_dir)
        )
        assert Counter(documents_df.collect()) <= Counter(input_rows)
        removed_ids[name] = {
            row.doc_id for row in input_rows - set(documents_df.collect())
        }

    assert removed_ids["toxicity"] == set(range(300, 380))
    assert removed_ids["exact_dedup"] == set(range(10))
    assert removed_ids["simhash_near_dedup"] == set(range(510, 520))
    language_counts = Counter(row.lang for row in documents_df.collect())
    assert language_counts["en"] / language_counts.total() == pytest.approx(
        0.5 / 0.86, abs=0.08
    )
    corpus_pipeline.main(["--tables", corpus_dir, "--output", str(tmp_path / "packed")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "packed")),
        assemble_sequences(pack_by_retrieval(documents_df)).collect(),
    )


def test_all_stages_handle_edge_case_rows_without_labels(
    spark, tmp_path, odd_documents, odd_rows
):
    corpus_dir = write_corpus(tmp_path, [])
    documents_df = odd_documents
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == odd_documents.columns
        documents_df = spool(stage(spark, documents_df, corpus_dir))

    assert documents_df.where("start = 0").count() == len(
        {brute_force.compute_simhash(text) for _, text in odd_rows}
    )


def test_report_runs_from_cli(spark, tmp_path):
    main(
        [
            "copies",
            "--tables",
            write_corpus(tmp_path, [(1, "same"), (2, "same")]),
            "--output",
            str(tmp_path / "out"),
        ]
    )

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "kept"),
        [(1, False), (2, True)],
    )


@pytest.mark.parametrize(
    "report", [*JVM_ONLY_QUERIES, *PYTHON_UDF_QUERIES, corpus_pipeline.run]
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "report", [queries.retrieval_packing, queries.quality_verdicts]
)
def test_python_udfs_handle_invalid_utf8(spark, tmp_path, report):
    # Synthetic text with a deliberately truncated UTF-8 sequence.
    invalid_text = pa.array([b"half a letter \xc3 here"]).view(pa.string())
    corpus_dir = write_corpus(tmp_path, [], [(1, 1, 0)])
    pq.write_table(
        pa.table({"doc_id": [1], "text": invalid_text}), tmp_path / "documents.parquet"
    )

    assert [row.doc_id for row in report(spark, corpus_dir).collect()] == [1]


@pytest.mark.parametrize("report", JVM_ONLY_QUERIES)
def test_jvm_only_query_plans_have_no_python_udfs_or_cross_joins(
    spark, tmp_path, capsys, report
):
    report(
        spark, write_corpus(tmp_path, [(1, generate_text(1), "en")], [(1, 1, 0)])
    ).explain()

    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
