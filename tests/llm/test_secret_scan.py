"""Tests for secret detection using rules and Markov models of token randomness. All credentials are fake."""

import string
from random import Random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    read_column_by_doc_id,
    create_documents_df,
    generate_text,
    create_df,
)
from tests.support import assert_same_rows
from tidemark.llm import queries
from tidemark.llm.secret_scan import (
    RULES,
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from tidemark.llm.spans import build_span_report

FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "ſecret",
        "toKen",
        "token",
        "api_key",
        "APIKEY",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
    ),
    *("=", "=", ":", " ", '"', "'", "\n", "😀", "a.b-c", "f"),
]
IDENTIFIERS = [
    "getUserAccountSettings",
    "AbstractSingletonProxyFactoryBean",
    "MAX_CONNECTION_TIMEOUT_SECONDS",
    "src/main/resources/templates",
    "quarterly-report-2024-final",
    "internationalization",
    "parse_header_from_utf8_string",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_training_samples(
            create_documents_df(spark, ((n, generate_text(n)) for n in range(50)))
        )
    )


def assert_matches_brute_force(report_df, rows):
    expected = [
        (doc_id, *brute_force.summarize_spans(text, brute_force.SECRET_RULES))
        for doc_id, text in rows
    ]
    assert_same_rows(report_df.drop("spans"), expected)


def test_report_matches_brute_force_and_ignores_clean_text(spark, recorded):
    texts = read_column_by_doc_id(recorded.path, "documents", "text")
    report_df = queries.secret_spans(spark, recorded.path)

    assert_matches_brute_force(report_df, texts.items())
    assert report_df.filter("spans LIKE '%random%'").isEmpty()


def test_rules_match_brute_force_on_random_fragments(spark, model):
    rows = [(n, "".join(Random(n).choices(FRAGMENTS, k=200))) for n in range(300)]

    assert_matches_brute_force(
        build_span_report(
            find_secrets(create_documents_df(spark, rows), model), [*RULES]
        ),
        rows,
    )


def test_rules_match_brute_force_on_edge_case_rows(model, odd_documents, odd_rows):
    assert_matches_brute_force(
        build_span_report(find_secrets(odd_documents, model), [*RULES]), odd_rows
    )


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_uppercase, string.ascii_lowercase]
)
def test_detects_unseen_random_tokens(model, letters):
    tokens = [
        "".join(Random(n).choices(letters + string.digits, k=32)) for n in range(200)
    ]
    spans_per_token = [
        [span[:4] for span in model.spans(f"é {token}.")] for token in tokens
    ]

    assert spans_per_token.count([("random", 2, 34, False)]) > 195


@pytest.mark.parametrize("identifier", IDENTIFIERS)
def test_does_not_flag_unseen_identifiers(model, identifier):
    assert model.spans(f"see {identifier} here") == []


def test_token_inside_rule_match_is_reported_once(model):
    assert [span[:3] for span in model.spans("secret = 'q8ZxV2mKp0RtY7wLs3Nd'")] == [
        ("assign", 0, 30)
    ]


def test_model_learns_from_custom_training_samples(spark):
    samples = [
        *50 * [("ab" * 10, True), ("ba" * 2 + "c" * 10, False)],
        ("", True),
        (None, True),
        ("é😀", None),
    ]
    model = train_randomness_model(
        create_df(spark, samples, sample=pa.string(), is_random=pa.bool_())
    )

    assert model.log_ratio("cccccccc") < 0 < model.log_ratio("abababab")
