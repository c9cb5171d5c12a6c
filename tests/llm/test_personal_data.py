"""Tests for rule-based and weakly supervised PII detection. All PII here is synthetic."""

from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import read_column_by_doc_id, create_documents_df, generate_text
from tests.support import assert_same_rows
from tidemark.llm import queries
from tidemark.llm.personal_data import (
    find_personal_data,
    train_span_classifier,
    label_candidates,
)
from tidemark.llm.spans import build_span_report
from tidemark.llm.weak_supervision import estimate_reliabilities

FRAGMENTS = [
    *(
        "ann",
        "@",
        "@",
        "b.org",
        "%",
        "_",
        "1.2.3",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "79927398713",
    ),
    *(".", ".", "-", " ", " ", "+", "+49", "(", ")", "0", "12345", "😀", "\n", "٣"),
]


def assert_matches_brute_force(report_df, rows):
    expected = [
        (doc_id, *brute_force.summarize_spans(text, brute_force.PII_RULES))
        for doc_id, text in rows
    ]
    assert_same_rows(report_df.drop("spans"), expected)


def report(documents_df):
    return build_span_report(find_personal_data(documents_df), [*brute_force.PII_RULES])


def make_pii_example(seed):
    """Return a text and its PII values, which no rule matches. The list is empty for hard negatives."""
    rng = Random(seed)
    digits = "".join(rng.choices("23456789", k=10))
    phone = f"{digits[:3]}-{digits[3:6]}-{digits[6:]}"
    ssn = f"2{digits[:2]}-{digits[2:4]}-{digits[4:8]}"
    name = f"{rng.choice(['Anna', 'Pierre', 'John'])} {rng.choice(['Müller', 'Smith', 'Dubois'])}"
    prefix, value, is_pii = [
        ("please call ", phone, True),
        ("her SSN is ", ssn, True),
        ("signed by ", name, True),
        ("he lives at ", f"{digits[:2]} Alder Street", True),
        ("order #", f"1{phone[1:]}", False),
        ("serial ", f"9{ssn[1:]}", False),
        ("in the ", rng.choice(["Annual Report", "Grand Canyon"]), False),
        ("section ", f"{digits[:2]} General Remarks", False),
    ][seed % 8]
    return (
        f"{generate_text(seed, 8)} {prefix}{value} {generate_text(-seed, 8)}",
        [value] * is_pii,
    )


def test_report_matches_brute_force_and_ignores_clean_text(spark, recorded):
    texts = read_column_by_doc_id(recorded.path, "documents", "text")
    report_df = queries.personal_data_spans(spark, recorded.path)

    assert_matches_brute_force(report_df, texts.items())
    assert (
        report_df.filter(
            "n_email + n_ip + n_card + n_phone = 0 AND spans != ''"
        ).count()
        <= 1
    )


def test_rules_match_brute_force_on_random_fragments(spark):
    rows = [(n, "".join(Random(n).choices(FRAGMENTS, k=150))) for n in range(400)]

    assert_matches_brute_force(report(create_documents_df(spark, rows)), rows)


def test_report_deduplicates_edge_case_rows(odd_documents, odd_rows):
    assert_matches_brute_force(report(odd_documents), set(odd_rows))


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "7" * 200_000,
        "1-" * 100_000,
        "a" * 500_000,
        "a@" + "b." * 100_000,
        "8.8.8.8, " * 20_000,
    ]
    counts_df = report(create_documents_df(spark, enumerate(texts))).select(
        "doc_id", "n_email", "n_ip", "n_card"
    )

    assert_same_rows(
        counts_df,
        [(0, 0, 0, 0), (1, 0, 0, 0), (2, 0, 0, 0), (3, 1, 0, 0), (4, 0, 20_000, 0)],
    )


def test_classifier_detects_unseen_pii_not_covered_by_rules(spark):
    classifier = train_span_classifier(
        label_candidates(
            create_documents_df(
                spark, ((n, make_pii_example(n)[0]) for n in range(400))
            )
        )
    )
    test_examples = {n: make_pii_example(n) for n in range(1_000, 1_080)}
    spans_df = find_personal_data(
        create_documents_df(
            spark, ((n, text) for n, (text, _) in test_examples.items())
        ),
        classifier,
    )

    for doc_id, spans in spans_df.collect():
        text, expected = test_examples[doc_id]
        assert [text[span.start : span.end] for span in spans] == expected


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    groups = rng.integers(2, size=20_000)
    true_labels = np.where(
        rng.random(len(groups)) < np.array([0.2, 0.7])[groups], 1, -1
    )
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 4)) < reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    estimated, posteriors = estimate_reliabilities(
        votes, groups, np.ones(len(true_labels))
    )

    assert estimated == pytest.approx(reliabilities, abs=0.06)
    assert (
        np.mean((posteriors > 0.5) == (true_labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.02
    )
