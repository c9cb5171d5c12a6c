"""Tests for domain classification and for fitting sampling rates to per-domain token targets."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, create_labels_df, generate_text
from tests.support import assert_same_rows
from tidemark.llm import queries
from tidemark.llm.domains import train_domain_classifier
from tidemark.llm.mixing import fit_mixture

LANGUAGES = ["en", "en", "en", "en", "de", "de", "fr"]
WEIGHTS = {"en": 1, "de": 1, "fr": 2, "unseen": 5}


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = create_documents_df(
        spark, ((n, generate_text(n, 60, LANGUAGES[n % 7])) for n in range(210))
    )
    labels_df = create_labels_df(
        spark,
        [*((n, LANGUAGES[n % 7]) for n in range(209)), (209, None), (None, "en")],
        pa.string(),
    )
    return train_domain_classifier(docs_df, labels_df, [*WEIGHTS])


@pytest.fixture(scope="module")
def unseen(spark):
    """Return held-out documents: monolingual texts, plus short bilingual texts with IDs from 2000."""
    monolingual = (
        (n, generate_text(n, 20 + n % 50, LANGUAGES[n % 7]))
        for n in range(1_000, 1_700)
    )
    bilingual = (
        (n, f"{generate_text(n, 3, 'en')} {generate_text(n, 3, 'fr')}")
        for n in range(2_000, 2_400)
    )
    return create_documents_df(spark, [*monolingual, *bilingual])


def expected_tokens(rows, weight_col="rate"):
    return {
        name: sum(row[weight_col] * row.tokens * row.posteriors[name] for row in rows)
        for name in rows[0].posteriors
    }


def test_classifies_held_out_monolingual_and_bilingual_texts(classifier, unseen):
    rows = classifier.memberships(unseen).collect()
    posteriors_by_id = {
        row.doc_id: dict(zip(classifier.domains, row.posteriors)) for row in rows
    }

    assert all(
        sum(posteriors.values()) == pytest.approx(1)
        for posteriors in posteriors_by_id.values()
    )
    assert all(posteriors_by_id[n][LANGUAGES[n % 7]] > 0.9 for n in range(1_000, 1_700))
    assert sum(0.1 < posteriors_by_id[n]["fr"] < 0.9 for n in range(2_000, 2_400)) > 100


def test_expected_and_sampled_token_counts_match_targets(classifier, unseen):
    mixture = fit_mixture(unseen, classifier, WEIGHTS, total_tokens=30_000)
    rows = mixture.rates.collect()
    targets = {"en": 7_500, "de": 7_500, "fr": 15_000}

    assert mixture.target_tokens == targets
    assert expected_tokens(rows) == pytest.approx(targets, abs=30)
    assert expected_tokens(rows) == pytest.approx(mixture.expected_tokens)
    assert expected_tokens(rows, "copies") == pytest.approx(targets, rel=0.15)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    sampled_counts = Counter(row.doc_id for row in mixture.resample(unseen).collect())
    assert sampled_counts == Counter({row.doc_id: row.copies for row in rows})


def test_scarcest_domain_limits_total_without_upsampling(classifier, unseen):
    rows = fit_mixture(unseen, classifier, WEIGHTS, max_rate=1).rates.collect()
    tokens = expected_tokens(rows)

    assert [tokens[name] / tokens["fr"] for name in ("en", "de")] == pytest.approx(
        [0.5, 0.5], abs=0.01
    )
    french_rows = [
        row for row in rows if max(row.posteriors, key=row.posteriors.get) == "fr"
    ]
    available_tokens = sum(row.tokens * row.posteriors["fr"] for row in french_rows)
    assert tokens["fr"] == pytest.approx(available_tokens, rel=2e-3)
    assert max(row.copies for row in rows) == 1


def test_clamps_rates_when_targets_are_infeasible(classifier, unseen):
    rows = fit_mixture(
        unseen, classifier, {"fr": 1}, total_tokens=20_000, max_rate=2, max_steps=10
    ).rates.collect()

    assert {row.rate for row in rows if row.posteriors["fr"] > 0.99} == {2}
    assert max(row.rate for row in rows if row.posteriors["fr"] < 1e-6) < 0.01


def test_deduplicates_edge_case_rows_and_preserves_columns(
    classifier, odd_documents, odd_rows
):
    mixture = fit_mixture(odd_documents, classifier, {"en": 1}, max_steps=2)

    expected = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in set(odd_rows)
    ]
    assert_same_rows(
        mixture.rates.filter("rate BETWEEN 0 AND 4").select("doc_id", "tokens"),
        expected,
    )
    assert set(mixture.resample(odd_documents).collect()) <= set(
        odd_documents.collect()
    )


def test_keeps_all_documents_when_labels_are_empty(spark, odd_documents):
    untrained = train_domain_classifier(
        odd_documents, create_labels_df(spark, [], pa.string()), [*WEIGHTS]
    )
    resampled_df = fit_mixture(odd_documents, untrained, WEIGHTS).resample(
        odd_documents
    )

    assert_same_rows(resampled_df.collect(), set(odd_documents.collect()))


def test_report_matches_domain_weights(spark, recorded):
    rows = queries.soft_domain_mixing(spark, recorded.path).collect()
    total_tokens = sum(row.tokens for row in rows)

    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        domain_tokens = sum(row.rate * row.tokens * row[f"p_{domain}"] for row in rows)
        assert domain_tokens / total_tokens == pytest.approx(weight, abs=1e-3)
