"""Tests that quality metrics are exact and that the boosted trees fit the labels under monotonic constraints."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    read_column_by_doc_id,
    create_documents_df,
    create_labels_df,
    generate_text,
)
from tests.support import assert_same_rows
from tidemark.llm import queries
from tidemark.llm.boosting import FALLING, FREE, RISING, fit_forest
from tidemark.llm.quality import score_quality, train_quality_model

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def wavy():
    """Return features with a non-monotonic effect on the label, and a forest constrained on all but the last one."""
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 3))
    margins = (
        3 * features[:, 0] - 3 * features[:, 1] + 2 * np.sin(12 * features).sum(axis=1)
    )
    return features, fit_forest(
        features,
        (margins > rng.logistic(size=len(features))).astype(float),
        [RISING, FALLING, FREE],
    )


def test_monotonic_constraints_hold_on_non_monotonic_data(wavy):
    features, forest = wavy

    def compute_margin_deltas(feature_index):
        grid = np.repeat(features[:50, None], 200, axis=1)
        grid[:, :, feature_index] = np.linspace(-0.1, 1.1, 200)
        return np.diff(forest.margins(grid.reshape(-1, 3)).reshape(50, 200))

    assert (
        compute_margin_deltas(0).min() > -1e-12 and compute_margin_deltas(0).max() > 0
    )
    assert compute_margin_deltas(1).max() < 1e-12 and compute_margin_deltas(1).min() < 0
    assert (
        compute_margin_deltas(2).min() < -0.1 and compute_margin_deltas(2).max() > 0.1
    )


def test_vectorized_scoring_matches_recursive_traversal(wavy):
    features, forest = wavy

    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            (
                forest.left
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right
            )[node],
            row,
        )

    expected = [
        sum(traverse(root, row) for root in forest.roots) for row in features[:100]
    ]
    assert forest.margins(features[:100]) == pytest.approx(expected)


def test_report_matches_brute_force_metrics_and_labels(spark, recorded):
    texts = read_column_by_doc_id(recorded.path, "documents", "text")
    labels = read_column_by_doc_id(recorded.path, "labels", "quality")
    scored_rows = queries.quality_verdicts(spark, recorded.path).collect()

    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[: len(BASE_COLUMNS)] for row in scored_rows], expected)
    assert all(
        row.kept == bool(labels[row.doc_id] and not row.base_failed)
        for row in scored_rows
        if row.doc_id in labels
    )


def test_model_separates_low_quality_from_clean_text_on_unseen_documents(spark):
    # Deliberately corrupt some of the synthetic texts to create low-quality examples.
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
    ]
    documents_df = create_documents_df(
        spark,
        ((n, transforms[n % 5](generate_text(n, 30 + n % 90))) for n in range(600)),
    )
    labels_df = create_labels_df(spark, ((n, int(n % 5 < 2)) for n in range(300)))
    model = train_quality_model(documents_df, labels_df, max_examples=200)

    assert_same_rows(
        score_quality(documents_df, model).select("doc_id", "kept"),
        [(n, n % 5 < 2) for n in range(600)],
    )


def test_edge_case_rows_fall_back_to_rules_without_labels(
    spark, odd_documents, odd_rows
):
    scored_df = score_quality(
        odd_documents,
        train_quality_model(
            odd_documents, create_labels_df(spark, [(None, 0), (1, None)])
        ),
    )

    expected_metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in odd_rows
    ]
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected_metrics],
    )
