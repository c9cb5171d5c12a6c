"""Train a classifier by weak supervision from heuristic labelers, without labelled data (Ratner et al., 2016).

Each labeler votes positive (1), votes negative (-1) or abstains (0) on a row. Expectation-maximisation estimates
each labeler's accuracy from their agreement, and from that the probability that each row is positive. A
logistic classifier is then trained on those soft labels. It also uses features that no labeler does, so it
can classify rows where the labelers abstain or tie.

Votes and features have low cardinality. Spark counts the rows for each combination, and both models are fitted
to those counts, which cover every row without growing in number with the table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    exists,
    exp,
    lit,
    try_element_at,
)

from tidemark.llm.logistic import fit_logistic, sigmoid

YES, SILENT, NO = 1, 0, -1
MAX_COMBINATIONS = 200_000

# Prior labeler accuracy, weighted by a fixed pseudo-count plus a fraction of the labeler's own votes. The
# fraction keeps a labeler that rarely overlaps with others from being explained away, however large the table.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 10
_PRIOR_SHARE = 0.1
_MAX_STEPS = 500


@dataclass(frozen=True)
class WeakClassifier:
    """Estimated labeler accuracies, and the classifier's weight for each value of each column."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, Mapping[int | str, float]]

    def probability(self) -> Column:
        margin = lit(0.0)
        for column, weights in self.weights.items():
            weight_map = create_map(*map(lit, chain.from_iterable(weights.items())))
            margin += coalesce(try_element_at(weight_map, col(column)), lit(0.0))
        return 1 / (1 + exp(-margin))


def train_from_votes(
    df: DataFrame,
    labeler_cols: Sequence[str],
    group_col: str,
    feature_cols: Sequence[str],
) -> WeakClassifier:
    """Fit the label model and the classifier to ``df``. The named columns must be non-null.

    Each value of ``group_col`` has its own class prior. Rows where every labeler abstains are excluded from
    training; if no rows remain, the classifier always predicts 0.5.
    """
    columns = [group_col, *labeler_cols, *feature_cols]
    voted_df = df.filter(exists(array(*labeler_cols), lambda vote: vote != SILENT))
    combinations = sorted(
        voted_df.groupBy(*columns).count().limit(MAX_COMBINATIONS + 1).collect()
    )
    if len(combinations) > MAX_COMBINATIONS:
        raise ValueError(
            f"votes and features have more than {MAX_COMBINATIONS} combinations"
        )
    if not combinations:
        return WeakClassifier(dict.fromkeys(labeler_cols, _PRIOR_RELIABILITY), {})

    *values, counts = map(np.array, zip(*combinations))
    table = dict(zip(columns, values))
    votes = np.column_stack([table[labeler] for labeler in labeler_cols])
    reliabilities, posteriors = estimate_reliabilities(
        votes, np.unique_inverse(table[group_col])[1], counts
    )

    categories = [
        (column, value)
        for column in columns
        for value in np.unique(table[column]).tolist()
    ]
    categories = [
        (column, value)
        for column, value in categories
        if column not in labeler_cols or value != SILENT
    ]
    indicators = np.column_stack(
        [table[column] == value for column, value in categories]
    ).astype(float)
    weights: dict[str, dict] = {}
    for (column, value), weight in zip(
        categories, fit_logistic(indicators, posteriors, counts, ridge=0.5)[0].tolist()
    ):
        weights.setdefault(column, {})[value] = weight
    return WeakClassifier(dict(zip(labeler_cols, reliabilities.tolist())), weights)


def estimate_reliabilities(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the accuracy of each ``votes`` column, ignoring abstentions, and each row's positive-class posterior."""
    vote_counts = counts @ (votes != SILENT)
    group_sizes = np.bincount(groups, counts)
    prior_strength = _PRIOR_VOTES + _PRIOR_SHARE * vote_counts
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    class_priors = np.full(len(group_sizes), 0.5)
    posteriors = np.zeros(len(votes))
    for _ in range(_MAX_STEPS):
        previous = posteriors
        posteriors = sigmoid(
            _log_odds(class_priors)[groups] + votes @ _log_odds(reliabilities)
        )
        if np.abs(posteriors - previous).max() < 1e-7:
            break
        expected_correct = (counts * posteriors) @ (votes == YES) + (
            counts * (1 - posteriors)
        ) @ (votes == NO)
        reliabilities = np.maximum(
            (expected_correct + prior_strength * _PRIOR_RELIABILITY)
            / (vote_counts + prior_strength),
            0.5,
        )
        class_priors = (np.bincount(groups, counts * posteriors) + 1) / (
            group_sizes + 2
        )
    return reliabilities, posteriors


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
