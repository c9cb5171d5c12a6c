"""Gradient-boosted trees for binary classification, with monotonic constraints.

All trees are stored in the same flat node arrays, so a batch of rows traverses all of them at once, one
level per step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidemark.llm.logistic import sigmoid

RISING, FREE, FALLING = 1, 0, -1

_MAX_BINS = 128
_L2_PENALTY = 1.0

# (feature, threshold, left child, right child, value)
Node = tuple[int, float, int, int, float]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. Rows go left when feature <= threshold. Both child indices of a leaf point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: Sequence[Node], roots: Sequence[int], depth: int) -> "Forest":
        return cls(*map(np.array, zip(*nodes)), np.array(roots), depth)

    def margins(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    *,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit boosted trees on log loss, non-decreasing in ``RISING`` features and non-increasing in ``FALLING`` ones.

    The first tree is a single leaf with the label's smoothed log-odds, so an empty training set predicts 0.5.
    """
    builder = _TreeBuilder(
        features, monotonic_constraints, learning_rate, min_leaf_rows
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    roots = [builder.add_leaf(prior)]
    margins = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = sigmoid(margins)
        roots.append(
            builder.grow(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), depth
            )
        )
        margins += Forest.of(builder.nodes, roots[-1:], depth).margins(features)
    return Forest.of(builder.nodes, roots, depth)


class _TreeBuilder:
    """Builds trees from feature histograms and appends their nodes to a shared list."""

    def __init__(
        self,
        features: np.ndarray,
        monotonic_constraints: Sequence[int],
        learning_rate: float,
        min_leaf_rows: int,
    ) -> None:
        self.nodes: list[Node] = []
        self._cuts = [_compute_bin_edges(column) for column in features.T]
        self._bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, features.T)
            ]
        )
        self._trends = np.array(monotonic_constraints)
        self._learning_rate = learning_rate
        self._min_leaf_rows = min_leaf_rows

    def add_leaf(self, value: float) -> int:
        node_id = len(self.nodes)
        self.nodes.append((0, 0.0, node_id, node_id, value))
        return node_id

    def grow(
        self,
        row_ids: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        depth: int,
        bounds: tuple[float, float] = (-np.inf, np.inf),
    ) -> int:
        """Build the subtree for ``row_ids``, clipping its values to ``bounds``, and return its root index."""

        def compute_value_and_gain(
            residual: np.ndarray, hessian: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            value = np.clip(residual / (hessian + _L2_PENALTY), *bounds)
            return value, value * residual - value**2 * (hessian + _L2_PENALTY) / 2

        residual = residuals[row_ids].sum()
        hessian = hessians[row_ids].sum()
        value, gain = compute_value_and_gain(residual, hessian)
        node_id = self.add_leaf(self._learning_rate * value)
        if depth == 0:
            return node_id

        left_counts = self._left_sums(row_ids, np.ones(len(row_ids)))
        left_sums = self._left_sums(row_ids, residuals[row_ids]), self._left_sums(
            row_ids, hessians[row_ids]
        )
        left_value, left_gain = compute_value_and_gain(*left_sums)
        right_value, right_gain = compute_value_and_gain(
            residual - left_sums[0], hessian - left_sums[1]
        )
        is_valid_split = (
            np.minimum(left_counts, len(row_ids) - left_counts) >= self._min_leaf_rows
        )
        is_valid_split &= self._trends[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid_split, left_gain + right_gain - gain, 0)
        feature, split_bin = best_split = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_split] < 1e-6:
            return node_id

        # To stay monotonic, leaves below a constrained split must not cross the midpoint of the child values.
        midpoint = (left_value[best_split] + right_value[best_split]) / 2
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {
            RISING: (lower, upper),
            FREE: (bounds, bounds),
            FALLING: (upper, lower),
        }[self._trends[feature]]
        goes_left = self._bins[row_ids, feature] <= split_bin
        left = self.grow(
            row_ids[goes_left], residuals, hessians, depth - 1, child_bounds[0]
        )
        right = self.grow(
            row_ids[~goes_left], residuals, hessians, depth - 1, child_bounds[1]
        )
        self.nodes[node_id] = (
            feature,
            self._cuts[feature][split_bin],
            left,
            right,
            0.0,
        )
        return node_id

    def _left_sums(self, row_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the ``row_ids`` that go left, for every feature and candidate split."""
        return np.array(
            [np.bincount(bins, values, _MAX_BINS) for bins in self._bins[row_ids].T]
        ).cumsum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return fewer than ``_MAX_BINS`` midpoints of adjacent distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantile_indices = np.linspace(0, len(distinct) - 2, _MAX_BINS * 3 // 4).astype(int)
    widest_gap_indices = np.argsort(np.diff(distinct))[-_MAX_BINS // 8 :]
    lower_indices = np.union1d(quantile_indices, widest_gap_indices)
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
