"""Vectorized batch prediction for shallow trees.

Every split is evaluated on all rows of a batch. For trees with few splits, this is far cheaper than traversing
the tree row by row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from delaylab.ml.blocks import Bins
from delaylab.ml.histograms import ROOT_NODE, Split, Tree, child_nodes

# Up to this depth a node ID fits in a byte.
MAX_SCORED_DEPTH = 7


@dataclass(frozen=True)
class BatchScorer:
    """Reproduces MLlib's predictions: the trees' weighted sum, divided by the tree count if ``averaged`` (forests)."""

    bins: Bins
    trees: Sequence[Tree]
    weights: Sequence[float]
    averaged: bool

    def predictions(self, features_col: Column | str) -> Column:
        """Return a column with the prediction for each feature array."""

        @F.arrow_udf("double")
        def predict_batch(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.score(
                    rows.flatten().to_numpy().reshape(len(rows), len(self.bins.sizes))
                )
            )

        return predict_batch(features_col)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Return the predictions for a rows-by-features matrix."""
        feature_columns = [
            self._as_tested(*indexed_column)
            for indexed_column in enumerate(np.ascontiguousarray(values.T))
        ]
        total = np.zeros(len(values))
        for tree, weight in zip(self.trees, self.weights):
            leaf_values = np.zeros(max(tree.moments) + 1)
            for leaf, (_, weight_sum, label_sum, _) in tree.moments.items():
                leaf_values[leaf] = label_sum / weight_sum * weight
            total += leaf_values.take(self._leaves(tree, ROOT_NODE, feature_columns))
        return total / len(self.trees) if self.averaged else total

    def _as_tested(self, feature: int, values: np.ndarray) -> np.ndarray:
        """Return numeric values unchanged and categories as integer codes, with one extra code for unknown values."""
        if feature in self.bins.thresholds:
            return values
        n_categories = self.bins.sizes[feature]
        return np.where(
            (values >= 0) & (values < n_categories) & (values == np.floor(values)),
            values,
            n_categories,
        ).astype(np.intp)

    def _leaves(
        self, tree: Tree, node: int, feature_columns: list[np.ndarray]
    ) -> np.ndarray | np.uint8:
        """Return the leaf that each row reaches from ``node``."""
        if (split := tree.splits.get(node)) is None:
            return np.uint8(node)
        left, right = (
            self._leaves(tree, child, feature_columns) for child in child_nodes([node])
        )
        return right ^ (left ^ right) * self._goes_left(
            split, feature_columns[split.feature]
        ).view(np.uint8)

    def _goes_left(self, split: Split, values: np.ndarray) -> np.ndarray:
        n_left = split.goes_left.count(1)
        if split.feature in self.bins.thresholds:
            return values <= self.bins.thresholds[split.feature][n_left - 1]
        # MLlib sends an unknown category to the side of the split that has more categories.
        return np.append(
            np.frombuffer(split.goes_left, bool), n_left > len(split.goes_left) // 2
        ).take(values)
