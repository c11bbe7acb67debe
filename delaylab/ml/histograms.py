"""Per-task steps of tree training: assign a block's rows to nodes, build histograms and select splits.

The root is node 1, and the children of node n are 2n and 2n + 1. Sums over rows are complex numbers, with total
weight as the real part and weighted label sum as the imaginary part, so NumPy accumulates both in one pass.
"""

import math
import random
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from delaylab.ml.blocks import Bins, Block

ROOT_NODE = 1
NODE_BATCH_SIZE = 128
# Small enough that a batch's statistics and bin codes fit in the CPU cache.
ROW_BATCH_SIZE = 16_000
# While a node holds at least this fraction of a block, masking the whole block is cheaper than indexing its rows.
MIN_MASKED_FRACTION = 0.1
# Relative differences between means below this tolerance are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12

# Thresholds that map a 16-bit random value to a row's bootstrap count, which is Poisson with a mean of 1.
_SCALED_POISSON_CDF = np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)])
_POISSON_THRESHOLDS = [
    threshold
    for threshold in map(round, _SCALED_POISSON_CDF.tolist())
    if threshold < 2**16
]


class Split(NamedTuple):
    """A node split: the feature, a mask of the bins that go left, and the sums of the left and right children."""

    feature: int
    goes_left: bytes
    sums: tuple[complex, complex]


@dataclass
class Tree:
    """A regression tree, stored as ``splits`` by node and, once trained, ``moments`` by leaf.

    A tree with a ``seed`` is trained on a bootstrap sample and considers a third of the features at each node.
    """

    seed: int | None = None
    splits: dict[int, Split] = field(default_factory=dict)
    moments: dict[int, Sequence[float]] = field(default_factory=dict)

    def leaves(self) -> list[int]:
        return [
            node
            for node in (ROOT_NODE, *child_nodes(self.splits))
            if node not in self.splits
        ]

    def sum_of(self, node: int) -> complex:
        """Return the weight and weighted label sum of a non-root node, as a complex number."""
        return self.splits[node // 2].sums[node % 2]

    def weights(self, block_id: int, block: Block) -> np.ndarray:
        """Return each row's sample weight, which is deterministic across passes."""
        if self.seed is None:
            return np.ones(len(block.labels), np.uint8)
        random_values = (
            np.random.PCG64([self.seed, block_id])
            .random_raw(len(block.labels) // 4 + 1)
            .view(np.uint16)
        )
        return sum(
            (random_values >= threshold).view(np.uint8)
            for threshold in _POISSON_THRESHOLDS
        )[: len(block.labels)]

    def features_tried(self, node: int, bins: Bins) -> Sequence[int]:
        features = range(len(bins.sizes))
        if self.seed is None:
            return features
        return random.Random(self.seed << 32 | node).sample(
            features, math.ceil(len(features) / 3)
        )


def child_nodes(nodes: Iterable[int]) -> list[int]:
    return [2 * node + side for node in nodes for side in (0, 1)]


def group_rows_by_node(
    bins: Bins, tree: Tree, nodes: Collection[int], block: Block, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty node with the indices of its positive-weight rows. No node may be an ancestor of another."""
    path_nodes = {
        node >> levels_up for node in nodes for levels_up in range(node.bit_length())
    }
    mask_stack = [(ROOT_NODE, weights > 0)] if nodes else []
    index_stack = []
    while mask_stack:
        node, mask = mask_stack.pop()
        if node in nodes or np.count_nonzero(mask) < MIN_MASKED_FRACTION * len(mask):
            index_stack.append((node, np.flatnonzero(mask)))
        else:
            split = tree.splits[node]
            left_mask = mask & _goes_left(
                bins, split, block.columns[bins.column_of[split.feature]]
            )
            children = zip(child_nodes([node]), (left_mask, mask ^ left_mask))
            mask_stack += [
                (child, child_mask)
                for child, child_mask in children
                if child in path_nodes
            ]
    while index_stack:
        node, rows = index_stack.pop()
        if len(rows) and node in nodes:
            yield node, rows
        elif len(rows):
            children = zip(
                child_nodes([node]),
                _compute_split_masks(bins, tree.splits[node], block, rows),
            )
            index_stack += [
                (child, rows.compress(child_mask))
                for child, child_mask in children
                if child in path_nodes
            ]


def update_histogram(
    histogram: np.ndarray,
    bins: Bins,
    features: Iterable[int],
    block: Block,
    weights: np.ndarray,
    rows: np.ndarray,
) -> None:
    """Accumulate the given rows of a block into a node's histogram, for the columns that hold ``features``."""
    columns = {bins.column_of[feature] for feature in features}
    for start in range(0, len(rows), ROW_BATCH_SIZE):
        batch_rows = rows[start : start + ROW_BATCH_SIZE]
        row_stats = take_unchecked(weights, batch_rows).astype(complex)
        np.multiply(
            row_stats.real, take_unchecked(block.labels, batch_rows), out=row_stats.imag
        )
        for column in columns:
            np.add.at(
                histogram[bins.cells[column]],
                take_unchecked(block.columns[column], batch_rows).astype(np.intp),
                row_stats,
            )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take ``indices`` along the last axis, skipping NumPy's slower bounds check. They must be in range."""
    return values.take(indices, axis=-1, mode="wrap")


def moments(block: Block, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the row count, total weight, weighted sum of labels and weighted sum of squared labels."""
    row_weights = take_unchecked(weights, rows).astype(float)
    labels = take_unchecked(block.labels, rows)
    weighted_labels = row_weights * labels
    return np.array(
        [
            len(rows),
            row_weights.sum(),
            weighted_labels.sum(),
            (weighted_labels * labels).sum(),
        ]
    )


@np.errstate(divide="ignore", invalid="ignore")
def best_splits(
    bins: Bins, tried: dict[int, Sequence[int]], histograms: np.ndarray
) -> dict[int, Split]:
    """Return each node's split with the largest variance reduction, omitting nodes that no split improves.

    ``tried`` maps nodes to candidate features. Categories are sorted by mean label; those absent from a node go right.
    """
    nodes = list(tried)
    splits = {}
    best_gains = np.zeros(len(tried))
    for feature, n_bins in enumerate(bins.sizes):
        if not (
            node_indices := [
                index
                for index, features in enumerate(tried.values())
                if feature in features
            ]
        ):
            continue
        bin_sums = bins.sum_by_bin(
            histograms[node_indices, bins.cells[bins.column_of[feature]]], feature
        )
        bin_order = np.broadcast_to(np.arange(n_bins), bin_sums.shape)
        if feature not in bins.thresholds:
            bin_order = np.where(
                bin_sums.real > 0, bin_sums.imag / bin_sums.real, np.inf
            ).argsort(kind="stable")
            bin_sums = np.take_along_axis(bin_sums, bin_order, axis=1)
        left = bin_sums.cumsum(axis=1)
        right = left[:, -1:] - left
        left_mean = left.imag / left.real
        mean_diff = left_mean - right.imag / right.real
        gains = np.where(
            abs(mean_diff) > ROUNDING_TOLERANCE * abs(left_mean),
            mean_diff**2 * left.real * right.real,
            0,
        )
        split_points = gains.argmax(axis=1)
        max_gains = gains.max(axis=1)
        for row in np.flatnonzero(
            max_gains > best_gains[node_indices] * (1 + ROUNDING_TOLERANCE)
        ).tolist():
            goes_left = np.zeros(n_bins, bool)
            split_point = split_points[row]
            goes_left[bin_order[row, : split_point + 1]] = True
            child_sums = left.item(row, split_point), right.item(row, split_point)
            splits[nodes[node_indices[row]]], best_gains[node_indices[row]] = (
                Split(feature, goes_left.tobytes(), child_sums),
                max_gains[row],
            )
    return splits


def grow_branch(
    bins: Bins,
    seed: int,
    branch_root: int,
    max_depth: int,
    block: Block,
    weights: np.ndarray,
) -> Tree:
    """Grow the subtree rooted at ``branch_root``. All of that node's rows must be in ``block``."""
    branch = Tree(seed)
    pending = [(branch_root, np.arange(len(weights)))]
    while pending:
        rows_by_node, pending = (
            dict(pending[:NODE_BATCH_SIZE]),
            pending[NODE_BATCH_SIZE:],
        )
        candidate_features = {
            node: branch.features_tried(node, bins)
            for node in rows_by_node
            if node.bit_length() <= max_depth
        }
        histograms = np.zeros((len(candidate_features), sum(bins.widths)), complex)
        for histogram, (node, features) in zip(histograms, candidate_features.items()):
            update_histogram(
                histogram, bins, features, block, weights, rows_by_node[node]
            )
        branch.splits |= best_splits(bins, candidate_features, histograms)
        for node, rows in rows_by_node.items():
            if node in branch.splits:
                pending += zip(
                    child_nodes([node]),
                    map(
                        rows.compress,
                        _compute_split_masks(bins, branch.splits[node], block, rows),
                    ),
                )
            else:
                branch.moments[node] = moments(block, weights, rows).tolist()
    return branch


def _compute_split_masks(
    bins: Bins, split: Split, block: Block, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    goes_left = _goes_left(
        bins, split, take_unchecked(block.columns[bins.column_of[split.feature]], rows)
    )
    return goes_left, ~goes_left


def _goes_left(bins: Bins, split: Split, codes: np.ndarray) -> np.ndarray:
    goes_left_by_code = np.frombuffer(split.goes_left, bool).take(
        bins.bin_of_code[split.feature]
    )
    # Most splits send the lowest codes left, and a comparison is many times faster than a lookup.
    n_left = int(np.count_nonzero(goes_left_by_code))
    return (
        codes < n_left
        if goes_left_by_code[:n_left].all()
        else take_unchecked(goes_left_by_code, codes)
    )
