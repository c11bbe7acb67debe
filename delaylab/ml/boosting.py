"""Train gradient-boosted trees on blocks of binned rows, with one pass over the blocks per tree level.

Each pass aggregates only the smaller child of each split and derives its sibling by histogram subtraction.
The root histogram is derived from the previous tree's root by subtracting the residual updates applied since.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from delaylab.ml.blocks import Bins
from delaylab.ml.histograms import (
    ROOT_NODE,
    Tree,
    best_splits,
    child_nodes,
    take_unchecked,
)
from delaylab.ml.packing import NodeFinder, PackingLayout, PackedChunk

ROUNDS_PER_CHECKPOINT = 25
# Caching new residuals moves every row two more times, which costs as much as reapplying a few updates on each pass.
ROUNDS_PER_CACHE = 3
# Maximum number of partial sums merged by a single task or the driver.
TREE_REDUCE_FAN_IN = 32
# A reused root histogram retains rounding errors, so recompute it once residuals may have shrunk to this fraction.
MIN_REMAINING_FRACTION = 0.01


class _ResidualUpdate(NamedTuple):
    """One tree's residual update: scale the labels, then subtract the step for each row's leaf."""

    finder: NodeFinder
    scale: int
    by_leaf: np.ndarray

    def taken(self, labels: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        return labels * self.scale - take_unchecked(self.by_leaf, leaves)


class _BoostingState(NamedTuple):
    """Cached chunks and the ``pending`` updates that turn their labels into the next tree's training targets."""

    pieces: RDD
    pending: tuple[_ResidualUpdate, ...] = ()


def grow_boosted_trees(
    blocks: RDD, bins: Bins, tree_weights: Sequence[float], max_depth: int
) -> list[Tree]:
    """Train one tree per weight. The first fits the labels; the rest fit the negative squared-error gradient."""
    progress = _BoostingState(blocks.values().flatMap(PackingLayout(bins).pieces))
    trees = []
    cached_rdds = [progress.pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    remaining_fraction = 0.0
    try:
        for iteration, weight in enumerate(tree_weights, start=1):
            if remaining_fraction < MIN_REMAINING_FRACTION:
                root_hist, remaining_fraction = (
                    _histograms(progress, bins, Tree(), [ROOT_NODE])[ROOT_NODE],
                    1.0,
                )
            tree, frontier_hists = _grow_tree(progress, bins, root_hist, max_depth)
            leaf_sums = {
                leaf: (
                    root_hist[bins.cells[0]].sum()
                    if leaf == ROOT_NODE
                    else tree.sum_of(leaf)
                )
                for leaf in tree.leaves()
            }
            # The negative gradient is twice the residual, so the labels are doubled once, after the first tree.
            scale, steps = 1 if trees else 2, {
                leaf: 2 * weight * (stats.imag / stats.real)
                for leaf, stats in leaf_sums.items()
            }
            step_sums, extra_steps = _sum_updates_by_code(tree, frontier_hists, steps)
            latest = _ResidualUpdate(
                NodeFinder(bins, tree, list(steps)),
                scale,
                np.array(list(steps.values())),
            )
            updated_rdd = progress.pieces.map(
                partial(_apply_residual_updates, progress.pending, latest, extra_steps)
            )
            progress = _BoostingState(progress.pieces, (*progress.pending, latest))
            should_cache = (
                len(progress.pending) == ROUNDS_PER_CACHE
                or iteration % ROUNDS_PER_CHECKPOINT == 0
            )
            if should_cache and iteration < len(tree_weights):
                cached_rdds.append(
                    updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                if (
                    iteration % ROUNDS_PER_CHECKPOINT == 0
                    and blocks.context.getCheckpointDir()
                ):
                    updated_rdd.checkpoint()
                progress = _BoostingState(updated_rdd.keys())
            extra_sums, leaf_moments = np.split(
                _tree_reduce_sum(updated_rdd.values()), [len(root_hist)]
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            tree.moments = dict(zip(steps, leaf_moments.reshape(-1, len(steps)).T))
            root_hist = root_hist.real + 1j * (
                scale * root_hist.imag - step_sums - extra_sums
            )
            remaining_fraction *= min(abs(1 - 2 * weight / scale), 1)
            trees.append(tree)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _grow_tree(
    progress: _BoostingState, bins: Bins, root_hist: np.ndarray, max_depth: int
) -> tuple[Tree, dict[int, np.ndarray]]:
    """Grow a tree and return it with its frontier histograms: one per leaf, or per parent for leaves at max depth."""
    tree, level_nodes, frontier_hists = Tree(), [ROOT_NODE], {ROOT_NODE: root_hist}
    for depth in range(1, max_depth + 1):
        candidate_features = {
            node: tree.features_tried(node, bins) for node in level_nodes
        }
        splits = best_splits(
            bins,
            candidate_features,
            np.stack([frontier_hists[node] for node in level_nodes]),
        )
        tree.splits |= splits
        if not splits or depth == max_depth:
            break
        for node, node_hist in _histograms(
            progress, bins, tree, [_smaller_child(tree, node) for node in splits]
        ).items():
            sibling_hist = frontier_hists.pop(node // 2) - node_hist
            frontier_hists[node], frontier_hists[node ^ 1] = node_hist, np.where(
                sibling_hist.real > 0, sibling_hist, 0
            )
        level_nodes = child_nodes(splits)
    return tree, frontier_hists


def _smaller_child(tree: Tree, node: int) -> int:
    return min(child_nodes([node]), key=lambda child: tree.sum_of(child).real)


def _histograms(
    progress: _BoostingState, bins: Bins, tree: Tree, nodes: list[int]
) -> dict[int, np.ndarray]:
    finder = NodeFinder(bins, tree, nodes)
    pending = progress.pending

    def aggregate_partition(partition: Iterable[PackedChunk]) -> Iterator[np.ndarray]:
        sums = np.zeros((len(nodes), finder.packing.n_cells), complex)
        for words, labels in partition:
            rows, node_indices = finder.find(words)
            matched = PackedChunk(
                take_unchecked(words, rows), take_unchecked(labels, rows)
            )
            terms = np.ones(len(rows), complex)
            terms.imag = _compute_residuals(pending, matched)
            finder.packing.add(sums, matched.words, terms, node_indices)
        yield sums

    return dict(
        zip(nodes, _tree_reduce_sum(progress.pieces.mapPartitions(aggregate_partition)))
    )


def _sum_updates_by_code(
    tree: Tree, frontier_hists: dict[int, np.ndarray], steps: dict[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-code step sums estimated from ``frontier_hists``, and each leaf's correction to that estimate.

    When two leaves share a histogram, the estimate uses the larger leaf's step for all of their rows.
    """
    step_sums = 0.0
    extra_steps = dict.fromkeys(steps, 0.0)
    for node, histogram in frontier_hists.items():
        leaf = _smaller_child(tree, node) ^ 1 if node in tree.splits else node
        step_sums += steps[leaf] * histogram.real
        if leaf != node:
            extra_steps[leaf ^ 1] = steps[leaf ^ 1] - steps[leaf]
    return step_sums, np.array(list(extra_steps.values()))


def _compute_residuals(
    pending: Iterable[_ResidualUpdate], piece: PackedChunk
) -> np.ndarray:
    words, labels = piece
    for update in pending:
        labels = update.taken(labels, update.finder.find(words)[1])
    return labels


def _apply_residual_updates(
    pending: Iterable[_ResidualUpdate],
    latest: _ResidualUpdate,
    extra_steps: np.ndarray,
    piece: PackedChunk,
) -> tuple[PackedChunk, np.ndarray]:
    """Apply all updates. For ``latest``, also return the per-code ``extra_steps`` sums followed by the leaf moments."""
    words = piece.words
    labels = _compute_residuals(pending, piece)
    _, leaves = latest.finder.find(words)
    rows = np.flatnonzero(take_unchecked(extra_steps != 0, leaves))
    extra_sums = latest.finder.packing.histogram(
        take_unchecked(words, rows),
        take_unchecked(extra_steps, take_unchecked(leaves, rows)),
    )
    n_rows, sums, sum_squares = (
        np.bincount(leaves, terms, len(extra_steps))
        for terms in (None, labels, labels**2)
    )
    return PackedChunk(words, latest.taken(labels, leaves)), np.concatenate(
        [extra_sums, n_rows, n_rows, sums, sum_squares]
    )


def _tree_reduce_sum(partial_sums: RDD) -> np.ndarray:
    return partial_sums.treeReduce(
        operator.add,
        max(
            math.ceil(math.log(partial_sums.getNumPartitions(), TREE_REDUCE_FAN_IN)), 1
        ),
    )
