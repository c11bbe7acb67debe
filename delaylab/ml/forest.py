"""Random forest training on blocks of binned rows.

Large nodes are split level by level, using histograms that each task aggregates over its own blocks. Deep in a
tree the histograms would be larger than the rows, so the rows of a small node are shuffled once to a single task,
which grows the node's entire subtree.
"""

import operator
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel

from delaylab.ml.blocks import Bins, Block
from delaylab.ml.histograms import (
    ROOT_NODE,
    Split,
    Tree,
    update_histogram,
    best_splits,
    grow_branch,
    moments,
    group_rows_by_node,
)

# Up to this depth a tree has so few nodes that histograms are cheaper than shuffling its rows.
SHALLOW_DEPTH = 6
# A node is small if it has at most this many rows and at most this fraction of all rows.
MAX_BRANCH_ROWS = 2_000_000
MAX_BRANCH_FRACTION = 0.25

# Node IDs keyed by tree ID.
NodesByTree = dict[int, list[int]]


def grow_forest(
    blocks: RDD, bins: Bins, n_rows: int, n_trees: int, max_depth: int, seed: int
) -> list[Tree]:
    """Grow trees on bootstrap samples of the rows, considering a third of the features at each split."""
    rng = random.Random(seed)
    trees = [Tree(rng.getrandbits(64)) for _ in range(n_trees)]
    max_branch_rows = (
        min(MAX_BRANCH_ROWS, n_rows * MAX_BRANCH_FRACTION)
        if max_depth > SHALLOW_DEPTH
        else 0
    )
    large_nodes = {tree_id: [ROOT_NODE] for tree_id in range(n_trees) if max_depth}
    small_nodes = defaultdict(list)
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        while large_nodes:
            level_splits, large_nodes = _find_level_splits(
                blocks, bins, trees, large_nodes
            ), defaultdict(list)
            for tree_id, (node, split) in sorted(level_splits):
                trees[tree_id].splits[node] = split
                if node.bit_length() < max_depth:
                    for child, child_sum in enumerate(split.sums, start=2 * node):
                        (
                            large_nodes
                            if child_sum.real > max_branch_rows
                            else small_nodes
                        )[tree_id].append(child)
        _compute_leaf_moments(blocks, bins, trees, small_nodes)
        if small_nodes:
            _grow_branches(blocks, bins, trees, small_nodes, max_depth, max_branch_rows)
    finally:
        blocks.unpersist()
    return trees


def _find_level_splits(
    blocks: RDD, bins: Bins, trees: list[Tree], nodes_by_tree: NodesByTree
) -> list[tuple[int, tuple[int, Split]]]:
    candidate_features = {
        tree_id: {node: trees[tree_id].features_tried(node, bins) for node in nodes}
        for tree_id, nodes in nodes_by_tree.items()
    }

    def build_histograms(
        partition: Iterable[tuple[int, Block]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        partition = list(partition)
        for tree_id, features_by_node in candidate_features.items():
            histograms = np.zeros((len(features_by_node), sum(bins.widths)), complex)
            histogram_by_node = dict(zip(features_by_node, histograms))
            for block_id, block in partition:
                weights = trees[tree_id].weights(block_id, block)
                for node, rows in group_rows_by_node(
                    bins, trees[tree_id], features_by_node, block, weights
                ):
                    update_histogram(
                        histogram_by_node[node],
                        bins,
                        features_by_node[node],
                        block,
                        weights,
                        rows,
                    )
            yield tree_id, histograms

    def select_splits(
        tree_histograms: tuple[int, np.ndarray],
    ) -> list[tuple[int, tuple[int, Split]]]:
        tree_id, histograms = tree_histograms
        return [
            (tree_id, node_split)
            for node_split in best_splits(
                bins, candidate_features[tree_id], histograms
            ).items()
        ]

    n_partitions = min(len(nodes_by_tree), blocks.getNumPartitions())
    return (
        blocks.mapPartitions(build_histograms)
        .reduceByKey(operator.add, n_partitions)
        .flatMap(select_splits)
        .collect()
    )


def _compute_leaf_moments(
    blocks: RDD, bins: Bins, trees: list[Tree], pending_nodes: NodesByTree
) -> None:
    """Set the moments of every leaf except ``pending_nodes``, which may still be split."""
    leaves = [
        set(tree.leaves()) - set(pending_nodes.get(tree_id, ()))
        for tree_id, tree in enumerate(trees)
    ]

    def compute_block_moments(
        indexed_block: tuple[int, Block],
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        block_id, block = indexed_block
        for tree_id, tree in enumerate(trees):
            weights = tree.weights(block_id, block)
            for node, rows in group_rows_by_node(
                bins, tree, leaves[tree_id], block, weights
            ):
                yield (tree_id, node), moments(block, weights, rows)

    if any(leaves):
        n_partitions = min(len(trees), blocks.getNumPartitions())
        for (tree_id, node), leaf_moments in (
            blocks.flatMap(compute_block_moments)
            .reduceByKey(operator.add, n_partitions)
            .collect()
        ):
            trees[tree_id].moments[node] = leaf_moments


def _grow_branches(
    blocks: RDD,
    bins: Bins,
    trees: list[Tree],
    nodes_by_tree: NodesByTree,
    max_depth: int,
    max_branch_rows: float,
) -> None:
    """Grow the subtree under each given node, partitioned so that a task gets about twice ``max_branch_rows`` rows."""
    partition_by_node = {}
    n_assigned_rows = 0.0
    seeds = [tree.seed for tree in trees]
    for tree_id, nodes in nodes_by_tree.items():
        for node in nodes:
            partition_by_node[tree_id, node] = int(
                n_assigned_rows / (2 * max_branch_rows)
            )
            n_assigned_rows += trees[tree_id].sum_of(node).real

    def key_rows_by_node(
        indexed_block: tuple[int, Block],
    ) -> Iterator[tuple[tuple[int, int], tuple]]:
        block_id, block = indexed_block
        for tree_id, nodes in nodes_by_tree.items():
            weights = trees[tree_id].weights(block_id, block)
            for node, rows in group_rows_by_node(
                bins, trees[tree_id], set(nodes), block, weights
            ):
                columns, labels = block.take(rows)
                yield (tree_id, node), (*columns, labels, weights.take(rows))

    def grow_partition_branches(
        partition: Iterable[tuple[tuple[int, int], tuple]],
    ) -> Iterator[tuple[int, Tree]]:
        chunks_by_node = defaultdict(list)
        for key, chunk in partition:
            chunks_by_node[key].append(chunk)
        while chunks_by_node:
            (tree_id, node), chunks = chunks_by_node.popitem()
            *columns, labels, weights = map(np.concatenate, zip(*chunks))
            chunks.clear()
            yield tree_id, grow_branch(
                bins, seeds[tree_id], node, max_depth, Block(columns, labels), weights
            )

    branches = (
        blocks.flatMap(key_rows_by_node)
        .partitionBy(max(partition_by_node.values()) + 1, partition_by_node.get)
        .mapPartitions(grow_partition_branches)
    )
    for tree_id, branch in branches.collect():
        trees[tree_id].splits |= branch.splits
        trees[tree_id].moments |= branch.moments
    branches.cleanShuffleDependencies()
