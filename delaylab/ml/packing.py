"""Bit-packed storage of binned rows for gradient boosting, which scans them around a hundred times.

Every pass transfers the cached rows from the JVM to Python, so their bin codes are packed into 64-bit words.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from delaylab.ml.blocks import Bins, Block
from delaylab.ml.histograms import ROOT_NODE, Tree, take_unchecked

# Small enough that a chunk's arrays fit in the CPU cache.
CHUNK_ROWS = 42_000
WORD_BITS = 64


class PackedChunk(NamedTuple):
    """A slice of a block: a words-by-rows matrix of packed bin codes, and the rows' labels."""

    words: np.ndarray
    labels: np.ndarray


class PackingLayout:
    """Maps each column of ``bins`` to a bit field in a row's packed words."""

    def __init__(self, bins: Bins) -> None:
        self.n_cells = sum(bins.widths)
        self._starts = [cells.start for cells in bins.cells]
        self._widths = bins.widths
        self._fields = []
        word = 0
        shift = 0
        for width in bins.widths:
            if shift + (n_bits := (width - 1).bit_length()) > WORD_BITS:
                word, shift = word + 1, 0
            self._fields.append((word, shift, 2**n_bits - 1))
            shift += n_bits
        self._n_words = word + 1

    def pieces(self, block: Block) -> Iterator[PackedChunk]:
        for start in range(0, len(block.labels), CHUNK_ROWS):
            rows = slice(start, start + CHUNK_ROWS)
            words = np.zeros((self._n_words, len(block.labels[rows])), np.uint64)
            for codes, (word, shift, _) in zip(block.columns, self._fields):
                words[word] |= codes[rows].astype(np.uint64) << shift
            yield PackedChunk(words, block.labels[rows])

    def codes(self, words: np.ndarray, column: int) -> np.ndarray:
        word, shift, mask = self._fields[column]
        if shift == 0:
            return (words[word] & mask).view(np.int64)
        codes = words[word] >> shift
        codes &= mask
        return codes.view(np.int64)

    def histogram(self, words: np.ndarray, row_stats: np.ndarray) -> np.ndarray:
        """Sum the real-valued ``row_stats`` by bin code for each column, and concatenate the results."""
        column_histograms = [
            np.bincount(self.codes(words, column), row_stats, width)
            for column, width in enumerate(self._widths)
        ]
        return np.concatenate(column_histograms)

    def add(
        self,
        histograms: np.ndarray,
        words: np.ndarray,
        row_stats: np.ndarray,
        node_indices: np.ndarray,
    ) -> None:
        """Accumulate ``row_stats`` by bin code for each column, into the histogram at each row's node index."""
        offsets = np.multiply(node_indices, self.n_cells, dtype=np.intp)
        # An unpickled array has its own copy of its dtype, which makes np.add.at many times slower.
        row_stats = row_stats.view(histograms.dtype)
        for column, start in enumerate(self._starts):
            cell_indices = self.codes(words, column)
            cell_indices += offsets
            np.add.at(histograms.reshape(-1)[start:], cell_indices, row_stats)


class NodeFinder:
    """Assigns rows to the given ``nodes`` without traversing the tree. No node may be an ancestor of another.

    Each bin code maps to a bitmask of the nodes that it can reach. A row therefore needs one lookup per split
    column, and the bitwise AND of its masks leaves only the bit for its node.
    """

    def __init__(self, bins: Bins, tree: Tree, nodes: Sequence[int]) -> None:
        self.packing = PackingLayout(bins)
        self._groups = []
        for offset in range(0, len(nodes), WORD_BITS):
            group = nodes[offset : offset + WORD_BITS]
            masks_by_column = {}
            mask_type = np.min_scalar_type(2 ** len(group) - 1).type
            full_mask = mask_type(2 ** len(group) - 1)
            for bit, node in enumerate(group):
                while node != ROOT_NODE:
                    feature, goes_left, _ = tree.splits[node // 2]
                    goes_left_by_code = np.frombuffer(goes_left, bool).take(
                        bins.bin_of_code[feature]
                    )
                    code_masks = masks_by_column.setdefault(
                        bins.column_of[feature],
                        np.full(len(goes_left_by_code), full_mask),
                    )
                    code_masks[goes_left_by_code == node % 2] &= ~mask_type(1 << bit)
                    node //= 2
            self._groups.append((offset, full_mask, masks_by_column))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the rows that fall in any of ``nodes``, and each row's index into ``nodes``."""
        rows, node_indices = [], []
        for offset, full_mask, masks_by_column in self._groups:
            row_masks = np.full(words.shape[1], full_mask)
            for column, code_masks in masks_by_column.items():
                row_masks &= take_unchecked(
                    code_masks, self.packing.codes(words, column)
                )
            rows.append(np.flatnonzero(row_masks != 0))
            matched_masks = (
                row_masks
                if len(rows[-1]) == len(row_masks)
                else take_unchecked(row_masks, rows[-1])
            )
            node_indices.append(
                np.add(np.bitwise_count(matched_masks - 1), offset, dtype=np.intp)
            )
        if len(rows) == 1:
            return rows[0], node_indices[0]
        order = (rows := np.concatenate(rows)).argsort(kind="stable")
        return rows.take(order), np.concatenate(node_indices).take(order)
