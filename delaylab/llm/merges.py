"""Vectorized application of byte-pair encoding (BPE) merges to batches of words."""

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_PARTS = 64
NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """BPE merge rules as (left, right, result) token ids. Earlier rules apply first; ties go to the leftmost pair."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._lefts, self._rights, self._results = (
            np.array(merges, np.int32).reshape(-1, 3).T
        )
        self._pairs = pd.Index(_pair_keys(self._lefts, self._rights))

    def apply(self, token_ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each word's merged tokens, given the flattened initial token ids and the token count per word."""
        starts = np.cumsum(lengths) - lengths
        long_ids = np.flatnonzero(lengths > SHORT_WORD_PARTS)
        merged = [
            self._merge_long(token_ids[starts[i] : starts[i] + lengths[i]].tolist())
            for i in long_ids
        ]
        word_ids = [long_ids]
        tokens = [pa.array(merged, pa.list_(pa.int32()))]
        for finished_ids, rows in self._merge_short(token_ids, starts, lengths):
            word_ids.append(finished_ids)
            tokens.append(
                pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
                )
            )
        return pa.concat_arrays(tokens).take(np.argsort(np.concatenate(word_ids)))

    def _merge_short(
        self, token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (word indices, tokens) as words run out of applicable merges.

        Words with the same token count are stored as rows of two contiguous arrays: their tokens, and the merge
        rank of each adjacent pair. Each iteration merges the lowest-ranked pair in every row and recomputes the
        neighbouring ranks. Rows shrink by one token, and words of that new length are added to the batch.
        """
        max_length = lengths[lengths <= SHORT_WORD_PARTS].max(initial=1)
        word_ids = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_ids = np.flatnonzero(lengths == width)
            new_tokens = token_ids[starts[new_ids, None] + np.arange(width)]
            word_ids = np.append(word_ids, new_ids)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            if width == 1:
                break
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != NO_MERGE
            yield word_ids[~can_merge], tokens[~can_merge]

            word_ids = word_ids[can_merge]
            merge_pos = merge_pos[can_merge]
            min_ranks = min_ranks[can_merge]
            tokens = _delete_per_row(tokens[can_merge], merge_pos)
            ranks = _delete_per_row(ranks[can_merge], merge_pos)
            tokens[np.arange(len(merge_pos)), merge_pos] = self._results[min_ranks]
            for pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pos >= 0) & (pos < width - 2))
                ranks[rows, pos[rows]] = self._ranks(
                    tokens[rows, pos[rows]], tokens[rows, pos[rows] + 1]
                )
        yield word_ids, tokens

    def _merge_long(self, token_ids: list[int]) -> list[int]:
        """Merge one word in O(n log n) using a heap. Consumed tokens become None and stale entries are skipped."""
        ranks = self._rank_of_pair
        tokens = [None, *token_ids, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = int(self._results[rank]), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (tokens[left], tokens[next_pos[left]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return [token for token in tokens if token is not None]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs get index -1, which wraps to ``NO_MERGE`` as uint32."""
        return (
            self._pairs.get_indexer(_pair_keys(left_ids, right_ids).ravel())
            .astype(np.uint32)
            .reshape(left_ids.shape)
        )

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(
                zip(self._lefts.tolist(), self._rights.tolist())
            )
        }


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _delete_per_row(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Remove the element at ``positions[i]`` from each row ``i``."""
    n_rows, width = rows.shape
    return rows[np.arange(width) != positions[:, None]].reshape(n_rows, width - 1)
