"""Ordinal regression with a cumulative logit link, for sparse inputs.

All grades share one weight vector: P(grade above level k) = sigmoid(score - threshold k), with thresholds
that increase with k.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 150
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-5
# The curvature of a well-fitted row's loss. It is used only for preconditioning and does not change the optimum.
ROW_CURVATURE = 0.01
# Products are computed for this many rows at a time, to keep temporary arrays small relative to the matrix.
BLOCK_ROWS = 128
# A finite stand-in for infinity, used as the threshold below the lowest level and above the highest.
_OUTER_THRESHOLD = 1e6


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix of flattened entries and row lengths. Every row must have at least one entry."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.empty(len(self.lengths))
        for rows, entries in self._blocks():
            products = weights.take(self.columns[entries]) * self.values[entries]
            sums[rows] = np.add.reduceat(
                products, np.cumsum(self.lengths[rows]) - self.lengths[rows]
            )
        return sums

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the weighted sum of each column's stored entries, each raised to ``power``."""
        sums = np.zeros(self.n_columns)
        for rows, entries in self._blocks():
            entry_weights = np.repeat(
                row_weights[rows].astype(np.float64), self.lengths[rows]
            )
            np.add.at(
                sums,
                self.columns[entries],
                entry_weights * self.values[entries] ** power,
            )
        return sums

    def _blocks(self) -> Iterator[tuple[slice, slice]]:
        """Yield the row slice and entry slice for each block of ``BLOCK_ROWS`` rows."""
        offsets = np.append(0, np.cumsum(self.lengths))
        for start in range(0, len(self.lengths), BLOCK_ROWS):
            end = min(start + BLOCK_ROWS, len(self.lengths))
            yield slice(start, end), slice(offsets[start], offsets[end])


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, weight_scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum a posteriori weights and thresholds. ``levels`` must cover 0, 1, ... without gaps.

    Each weight has a normal prior whose standard deviation is its entry in ``weight_scales``. The thresholds
    stay ordered because the gaps between them are fitted in log space.

    Each parameter is rescaled by its curvature (diagonal preconditioning). Otherwise features present in every
    row would force steps so small that the weights of rare, informative features would never converge.
    """
    n_thresholds = levels.max()
    sum_squares = features.column_sums(np.ones(len(levels)), power=2) * weight_scales**2
    preconditioner = (
        1 + ROW_CURVATURE * np.append(np.full(n_thresholds, len(levels)), sum_squares)
    ) ** -0.5

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_thresholds:] * weight_scales, np.cumsum(
            [params[0], *np.exp(params[1:n_thresholds])]
        )

    def compute_loss_and_grad(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * preconditioner
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        bounds = np.array([-_OUTER_THRESHOLD, *thresholds, _OUTER_THRESHOLD])
        lower, upper = bounds[levels], bounds[levels + 1]
        # Factor sigmoid(upper - score) - sigmoid(lower - score) into a product to avoid catastrophic cancellation.
        upper_loss = np.logaddexp(0, scores - upper)
        lower_loss = np.logaddexp(0, lower - scores)
        gap_factor = -np.expm1(lower - upper)
        loss = (upper_loss + lower_loss - np.log(gap_factor)).sum() + (
            params[n_thresholds:] ** 2
        ).sum() / 2

        p_above = -np.expm1(-upper_loss)
        p_below = -np.expm1(-lower_loss)
        gap_term = 1 / gap_factor - 1
        grad_bounds = np.bincount(
            levels, p_below + gap_term, len(bounds)
        ) - np.bincount(levels + 1, p_above + gap_term)
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = (
            features.column_sums(p_above - p_below) * weight_scales
            + params[n_thresholds:]
        )
        return loss, np.append(grad_gaps, grad_weights) * preconditioner

    return unpack_params(
        _minimise_lbfgs(compute_loss_and_grad, np.zeros(len(preconditioner)))
        * preconditioner
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective``, which returns (loss, gradient), using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        improvement = loss - trial[0]
        params, (loss, grad) = params + step, trial
        if improvement <= TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
