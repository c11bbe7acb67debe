"""Gibbs sampling for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish, so only those counts
are sampled. For a dish with c customers and probability p in the parent restaurant, the table count t follows

    P(t) proportional to S(c, t) * (openness * p) ** t,

where the generalised Stirling number S sums over the ways to seat c customers at t tables, and *openness* is
a per-restaurant auxiliary gamma variable. Conditioned on it, all dishes can be resampled in parallel.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Dishes with more customers are sampled from a saddle-point approximation of the same distribution.
MAX_EXACT_CUSTOMERS = 256
N_BISECTION_STEPS = 50


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over its existing tables and a new table."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts for the Markov chain, using the growth rate ``customers ** discount``."""
        return np.rint(customers**self.discount).astype(np.int64)

    def draw_openness(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample each dish's table count. ``rates`` is the auxiliary variable times the parent probability."""
        tables = np.minimum(customers, 1)
        rates = np.maximum(
            np.broadcast_to(rates, customers.shape), 1e-300, dtype=np.float64
        )
        to_resample = np.flatnonzero(customers > 1)
        to_resample = to_resample[np.argsort(customers[to_resample], kind="stable")]
        sizes, counts = np.unique(
            np.minimum(customers[to_resample], MAX_EXACT_CUSTOMERS + 1),
            return_counts=True,
        )
        for size, dishes in zip(sizes, np.split(to_resample, np.cumsum(counts))):
            if size <= MAX_EXACT_CUSTOMERS:
                tables[dishes] = self._draw_exactly(size, rates[dishes], rng)
            else:
                tables[dishes] = self._draw_at_saddle(
                    customers[dishes], rates[dishes], rng
                )
        return tables

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Log Stirling numbers indexed by [c, t]. The last customer either opens table t or joins one of t tables."""
        log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
        log_s[1, 1] = 0
        for c in range(1, MAX_EXACT_CUSTOMERS):
            join_terms = log_s[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_s[c + 1, 1 : c + 2] = np.logaddexp(
                log_s[c, : c + 1], np.append(join_terms, -np.inf)
            )
        return log_s

    def _draw_exactly(
        self, n_customers: int, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        log_weights = self._log_stirling[n_customers, 1 : n_customers + 1] + np.log(
            rates
        )[:, None] * np.arange(n_customers)
        return 1 + np.argmax(log_weights + rng.gumbel(size=log_weights.shape), axis=1)

    def _draw_at_saddle(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts as 1 plus a binomial whose mean comes from the generating function's saddle point.

        The saddle point is at 1 - gap, where the expected customer count equals the observed count.
        """
        discount, n_trials = self.discount, customers - 1
        low = np.full(len(rates), -60.0)
        high = np.zeros(len(rates))
        for _ in range(N_BISECTION_STEPS):
            middle = (low + high) / 2
            gap = np.exp(middle)
            exceeds_target = (1 - gap) * rates * gap ** (discount - 1) > n_trials
            low = np.where(exceeds_target, middle, low)
            high = np.where(exceeds_target, high, middle)
        mean = -rates * np.expm1(discount * high) / discount
        return 1 + rng.binomial(n_trials, np.clip(mean / n_trials, 0, 1))
