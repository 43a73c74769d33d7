"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Prediction only needs the number of tables per dish (word) in each restaurant (context), not the
full seating arrangement. Given c customers of a dish, the probability of t tables is proportional
to S(c, t) * weight^t, where the generalised Stirling number S sums over seating arrangements. The
weight of a new table is the dish's probability under the parent distribution times the restaurant's
auxiliary gamma variable. Dishes are conditionally independent given that variable, so they can all
be resampled at once.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from deckwash.llm.arrays import run_offsets

# The conditional is exact up to this many customers; larger counts use a saddle-point estimate.
EXACT_CUSTOMERS = 512
BISECTION_STEPS = 40


class TableSampler:
    """Samples table counts for restaurants with the given ``discount`` and ``strength``."""

    def __init__(
        self, discount: float, strength: float, rng: np.random.Generator
    ) -> None:
        self._discount = discount
        self._strength = strength
        self._random = rng
        self._log_stirling = log_stirling_numbers(EXACT_CUSTOMERS, discount)

    def draw_openness(self, tables: np.ndarray | int) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, with mean strength + discount * tables."""
        return self._random.gamma(
            self._strength / self._discount + tables, self._discount
        )

    def draw_tables(self, customers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sample each dish's table count, given its customer count and new-table weight."""
        tables = np.minimum(customers, 1)
        is_large = customers > EXACT_CUSTOMERS
        tables[is_large] = self._draw_crowded(customers[is_large], weights[is_large])
        order = np.flatnonzero((customers > 1) & ~is_large)
        order = order[np.argsort(customers[order].astype(np.uint16), kind="stable")]
        for start, end in pairwise(run_offsets(customers[order])):
            dishes = order[start:end]
            candidate_counts = np.arange(1, customers[dishes[0]] + 1)
            log_probs = np.outer(candidate_counts, np.log(weights[dishes]))
            log_probs += self._log_stirling[
                candidate_counts[-1], candidate_counts, None
            ]
            cumulative = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
            thresholds = self._random.random(len(dishes)) * cumulative[-1]
            tables[dishes] = 1 + (cumulative < thresholds).sum(axis=0)
        return tables

    def _draw_crowded(self, customers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sample table counts for large customer counts using a binomial approximation.

        Seating arrangements have the generating function exp(weight * (1 - (1 - z)^d) / d). Its
        saddle point gives the mean number of tables beyond the first.
        """
        discount = self._discount
        low = np.full(len(customers), -700.0)
        high = np.zeros(len(customers))
        for _ in range(BISECTION_STEPS):
            log_gap = (low + high) / 2
            log_mean_customers = (
                np.log(-weights * np.expm1(log_gap)) + (discount - 1) * log_gap
            )
            too_many = log_mean_customers > np.log(customers)
            low = np.where(too_many, log_gap, low)
            high = np.where(too_many, high, log_gap)
        mean_tables = -weights / discount * np.expm1(discount * high)
        return 1 + self._random.binomial(
            customers - 1, np.minimum(mean_tables / customers, 1)
        )


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) by recurrence: customer c + 1 opens a table or joins one of t tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = log_stirling[1, 1] = 0
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        join_term = log_stirling[customers, tables] + np.log(
            customers - discount * tables
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            log_stirling[customers, tables - 1], join_term
        )
        log_stirling[customers + 1, customers + 1] = 0
    return log_stirling
