"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Prediction depends on the seating only through the table count of each dish. Given one auxiliary
gamma variable per restaurant, the dishes are conditionally independent, so all customers of a
dish can be resampled in one step: ``c`` customers occupy ``t`` tables with probability
proportional to ``S(c, t) * weight ** t``, where ``S`` are the generalised Stirling numbers for
the discount (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

import math
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, run_length_encode

# A dish with more customers is split into chunks ("rooms") that share the new-table weight. This
# bounds the cost per dish, and forces at most one table per chunk.
ROOM_CAPACITY = 256
_DISH_BATCH_SIZE = 4096

# The grid from which the discount and strength are sampled, under a uniform prior.
DISCOUNTS = np.linspace(0.02, 0.98, 25)
STRENGTHS = np.logspace(-1, 6, 29)


class Smoothing(NamedTuple):
    """The two parameters of a Pitman-Yor process."""

    discount: float = 0.75
    strength: float = 1.0

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the predictive probability of a dish for a restaurant's next customer."""
        new_table_mass = self.strength + self.discount * total_tables
        dish_mass = customers - self.discount * tables + new_table_mass * parent_prob
        return dish_mass / (self.strength + total_customers)

    def new_table_weight(self, total_tables, rng: np.random.Generator):
        """Sample each restaurant's auxiliary variable, scaled to give the new-table weight."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)


def log_stirling(discount: float) -> np.ndarray:
    """Return the log generalised Stirling numbers, indexed by [customers, tables]."""
    stirling = np.full((ROOM_CAPACITY + 1, ROOM_CAPACITY + 1), -np.inf)
    stirling[1, 1] = 0
    for n_customers in range(1, ROOM_CAPACITY):
        previous_row = stirling[n_customers, 1 : n_customers + 1]
        existing_table_term = previous_row + np.log(
            n_customers - discount * np.arange(1, n_customers + 1)
        )
        stirling[n_customers + 1, 1 : n_customers + 2] = np.logaddexp(
            np.r_[existing_table_term, -np.inf], np.r_[-np.inf, previous_row]
        )
    return stirling


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample each dish's table count. Also return a histogram of chunks by [customers, tables]."""
    stirling = log_stirling(discount)
    tables, histogram = np.zeros(len(customers), np.int64), np.zeros(
        stirling.shape, np.int64
    )

    def sample_chunks(dishes: np.ndarray, size: int, chunk_counts: np.ndarray) -> None:
        choices = np.arange(1, size + 1)
        for start in range(0, len(dishes), _DISH_BATCH_SIZE):
            batch = dishes[start : start + _DISH_BATCH_SIZE]
            chunk_weights = np.maximum(
                weights[batch] * size / customers[batch], np.finfo(float).tiny
            )
            scores = stirling[size, choices] + np.outer(np.log(chunk_weights), choices)
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            samples = rng.multinomial(
                chunk_counts[batch], scores / scores.sum(axis=1, keepdims=True)
            )
            tables[batch] += samples @ choices
            histogram[size, choices] += samples.sum(axis=0)

    full_chunks, remainders = np.divmod(customers, ROOM_CAPACITY)
    sample_chunks(np.flatnonzero(full_chunks), ROOM_CAPACITY, full_chunks)
    tables += remainders == 1
    size_order = np.argsort(remainders.astype(np.int16), kind="stable")
    ones = np.ones_like(remainders)
    sizes, lengths = run_length_encode(remainders[size_order])
    for size, dishes in zip(
        sizes, np.split(size_order, lengths_to_offsets(lengths)[1:-1])
    ):
        if size > 1:
            sample_chunks(dishes, size, ones)
    return tables, histogram


def restaurant_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log-likelihood contribution of restaurant totals for each [discount, strength]."""
    table_term = _sum_log_rising_factorials(STRENGTHS / DISCOUNTS[:, None], tables)
    return (
        table_term
        + tables.sum() * np.log(DISCOUNTS)[:, None]
        - _sum_log_rising_factorials(STRENGTHS, customers)
    )


def sample_smoothing(
    log_likelihood: np.ndarray, histogram: np.ndarray, rng: np.random.Generator
) -> Smoothing:
    """Sample from the posterior, given all restaurants' log likelihood and chunk histogram."""
    observed = histogram > 0
    chunk_term = np.array(
        [
            log_stirling(discount)[observed] @ histogram[observed]
            for discount in DISCOUNTS
        ]
    )
    perturbed = (
        log_likelihood + chunk_term[:, None] + rng.gumbel(size=log_likelihood.shape)
    )
    row, column = np.unravel_index(perturbed.argmax(), perturbed.shape)
    return Smoothing(float(DISCOUNTS[row]), float(STRENGTHS[column]))


def _sum_log_rising_factorials(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each base, sum log(base * (base + 1) * ... * (base + count - 1)) over the counts."""
    distinct, frequencies = run_length_encode(np.sort(counts))
    sums = [
        (_log_gamma(base + distinct) - _log_gamma(base)) @ frequencies
        for base in bases.flat
    ]
    return np.reshape(sums, bases.shape)


def _log_gamma(values):
    """Approximate log-gamma with Stirling's series, shifted by six for eight-digit accuracy."""
    shifted = values + 6
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    correction = math.prod(values + step for step in range(6))
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + series
        + np.log(math.sqrt(math.tau) / correction)
    )
