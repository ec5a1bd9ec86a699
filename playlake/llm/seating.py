"""Vectorized Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

The parent restaurant and the predictions depend on a seating arrangement only through the table count of each
dish. Given new-table weight x, the probability that a dish's c customers occupy t tables is proportional to
S(c, t) * x**t, where the generalized Stirling number S sums over all such arrangements (Teh, 2006). An
auxiliary gamma variable per restaurant sets its new-table weight and makes its dishes conditionally independent.

Each sample is determined by its RNG key and stream, so task retries produce identical results.
"""

import numpy as np

from playlake.llm.arrays import iter_equal_runs, splitmix64

# Above this customer count, the table count is approximately normally distributed.
_MAX_TABULATED_CUSTOMERS = 256
_BISECTION_ITERATIONS = 50


def derive_rng_keys(keys: np.ndarray, *stream: int) -> np.ndarray:
    """Derive RNG keys for ``stream`` whose samples are independent of every other stream."""
    for component in stream:
        keys = splitmix64(splitmix64(keys) + component + 1)
    return keys


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates using the Marsaglia-Tsang rejection method."""
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    attempt = 0
    while len(pending):
        shifted_shape = shapes[pending] + 2 / 3
        normal = _sample_normal(derive_rng_keys(keys[pending], attempt, 0))
        cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-30) ** 3
        samples[pending] = shifted_shape * cube
        log_accept_prob = normal**2 / 2 + shifted_shape * (1 - cube + np.log(cube))
        pending = pending[
            np.log(_sample_uniform(derive_rng_keys(keys[pending], attempt, 1)))
            >= log_accept_prob
        ]
        attempt += 1
    return np.maximum(samples * _sample_uniform(keys) ** (1 / shapes), 1e-100)


def sample_new_table_weights(
    table_counts: np.ndarray, discount: float, strength: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each restaurant's new-table weight, per unit of parent probability, given its table count."""
    return discount * sample_gamma(strength / discount + table_counts, keys)


def sample_table_counts(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count given its customer count and new-table weight."""
    table_counts = np.empty(len(keys), np.int64)
    use_approx = customer_counts > _MAX_TABULATED_CUSTOMERS
    table_counts[use_approx] = _sample_table_counts_approx(
        customer_counts[use_approx], weights[use_approx], discount, keys[use_approx]
    )
    order = np.flatnonzero(~use_approx)[
        np.argsort(customer_counts[~use_approx].astype(np.int16), kind="stable")
    ]
    log_stirling = np.zeros(1)
    for run in iter_equal_runs(customer_counts[order]):
        indices = order[run]
        while len(log_stirling) < customer_counts[indices[0]]:
            log_stirling = _next_log_stirling_row(log_stirling, discount)
        logits = log_stirling[:, None] + np.arange(len(log_stirling))[:, None] * np.log(
            weights[indices]
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[indices] = 1 + (
            cumulative[:-1] < cumulative[-1] * _sample_uniform(keys[indices])
        ).sum(axis=0)
    return table_counts


def _next_log_stirling_row(log_stirling: np.ndarray, discount: float) -> np.ndarray:
    """Compute log S(c + 1, 1..c + 1) from log S(c, 1..c) by summing the existing-table and new-table cases."""
    num_customers = len(log_stirling)
    log_existing_table = log_stirling + np.log(
        num_customers - discount * np.arange(1, num_customers + 1)
    )
    return np.logaddexp(
        np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
    )


def _sample_table_counts_approx(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The generating function of S describes a Poisson number of tables with independent sizes. Its argument,
    1 - gap, is found by bisection so that the expected number of customers equals ``customer_counts``.
    """
    low = np.full(len(keys), -600.0)
    high = np.zeros(len(keys))
    for _ in range(_BISECTION_ITERATIONS):
        log_gap = (low + high) / 2
        exceeds_target = np.log(-np.expm1(log_gap)) + (discount - 1) * log_gap > np.log(
            customer_counts / weights
        )
        low = np.where(exceeds_target, log_gap, low)
        high = np.where(exceeds_target, high, log_gap)
    mean = -np.expm1(discount * low) * weights / discount
    tail = (1 - discount) * np.expm1(-low)
    variance = np.maximum(mean - customer_counts / (1 + tail), 0)
    return np.clip(
        np.rint(mean + tail / (1 + tail) + np.sqrt(variance) * _sample_normal(keys)),
        1,
        customer_counts,
    )


def _sample_uniform(keys: np.ndarray) -> np.ndarray:
    return ((keys.view(np.uint64) >> 12) + 0.5) / 2**52


def _sample_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(keys))) * np.cos(
        2 * np.pi * _sample_uniform(derive_rng_keys(keys, 0))
    )
