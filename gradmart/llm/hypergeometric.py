"""Sample the number of rows each sender transfers to each receiver in a uniformly random permutation.

This communication matrix has fixed row and column sums, and its entries are hypergeometric (Gustedt, "Randomized
Permutations in a Coarse Grained Parallel Environment", 2003). It is never materialized: the senders are recursively
bisected with a generator seeded per split, so each sender can sample its own row and all rows remain consistent.
"""

import numpy as np

# NumPy's hypergeometric sampler requires both `ngood` and `nbad` to be below this limit.
NUMPY_LIMIT = 10**9


def sample_transfer_counts(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, sender: int, seed: int
) -> np.ndarray:
    """Sample the row counts from `sender` to each receiver, given the total rows of every sender and receiver."""
    low = 0
    high = len(sender_sizes)
    counts = np.asarray(receiver_sizes, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = sample_multivariate_hypergeometric(
            counts,
            int(sender_sizes[low:middle].sum()),
            np.random.default_rng([seed, low, high]),
        )
        low, high, counts = (
            (low, middle, left_counts)
            if sender < middle
            else (middle, high, counts - left_counts)
        )
    return counts


def sample_multivariate_hypergeometric(
    category_sizes: np.ndarray, draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-category counts for `draws` items taken without replacement, by bisecting the categories."""
    levels = [
        np.pad(
            category_sizes,
            (0, (1 << (len(category_sizes) - 1).bit_length()) - len(category_sizes)),
        )
    ]
    while len(levels[-1]) > 1:
        levels.append(levels[-1][0::2] + levels[-1][1::2])
    counts = np.array([draws], np.int64)
    for level in reversed(levels[:-1]):
        left_counts = _sample_hypergeometric(level[0::2], level[1::2], counts, rng)
        counts = np.column_stack([left_counts, counts - left_counts]).ravel()
    return counts[: len(category_sizes)]


def _sample_hypergeometric(
    ngood: np.ndarray, nbad: np.ndarray, draws: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    samples = np.zeros(len(draws), np.int64)
    within_limit = np.maximum(ngood, nbad) < NUMPY_LIMIT
    samples[within_limit] = rng.hypergeometric(
        ngood[within_limit], nbad[within_limit], draws[within_limit]
    )
    for i in np.flatnonzero(~within_limit):
        samples[i] = _sample_by_inversion(
            int(ngood[i]), int(nbad[i]), int(draws[i]), rng
        )
    return samples


def _sample_by_inversion(
    ngood: int, nbad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample by inverse transform, dropping tails that Hoeffding's bound shows are negligible in double precision."""
    mean = draws * ngood // (ngood + nbad)
    radius = int(5 * min(ngood, nbad, draws) ** 0.5) + 2
    outcomes = np.arange(
        max(0, draws - nbad, mean - radius), min(ngood, draws, mean + radius) + 1
    )
    k = outcomes[:-1].astype(float)
    log_ratios = np.log((ngood - k) * (draws - k) / ((k + 1) * (nbad - draws + k + 1)))
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(outcomes, p=weights / weights.sum()))
