"""Deterministic hash-based sampling that is independent of partitioning and row order."""

import math

import numpy as np

from courtcast.schemas import GAME_KEY

RANDOM_SEED = 888
# A game and its mirrored row share this hash, so they are always sampled together.
GAME_HASH = f"xxhash64({RANDOM_SEED}, {', '.join(GAME_KEY)})"

# SplitMix64 generator constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_POISSON_BITS = 12
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(2**_POISSON_BITS) + 0.5) / 2**_POISSON_BITS,
).astype(np.uint8)


def bootstrap_counts(game_hashes: np.ndarray, tree_index: int) -> np.ndarray:
    """Return each game's count in a tree's bootstrap sample, drawn from a Poisson distribution with mean 1."""
    return _POISSON_QUANTILES.take(
        (_random_at(game_hashes, tree_index) >> np.uint64(64 - _POISSON_BITS)).view(
            np.int64
        )
    )


def in_sample(game_hashes: np.ndarray, tree_index: int, fraction: float) -> np.ndarray:
    """Return a boolean mask of a tree's training sample, including each game with probability `fraction`."""
    return _random_at(game_hashes, tree_index) <= np.uint64(
        math.ceil(fraction * 2**64) - 1
    )


def sample_predictors(
    tree_index: int, paths: np.ndarray, predictor_count: int, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` predictor indices without replacement for each node, identified by its path."""
    seeds = _random_at(_random_at(paths, RANDOM_SEED), tree_index)
    return _random_at(
        seeds[:, None] + np.arange(predictor_count, dtype=np.uint64), 0
    ).argsort(axis=1)[:, :sample_size]


def _random_at(seeds: np.ndarray, position: int) -> np.ndarray:
    """Return the value at `position` in each seed's SplitMix64 sequence."""
    values = seeds.view(np.uint64) + np.uint64((position + 1) * _GOLDEN_GAMMA % 2**64)
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
