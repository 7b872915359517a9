"""Greedy k-means++ initialisation over the full dataset.

Sampling uses a seeded hash of each point's coordinates, so the initial centres are independent of
row order and partitioning. Each additional centre takes two passes, shared by all initialisations.
"""

import numpy as np

from riskloom.operators.matrix import DistributedMatrix

_CANDIDATES_PER_CENTRE = 3


def seed_centres(
    points: DistributedMatrix, k: int, n_init: int, seed: int
) -> np.ndarray:
    """Choose up to k distinct points per initialisation. A prefix is valid for a smaller k."""
    rng = np.random.default_rng(seed)
    centre_sets = np.empty((n_init, 0, points.width))
    for centre_index in range(k):
        salts = rng.integers(
            2**64, size=(n_init, _CANDIDATES_PER_CENTRE), dtype=np.uint64
        )
        samples = _sample_candidates(points, centre_sets, salts)
        if np.isinf(samples[..., 0]).any():
            break
        best_indices = (
            _compute_candidate_costs(points, centre_sets, samples[..., 1:]).argmin(
                axis=1
            )
            if centre_index
            else 0
        )
        centre_sets = np.concatenate(
            [centre_sets, samples[np.arange(n_init), best_indices, 1:][:, None]], axis=1
        )
    return centre_sets


def _sample_candidates(
    points: DistributedMatrix, centre_sets: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Sample a point per initialisation and salt, weighted by squared nearest-centre distance.

    The point with the smallest sampling key (an exponential variate divided by its weight) is
    selected. Each result holds that key followed by the point's coordinates.
    """

    def mix_bits(bits: np.ndarray) -> np.ndarray:
        # Constants from the SplitMix64 generator.
        bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return bits ^ bits >> np.uint64(31)

    def sample_block(block: np.ndarray) -> np.ndarray:
        samples = np.full((*salts.shape, 1 + block.shape[1]), np.inf)
        hashes = np.zeros(len(block), np.uint64)
        # Single precision keeps rounding noise in scaled features from changing a point's hash.
        for column in block.T.astype(np.float32) + np.float32(0):
            hashes = mix_bits(hashes + column.view(np.uint32))
        for init_index, centres in enumerate(centre_sets if len(block) else ()):
            sq_distances = [np.square(block - centre).sum(axis=1) for centre in centres]
            weights = (
                np.min(sq_distances, axis=0) if sq_distances else np.ones(len(block))
            )
            variates = -np.log(
                ((mix_bits(hashes + salts[init_index][:, None]) >> np.uint64(12)) + 0.5)
                / 2**52
            )
            keys = np.divide(
                variates, weights, out=np.full_like(variates, np.inf), where=weights > 0
            )
            samples[init_index] = np.column_stack(
                [keys.min(axis=1), block[keys.argmin(axis=1)]]
            )
        return samples

    return points.least_of_blocks(sample_block)


def _compute_candidate_costs(
    points: DistributedMatrix, centre_sets: np.ndarray, candidate_sets: np.ndarray
) -> np.ndarray:
    """Compute the k-means cost with each candidate added to its initialisation's centres."""

    def compute_block_costs(block: np.ndarray) -> np.ndarray:
        costs = []
        for centres, candidates in zip(centre_sets, candidate_sets):
            sq_distances = np.array(
                [
                    np.square(block - centre).sum(axis=1)
                    for centre in (*centres, *candidates)
                ]
            )
            min_sq_distances = sq_distances[: len(centres)].min(axis=0)
            costs.append(
                np.minimum(min_sq_distances, sq_distances[len(centres) :]).sum(axis=1)
            )
        return np.array(costs)

    return points.sum_blocks(compute_block_costs)
