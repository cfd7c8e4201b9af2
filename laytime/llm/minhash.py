"""MinHash signatures, Bayesian pruning of candidate pairs, and exact Jaccard similarity.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Two sets match on each MinHash value
with a probability equal to their Jaccard similarity, so after ``m`` matches among ``n`` values a
uniform prior becomes Beta(m + 1, n - m + 1).
"""

import math
from itertools import accumulate

import numpy as np

from laytime.llm.text import Ragged, mix64

NUM_HASHES = 128
HASH_BYTES = 2
HASHES_PER_STEP = 32

_PRODUCT_CELLS = 1 << 22


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Compute ``NUM_HASHES`` 16-bit MinHash values for each set of 64-bit hashes. Sets must be non-empty.

    Truncated values occasionally collide, which can only retain a pair and never prune one.
    """
    multipliers = mix64(np.arange(1, NUM_HASHES + 1)).astype(np.uint32) | 1
    elements = sets.values.astype(np.uint32) | 1
    min_hashes = [
        np.minimum.reduceat(elements * multiplier, sets.offsets[:-1])
        for multiplier in multipliers
    ]
    return (np.stack(min_hashes, axis=1) >> 1).astype("<u2")


def binomial_lower_bound(trials: int, probability: float, tolerance: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) < tolerance`` for a binomial variable ``X``."""
    pmf = (
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(trials + 1)
    )
    return sum(cdf < tolerance for cdf in accumulate(pmf))


def choose_band_params(threshold: float, tolerance: float) -> tuple[int, int]:
    """Return the largest band width at which a pair at ``threshold`` still collides, and its minimum band matches."""
    for band_width in range(NUM_HASHES, 0, -1):
        if min_band_matches := binomial_lower_bound(
            NUM_HASHES // band_width, threshold**band_width, tolerance
        ):
            return band_width, min_band_matches
    raise ValueError(
        f"{NUM_HASHES} MinHash values cannot find a similarity of {threshold} within {tolerance}."
    )


def min_match_counts(threshold: float, tolerance: float) -> list[int]:
    """Return the fewest matches for ``P(similarity >= threshold) >= tolerance`` after each ``HASHES_PER_STEP`` values.

    The Beta posterior's tail above ``threshold`` equals the probability of at most ``m`` successes in ``n + 1`` trials.
    """
    hash_counts = range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP)
    return [
        min(n, binomial_lower_bound(n + 1, threshold, tolerance)) for n in hash_counts
    ]


def prune_candidates(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return a mask of the pairs in ``pair_mask`` that pass pruning. Each step compares only signatures still in a pair."""
    pair_mask, match_counts = pair_mask.copy(), np.zeros(pair_mask.shape, np.uint8)
    for step, min_count in enumerate(min_matches):
        rows = np.flatnonzero(pair_mask.any(axis=1))
        columns = np.flatnonzero(pair_mask.any(axis=0))
        if not len(rows):
            break
        hash_slice = slice(step * HASHES_PER_STEP, (step + 1) * HASHES_PER_STEP)
        left_hashes = np.ascontiguousarray(left[rows, hash_slice].T)
        right_hashes = np.ascontiguousarray(right[columns, hash_slice].T)
        match_counts[np.ix_(rows, columns)] += (
            left_hashes[:, :, None] == right_hashes[:, None, :]
        ).sum(axis=0, dtype=np.uint8)
        pair_mask &= match_counts >= min_count
    return pair_mask


def jaccard(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the non-empty sets of ``left`` and ``right``.

    Intersection sizes are a product of incidence matrices over the elements common to both sides, computed in chunks.
    """
    elements, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.values)])
    is_shared = (
        np.bincount(left_codes, minlength=len(elements))
        * np.bincount(right_codes, minlength=len(elements))
        > 0
    )
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    num_shared = int(is_shared.sum())
    chunk_size = max(1, min(num_shared, _PRODUCT_CELLS // (len(left) + len(right))))

    def build_incidence_chunk(sets: Ragged, column_indices: np.ndarray) -> np.ndarray:
        in_chunk = (column_indices >= 0) & (column_indices < chunk_size)
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[sets.owners()[in_chunk], column_indices[in_chunk]] = 1
        return incidence

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, num_shared, chunk_size):
        intersection_sizes += (
            build_incidence_chunk(left, columns[left_codes] - start)
            @ build_incidence_chunk(right, columns[right_codes] - start).T
        )
    return intersection_sizes / (left.sizes[:, None] + right.sizes - intersection_sizes)
