"""Exact TreeSHAP values for boosted trees (Lundberg et al., 2020), computed with small lookup tables.

A split on a feature outside the coalition sends a row down both branches, weighted by their training row counts.
A leaf's contribution to a row's SHAP values therefore depends only on which splits on its path the row satisfies.
These few patterns are precomputed once for all batches in a task. Four adjacent leaves form a *leaf group*, and
each row costs one lookup per leaf group and distinct feature on that group's paths.
"""

import math
from collections.abc import Callable

import numpy as np

from laytime.models.base import take_unchecked
from laytime.models.gradients import Trees

# Accumulate in fixed point (multiples of 1 / _FIXED_POINT_SCALE) so a row's sums do not depend on batching.
_FIXED_POINT_SCALE = 2.0**40
# Cache size limit. Lookup tables that do not fit are rebuilt for each batch.
_KEPT_BYTES = 32 * 2**20


def compute_expected_margin(trees: Trees) -> float:
    """Return the trees' expected contribution to the margin when no features are known."""
    leaf_counts = trees["rows"]
    return float(
        (
            trees["value"]
            * leaf_counts
            / np.maximum(1, leaf_counts.sum(axis=1, keepdims=True))
        ).sum()
    )


def build_explainer(
    trees: Trees, owners: np.ndarray, num_features: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes one SHAP value per input feature for each binned row.

    ``owners`` maps encoded columns to input features. Columns of the same feature are masked together.
    """
    table_cache = {}

    def compute_contributions(bins: np.ndarray) -> np.ndarray:
        totals = np.zeros((num_features, len(bins)), np.int64)
        columns = np.ascontiguousarray(bins.T)
        remaining_bytes = _KEPT_BYTES
        for tree_id, (position, cut, value, rows) in enumerate(
            zip(*map(trees.get, ("position", "cut", "value", "rows")))
        ):
            keys, tables = table_cache.get(tree_id) or _build_contribution_tables(
                owners[position], value, rows, num_features
            )
            if (remaining_bytes := remaining_bytes - tables.nbytes) >= 0:
                table_cache[tree_id] = keys, tables
            for leaf_group, patterns in enumerate(
                _encode_path_patterns(columns[position] > cut[:, None])
            ):
                group_slice = slice(
                    *keys.searchsorted(
                        (leaf_group * num_features, (leaf_group + 1) * num_features)
                    )
                )
                patterns = np.intp(patterns)
                for key, table in zip(keys[group_slice].tolist(), tables[group_slice]):
                    totals[key % num_features] += take_unchecked(table, patterns)
        return totals.T / _FIXED_POINT_SCALE

    return compute_contributions


def _encode_path_patterns(goes_right: np.ndarray) -> np.ndarray:
    """Return the lookup table index for each leaf group and row.

    The index has one bit per level down to the group's root split, set where the row deviates from the path to that
    split's left child. Two more bits encode the branch taken at each child. A stump uses only the first of those.
    """
    depth = len(goes_right).bit_length()
    deviations = goes_right[:1].astype(np.min_scalar_type(2 * len(goes_right) + 1))
    if depth == 1:
        return 2 * deviations
    for level in range(1, depth - 1):
        child_deviations = np.stack([deviations, deviations ^ 1], axis=1).reshape(
            2**level, -1
        )
        deviations = (
            2 * child_deviations + goes_right[2**level - 1 : 2 ** (level + 1) - 1]
        )
    last_level = goes_right[len(goes_right) // 2 :].view(np.uint8)
    return 4 * deviations + 2 * last_level[0::2] + last_level[1::2]


def _build_contribution_tables(
    owners: np.ndarray, value: np.ndarray, rows: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``leaf_group * num_features + feature`` keys and each key's contributions by path pattern."""
    depth = len(owners).bit_length()
    patterns = np.arange(2 * len(value))
    level, split = np.indices((depth, len(value) // 2)).reshape(2, -1)
    side = split[:, None] & 1
    cell_indices = 2 * (patterns >> 2 ^ side) + (patterns >> 1 - side & 1)
    contributions = np.take_along_axis(
        _tables(owners, value, rows).reshape(len(split), -1), cell_indices, axis=1
    )
    keys = (
        split // 2 * num_features + owners[2**level - 1 + (split >> depth - 1 - level)]
    )
    order = keys.argsort()
    keys, key_starts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(contributions[order], key_starts)


def _tables(owners: np.ndarray, value: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return, by level and cell, each sibling leaf pair's contribution to the feature first split on at that level.

    A cell index is the pair's parent split index followed by one bit per level, set where a row deviates from the
    path to the left leaf. Shapley weights equal the coalition probabilities when each feature joins with the same
    probability p, drawn uniformly from [0, 1]. The probability of reaching a leaf is a polynomial in p, so
    Gauss-Legendre quadrature integrates it exactly.
    """
    leaves = np.arange(len(value))
    levels = np.arange(len(owners).bit_length())
    heights = len(levels) - levels
    cover = np.array(
        [
            np.repeat(rows.reshape(-1, 2**height).sum(axis=1), 2**height)
            for height in (*heights, 0)
        ]
    )
    cover_fractions = cover[1:] / np.maximum(1, cover[:-1])
    split_features = owners[2 ** levels[:, None] - 1 + (leaves >> heights[:, None])]
    # Merge repeated splits on a feature into its first level on the path; its later levels have no effect.
    first_level_mask = (split_features[:, None] == split_features).argmax(
        axis=0
    ) == levels[:, None, None]
    zero_fractions = np.where(first_level_mask, cover_fractions, 1).prod(axis=1)[
        ..., None
    ]
    one_fractions = (first_level_mask << (heights - 1)[:, None]).sum(axis=1)[
        ..., None
    ] & leaves == 0

    path_weights = np.zeros(one_fractions.shape)
    for point, weight in zip(
        *np.polynomial.legendre.leggauss(math.ceil(len(levels) / 2))
    ):
        factors = zero_fractions + (one_fractions - zero_fractions) * (point + 1) / 2
        path_weights += (
            weight / 2 * factors.prod(axis=0) / np.where(factors > 0, factors, 1)
        )
    leaf_contributions = np.rint(
        _FIXED_POINT_SCALE
        * value[:, None]
        * (one_fractions - zero_fractions)
        * path_weights
    ).astype(np.int64)
    return (
        leaf_contributions[:, 0::2] + leaf_contributions[:, 1::2][..., leaves ^ 1]
    ).reshape(len(levels), -1)
