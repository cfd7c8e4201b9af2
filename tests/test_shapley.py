"""Test lookup-table Shapley values against the brute-force definition on synthetic trees."""

from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pytest

from laytime.models import gradients, shapley
from laytime.models.binning import NUM_BINS

FEATURE_GROUP_IDS = np.array([0, 1, 2, 2])
ROWS = np.random.default_rng(1).integers(NUM_BINS, size=(4, 4), dtype="u1")


def make_synthetic_trees(tree_count, depth):
    rng = np.random.default_rng(0)
    trees = gradients.init_trees(tree_count, depth)
    for name, low, high in (
        ("position", 0, 4),
        ("cut", 0, NUM_BINS),
        ("value", -9, 9),
        ("rows", 1, 50),
    ):
        trees[name][:] = rng.integers(low, high, trees[name].shape)
    return trees


def expected_margin(trees, row, coalition, node=0, leaves=None):
    leaves = np.arange(trees["value"].shape[1]) if leaves is None else leaves
    if len(leaves) == 1:
        return trees["value"][0, leaves[0]]
    feature = trees["position"][0, node]
    child_leaves = np.split(leaves, 2)
    right_weight = (
        trees["rows"][0, child_leaves[1]].sum() / trees["rows"][0, leaves].sum()
    )
    right_weight = (
        float(row[feature] > trees["cut"][0, node])
        if FEATURE_GROUP_IDS[feature] in coalition
        else right_weight
    )
    left, right = (
        expected_margin(trees, row, coalition, 2 * node + side, leaf_ids)
        for side, leaf_ids in enumerate(child_leaves, 1)
    )
    return left + right_weight * (right - left)


@pytest.mark.parametrize("depth", [1, 2, 3, 7, 8])
def test_shapley_values_equal_mean_marginal_contributions(depth):
    trees = make_synthetic_trees(1, depth)
    expected = np.zeros((len(ROWS), 3))
    for row, contributions in zip(ROWS, expected):
        for order in permutations(range(3)):
            contributions[list(order)] += (
                np.diff(
                    [expected_margin(trees, row, order[:size]) for size in range(4)]
                )
                / 6
            )
    assert shapley.build_explainer(trees, FEATURE_GROUP_IDS, 3)(ROWS) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(("room", "made"), [(2**20, 3), (0, 6)])
def test_lookup_tables_are_cached_across_batches_within_memory_limit(
    monkeypatch, room, made
):
    monkeypatch.setattr(shapley, "_KEPT_BYTES", room)
    monkeypatch.setattr(shapley, "_tables", tables_spy := Mock(wraps=shapley._tables))
    explain = shapley.build_explainer(make_synthetic_trees(3, 4), FEATURE_GROUP_IDS, 3)
    assert (
        np.array_equal(explain(ROWS), explain(ROWS)) and tables_spy.call_count == made
    )
