"""Tests that gradient boosting histograms match directly computed sums, using synthetic data."""

import numpy as np

from laytime.models import gradients


def test_tree_pairs_share_one_pass_and_match_per_tree_histograms(monkeypatch):
    rng = np.random.default_rng(0)
    cells = gradients.Cells.of(np.zeros((5, 3)))
    cell_indices = gradients.build_cell_indices(
        rng.integers(4, size=(900, 5), dtype="u1"), cells
    )
    labels = rng.integers(2, size=900)
    levels = []
    for num_nodes in (16, 7, 4, 2, 1):
        entries, _ = gradients.compute_gradients_and_hessians(
            labels, rng.normal(size=900), np.ones(900)
        )
        levels.append(
            gradients.LevelState(entries, rng.integers(num_nodes, size=900), num_nodes)
        )
    calls = []
    original_histograms = gradients.histograms
    monkeypatch.setattr(
        gradients,
        "histograms",
        lambda *args: calls.append(args) or original_histograms(*args),
    )
    for level, actual in zip(
        levels, gradients.level_histograms(cells, cell_indices, levels), strict=True
    ):
        assert np.array_equal(actual, original_histograms(cells, cell_indices, *level))
    assert len(calls) == 3
