"""Tests comparing boosting on bundled features with reference histograms and tree traversal on synthetic data."""

import pickle
from unittest.mock import Mock

import numpy as np
import pytest

from laytime.models import boosting, bundles, gradients
from laytime.models.binning import NUM_BINS
from laytime.operators import blocks
from laytime.session import materialize


@pytest.mark.parametrize("numbers", [5, 6])
def test_bundled_histograms_match_unbundled_with_half_the_scans(numbers):
    rng = np.random.default_rng(0)
    indicators = [np.eye(size)[rng.integers(size, size=900)] for size in (2, 3, 4)]
    bins = np.column_stack(
        [np.zeros(900), rng.integers(NUM_BINS, size=(900, numbers)), *indicators]
    ).astype(np.uint8)
    cells = gradients.Cells.of(
        np.where(np.arange(NUM_BINS - 1) < bins.max(axis=0).clip(1)[:, None], 0, np.inf)
    )
    grad_hess, _ = gradients.compute_gradients_and_hessians(
        rng.integers(2, size=900), rng.normal(size=900), np.ones(900)
    )
    levels = [
        gradients.LevelState(grad_hess, rng.integers(num_nodes, size=900), num_nodes)
        for num_nodes in (1, 7, 64, 65)
    ]

    block = bundles.bundle_features(bins)
    cell_indices = gradients.build_cell_indices(bins, cells)
    actual = bundles.level_histograms(
        block["codes"], bundles.build_pattern_indicators(block, cells), levels
    )
    for level, histograms in zip(levels, actual, strict=True):
        assert np.array_equal(
            histograms, gradients.histograms(cells, cell_indices, *level)
        )
    assert len(block["codes"]) <= len(cell_indices) / 2 and np.array_equal(
        bundles.unbundle_bins(block), bins
    )


def test_row_routing_matches_reference_traversal():
    rng = np.random.default_rng(0)
    trees = gradients.init_trees(1, 9)
    trees["position"][0], trees["cut"][0] = rng.integers(6, size=511), rng.integers(
        NUM_BINS + 1, size=511
    )
    bins = rng.integers(NUM_BINS, size=(500, 6), dtype="u1")
    node_ids = np.zeros(500, int)
    for depth in range(9):
        node_ids = (
            2 * node_ids
            + 1
            + (
                bins[np.arange(500), trees["position"][0, node_ids]]
                > trees["cut"][0, node_ids]
            )
        )
        assert np.array_equal(
            gradients.route_to_depth(trees, 0, bins, depth + 1),
            node_ids + 1 - 2 ** (depth + 1),
        )


def test_large_bundled_and_small_unbundled_blocks_produce_same_trees(
    spark, monkeypatch
):
    features_expr = "array(rand(1), rand(2), rand(3), double(id % 3 = 0)) AS features"
    features_df = spark.range(80_000, numPartitions=2).selectExpr(
        "id AS shipment_id", features_expr
    )
    train_df = materialize(
        features_df.selectExpr(
            "*", "int(features[0] + features[3] > 2 * rand(4)) AS delayed"
        )
    )
    estimator = boosting.Boosting(trees=9, max_depth=3, subsample=0.8)
    monkeypatch.setattr("laytime.models.binning.shard_count", lambda *_: 2)
    monkeypatch.setattr(boosting, "_JOINED_ROWS", 3 * blocks.BLOCK_ROWS)
    bundled_trees = estimator.fit(train_df).trees
    monkeypatch.setattr(boosting, "_JOINED_ROWS", 1)
    monkeypatch.setattr(boosting, "_MIN_BUNDLED_ROWS", 80_000)
    assert all(
        np.array_equal(values, bundled_trees[name])
        for name, values in estimator.fit(train_df).trees.items()
    )


def test_row_weights_are_computed_once_per_pass_unless_subsampling(monkeypatch):
    rng = np.random.default_rng(0)
    cells = gradients.Cells.of(np.zeros((2, NUM_BINS - 1)))
    columns = {
        "keys": np.arange(50, dtype=np.uint64),
        "labels": rng.integers(2, size=50, dtype=np.uint8),
    }
    (block,) = boosting._coalesce_blocks(
        iter(
            [columns | {"bins": rng.integers(NUM_BINS, size=(50, 2), dtype=np.uint8)}]
        ),
        cells,
        3,
    )
    monkeypatch.setattr(
        boosting, "_weights", weights_spy := Mock(wraps=boosting._weights)
    )
    for subsample, expected_calls in ((1.0, 1), (0.8, 4)):
        weights_spy.reset_mock()
        pass_state = boosting._build_pass_state(
            3, boosting.Boosting(subsample=subsample), gradients.init_trees(4, 3), 0
        )
        list(
            boosting._compute_block_stats(
                (block, [0.0]), [pass_state], [gradients.init_trees(0, 3)], cells
            )
        )
        assert weights_spy.call_count == expected_calls


def test_bundling_reduces_size_and_round_trips_selected_features():
    rng = np.random.default_rng(0)
    indicators = 2 * np.eye(20)[rng.integers(20, size=20_000)]
    noncontiguous_bins = 3 * rng.integers(11, size=20_000)
    feature_indices = np.array([26, 0, 5, 5, 9])
    bins = np.column_stack(
        [rng.integers(NUM_BINS, size=(20_000, 6)), indicators, noncontiguous_bins]
    ).astype(np.uint8)
    block = bundles.bundle_features(bins)
    assert len(pickle.dumps(block)) < 0.6 * bins.nbytes and np.array_equal(
        bundles.unbundle_bins(block), bins
    )
    assert np.array_equal(
        bundles.unbundle_bins(block, feature_indices)[:, feature_indices],
        bins[:, feature_indices],
    )
