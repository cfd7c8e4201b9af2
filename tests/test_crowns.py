"""Tests for the histograms emitted while growing a forest's upper tree levels, using synthetic data."""

import numpy as np
import pytest

from laytime.models import crowns, forest, gini
from laytime.operators import blocks
from tests.support import make_encoded_df


def test_emits_one_histogram_per_partition_regardless_of_block_count(
    spark, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(200, 4))
    train_df = make_encoded_df(spark, features, features.sum(axis=1) > 0)
    estimator = forest.Forest(trees=3, max_depth=3)
    expected = sorted(estimator.fit(train_df).score(train_df).collect())
    histograms_per_partition = []

    def finish_totals_spy(partials, keys, finish):
        histograms_per_partition.append(partials.count() / partials.getNumPartitions())
        return blocks.finish_totals(partials, keys, finish)

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 10)
    monkeypatch.setattr(forest, "finish_totals", finish_totals_spy)
    assert sorted(
        estimator.fit(train_df).score(train_df).collect()
    ) == expected and set(histograms_per_partition) == {1}


@pytest.mark.parametrize("own_rows", [1, 100])
def test_bitset_histograms_match_tree_traversal(monkeypatch, own_rows):
    rng = np.random.default_rng(0)
    bins_per_feature = np.array([32, 2, 9, 2, 5])
    bins = rng.integers(bins_per_feature, size=(1_001, 5)).astype(np.uint8)
    labels = rng.integers(2, size=1_001, dtype=np.uint8)
    weights = rng.integers(4, size=(3, 1_001), dtype=np.uint8)
    valid_bin_mask = np.arange(32) < bins_per_feature[:, None]
    row_blocks = [
        {"rows": indices, "bins": bins[indices], "labels": labels[indices]}
        for indices in np.array_split(np.arange(1_001), 15)
    ]
    monkeypatch.setattr(crowns, "MIN_OWN_ROWS", own_rows)
    monkeypatch.setattr(crowns, "MAX_TALLIED_ROWS", 250)

    def check_and_find_splits(nodes, open_nodes, candidates):
        expected = np.zeros((len(nodes), 5, 32, 2))
        for root, tree_weights in enumerate(weights):
            leaf_ids = gini.walk(nodes, bins, root)
            np.add.at(
                expected,
                (leaf_ids[:, None], np.arange(5), bins, labels[:, None]),
                tree_weights[:, None],
            )
        expected = expected[open_nodes[:, None], candidates]
        paths = crowns.Paths.to(nodes, open_nodes)
        actual = crowns.build_block_histograms(
            row_blocks,
            paths,
            candidates,
            bins_per_feature,
            lambda block, root: weights[root, block["rows"]],
        )
        assert np.array_equal(actual, expected[valid_bin_mask[candidates]])
        return gini.find_best_cuts(split_params, expected, candidates, rng)

    split_params = gini.SplitParams(5, 2, 8, 2, 1, True)
    class_counts = np.array(
        [np.bincount(labels, tree_weights) for tree_weights in weights]
    )
    assert (
        gini.grow_trees(
            split_params,
            class_counts,
            0,
            rng,
            check_and_find_splits,
            2**12,
            hand_over=20,
        )["depth"].max()
        == 8
    )
