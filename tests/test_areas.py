"""Tests comparing multi-score ROC AUC with a rank-based reference on synthetic data."""

import numpy as np
import pytest

from laytime.models.layers import Layer, init_weights
from laytime.models.network import EpochMetrics, NetworkModel
from laytime.operators.areas import compute_auc_by_score
from tests.support import auc, make_encoded_df


@pytest.mark.parametrize("slice_rows", [100, 10_000])
def test_auc_is_exact_with_ties_regardless_of_slice_size(spark, slice_rows):
    rng = np.random.default_rng(0)
    scores = np.column_stack(
        [rng.random(600).round(8), rng.random(600).round(1), np.ones(600)]
    )
    labels = rng.random(600) < scores[:, 0]
    holdout_mask = np.arange(600) % 4 == 0
    df = make_encoded_df(spark, scores, labels).selectExpr(
        "*", "shipment_id % 4 = 0 AS held"
    )
    actual = {
        (row.place, row.held): row.auc
        for row in compute_auc_by_score(df, np.array, 3, slice_rows).collect()
    }
    split_masks = {True: holdout_mask, False: ~holdout_mask}
    expected = {
        (i, is_holdout): auc(labels[mask], scores[mask, i])
        for i in range(3)
        for is_holdout, mask in split_masks.items()
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_learning_curves_do_not_explode_rows_per_epoch(spark, capsys):
    rng = np.random.default_rng(0)
    layers = (Layer(4),)
    snapshots = tuple(init_weights(layers, 2, rng) for _ in range(3))
    history = tuple(EpochMetrics(epoch, 1.0, 1.0, 0.0, 0.001) for epoch in (1, 2, 3))
    train_df = make_encoded_df(spark, rng.normal(size=(20, 2)), np.arange(20) % 2)
    curves_df = NetworkModel(
        layers, snapshots[0], history, 1, snapshots
    ).learning_curves(train_df, train_df.where("delayed = 1"))
    curves_df.explain()
    assert "explode" not in capsys.readouterr().out
    actual = [
        (row.epoch, 0 <= row.train_auc <= 1, row.val_auc) for row in curves_df.collect()
    ]
    assert actual == [(1, True, None), (2, True, None), (3, True, None)]
