"""Test per-epoch neural network metrics on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest

from laytime.models import layers, network
from laytime.operators.blocks import pack_features
from tests.support import make_encoded_df

LAYER_STACK = (layers.Layer(8, dropout=0.2, normalize="after"),)
FEATURES = np.random.default_rng(0).normal(size=(300, 4))


def test_only_validation_rows_are_scored_when_train_loss_is_not_tracked():
    shard = pack_features(FEATURES) | {
        "labels": np.ones(300, np.uint8),
        "held": np.arange(300) < 60,
    }
    counts, _, _ = network._evaluate_shard(
        LAYER_STACK,
        layers.init_weights(LAYER_STACK, 4, np.random.default_rng(0)),
        False,
        shard,
    )
    assert counts.tolist() == [[0, 0], [0, 60]]


def test_train_loss_tracking_does_not_affect_training(spark):
    train_df = make_encoded_df(spark, FEATURES, FEATURES.sum(axis=1) > 0).coalesce(2)
    settings = network.Network(LAYER_STACK, 3)
    tracked = settings.fit(train_df)
    untracked = replace(settings, track_train_loss=False).fit(train_df)
    assert np.array_equal(tracked.weights, untracked.weights)
    for baseline, actual in zip(tracked.history, untracked.history, strict=True):
        assert (
            baseline.train_loss > 0
            and actual.train_loss is None
            and actual.val_loss == pytest.approx(baseline.val_loss)
        )
