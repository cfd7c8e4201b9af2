"""Test how many passes neural network training makes over a synthetic dataset."""

from unittest.mock import Mock

import numpy as np
import pytest

from laytime.models import layers, network
from laytime.models.base import to_task_params
from laytime.operators import blocks


@pytest.mark.parametrize(
    ("rate_patience", "averagings", "passes"), [(None, 1, 4), (None, 2, 7), (1, 1, 6)]
)
def test_evaluation_shares_a_pass_with_next_epoch_when_learning_rate_is_known(
    spark, monkeypatch, rate_patience, averagings, passes
):
    features = np.random.default_rng(0).normal(size=(200, 3)).astype(np.float32)
    layer_stack = (layers.Layer(4, 0.2),)
    shard = blocks.pack_features(features) | {
        "number": 0,
        "labels": np.uint8(features[:, 0] > 0),
        "held": features[:, 1] > 1,
    }
    settings = network.Network(
        layer_stack, 3, rate_patience=rate_patience, averagings=averagings
    )
    monkeypatch.setattr(network, "total", total_spy := Mock(wraps=blocks.total))
    model = settings._train(spark.sparkContext.parallelize([shard], 1), 3)
    assert total_spy.call_count == passes

    weights = layers.init_weights(layer_stack, 3, np.random.default_rng(settings.seed))
    state = np.concatenate([weights, np.zeros(2 * len(weights) + 1, np.float32)])
    for metrics, snapshot in zip(model.history, model.snapshots, strict=True):
        for round_index in range(averagings):
            sums = network._train_shard(
                to_task_params(settings),
                3,
                state,
                metrics.learning_rate,
                metrics.epoch,
                round_index,
                shard,
            )
            state = (sums[:-1] / sums[-1]).astype(np.float32)
        assert np.array_equal(snapshot, state[: len(weights)])
        assert metrics == network._build_epoch_metrics(
            metrics.epoch,
            metrics.learning_rate,
            network._evaluate_shard(layer_stack, snapshot, True, shard),
            0,
        )
