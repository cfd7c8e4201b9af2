"""Test vectorized training across multiple shards on synthetic data."""

from unittest.mock import Mock

import numpy as np
import pytest

from laytime.models import catalog, layers, network
from laytime.models.base import to_task_params
from laytime.operators.blocks import pack_features

NETWORKS = catalog.BASELINE_NETWORKS | catalog.recall_networks((0.8, 1.3))


def make_shard(shard_id, train_row_count):
    features = (
        np.random.default_rng(shard_id)
        .normal(size=(train_row_count + 5, 3))
        .astype(np.float32)
    )
    metadata = {
        "number": shard_id,
        "labels": np.uint8(features[:, 0] > 0),
        "held": np.arange(len(features)) < 5,
    }
    return pack_features(features) | metadata


def train(settings, *shards):
    weights = layers.init_weights(settings.layers, 3, np.random.default_rng(0))
    state = np.concatenate([weights, np.zeros(2 * len(weights) + 1, np.float32)])
    return network._train_shard(
        to_task_params(settings), 3, state, 0.001, 1, 0, *shards
    )


@pytest.mark.parametrize("name", NETWORKS)
def test_grouped_training_matches_per_shard_training_for_uneven_shards(name):
    shards = [
        make_shard(*id_and_size)
        for id_and_size in enumerate((192, 191, 190, 0, 193, 1, 256))
    ]
    expected = sum(train(NETWORKS[name], shard) for shard in shards)
    np.testing.assert_allclose(train(NETWORKS[name], *shards), expected, rtol=1e-12)
    assert expected[-1] == 1_023


def test_equal_sized_batches_share_a_forward_pass(monkeypatch):
    monkeypatch.setattr(network, "forward", forward_spy := Mock(wraps=layers.forward))
    train(
        NETWORKS["small_network"], *(make_shard(shard_id, 128) for shard_id in range(4))
    )
    assert forward_spy.call_count == 2


def test_each_shard_is_assigned_to_one_group_of_bounded_size():
    groups = list(
        network._group_shards(
            64, 3, (make_shard(shard_id, 37 * shard_id) for shard_id in range(16))
        )
    )
    assert sorted(shard["number"] for group in groups for shard in group) == list(
        range(16)
    )
    assert max(map(len, groups)) == 3
