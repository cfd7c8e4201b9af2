"""Test the numerics of neural network training steps on synthetic data."""

import numpy as np
import pytest

from laytime.models import layers, network
from laytime.models.base import to_task_params
from laytime.operators.blocks import pack_features


def test_unused_weights_decay_to_zero_without_subnormals():
    rng = np.random.default_rng(0)
    layer_stack = (layers.Layer(4, penalty=0.01),)
    features = np.column_stack([rng.normal(size=(256, 2)), np.zeros(256)]).astype(
        np.float32
    )
    shard = pack_features(features) | {
        "number": 0,
        "labels": np.uint8(features[:, 0] > 0),
        "held": np.zeros(256, bool),
    }
    settings = to_task_params(network.Network(layer_stack, batch_size=2))
    weights = layers.init_weights(layer_stack, 3, rng)
    state = np.concatenate([weights, np.zeros(2 * len(weights) + 1, np.float32)])
    for epoch in range(1, 26):
        sums = network._train_shard(settings, 3, state, 0.01, epoch, 0, shard)
        state = (sums[:-1] / sums[-1]).astype(np.float32)
        assert np.abs(state[state != 0]).min() >= np.finfo(np.float32).smallest_normal
    first_layer_weights = layers.unflatten(state, layer_stack, 3)[0]["matrix"]
    assert first_layer_weights[0].any() and not first_layer_weights[2].any()


@pytest.mark.parametrize("dropout", [0.2, 0.3, 0.4])
def test_dropout_mask_from_raw_bits_matches_float_sampling(dropout):
    raw_rng = np.random.default_rng(3)
    float_rng = np.random.default_rng(3)
    for count in (64, 10_000, 7):
        expected = (float_rng.random(count, np.float32) >= dropout) / np.float32(
            1 - dropout
        )
        assert np.array_equal(
            layers.sample_dropout_mask(raw_rng, count, dropout), expected
        )


def test_training_state_is_cache_line_aligned():
    for values in np.arange(21, dtype=np.float32).reshape(3, 7):
        aligned_copy = network._copy_cache_aligned(values)
        assert (
            np.array_equal(aligned_copy, values) and aligned_copy.ctypes.data % 64 == 0
        )
