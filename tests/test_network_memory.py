"""Test the memory usage of neural network tasks on synthetic data."""

import tracemalloc

import numpy as np
import pytest

from laytime.models import layers, network
from laytime.models.base import sigmoid


def test_scoring_does_not_materialize_all_hidden_activations():
    rng = np.random.default_rng(0)
    layer_stack = (layers.Layer(256, normalize="after"), layers.Layer(8))
    features = rng.normal(size=(10_000, 5))
    weights = layers.init_weights(layer_stack, 5, rng)
    tracemalloc.start()
    probabilities = network._predict_probabilities(layer_stack, weights, features)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    full_batch_logits, _ = layers.forward(
        layer_stack, layers.unflatten(weights.astype(float), layer_stack, 5), features
    )
    assert probabilities == pytest.approx(sigmoid(full_batch_logits), abs=1e-8)
    assert peak_bytes < 10_000 * 256 * 8 / 4
