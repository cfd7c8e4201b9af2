"""Tests that fused-weight scoring matches the unfused forward pass, using synthetic data."""

import numpy as np
import pytest

from laytime.models import catalog, layers

LAYER_STACKS = [
    network.layers
    for network in (
        catalog.BASELINE_NETWORKS | catalog.recall_networks((1.0, 1.0))
    ).values()
]
RESIDUAL_LAYERS = (
    layers.Layer(5, residual=True),
    layers.Layer(5, normalize="before", residual=True),
)


@pytest.mark.parametrize("stack", [*LAYER_STACKS, RESIDUAL_LAYERS, ()])
def test_fused_predictor_matches_forward_pass_logits(stack):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(301, 5))
    flat_weights = layers.init_weights(stack, 5, rng)
    weights = layers.unflatten(
        flat_weights + rng.uniform(-0.2, 0.2, len(flat_weights)), stack, 5
    )
    expected, _ = layers.forward(stack, weights, features)
    assert layers.build_fused_predictor(stack, weights)(features) == pytest.approx(
        expected, abs=1e-12
    )
