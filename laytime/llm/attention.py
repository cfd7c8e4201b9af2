"""Gated-attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a list of feature vectors with a single label. Each vector ``x`` is encoded as ``h = tanh(Ex + b)``
and gets the attention weight ``softmax(w . (tanh(Vh) * sigmoid(Uh)))`` within its bag. A logistic output layer
scores the attention-weighted mean of the encodings.
"""

from typing import NamedTuple

import numpy as np

from laytime.llm.text import Ragged

Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_weights(input_dim: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. The output layer starts at zero, so an untrained network scores 0.5."""
    return {
        "encoder": rng.normal(0, 0.1 / np.sqrt(input_dim), (input_dim, hidden)),
        "encoder_bias": np.zeros(hidden),
        "content": rng.normal(0, 1 / np.sqrt(hidden), (hidden, hidden)),
        "gate": rng.normal(0, 1 / np.sqrt(hidden), (hidden, hidden)),
        "attention": np.zeros(hidden),
        "output": np.zeros(hidden),
        "output_bias": np.zeros(1),
    }


def forward(weights: Weights, bags: Ragged) -> Activations:
    """Run the forward pass and return every layer's activations. Each bag must contain at least one vector."""
    starts, sizes = bags.offsets[:-1], bags.sizes
    encoded = np.tanh(bags.values @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    attention = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(weights: Weights, bags: Ragged, labels: np.ndarray) -> Weights:
    """Compute the gradient of the bags' mean log loss with respect to every weight."""
    encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    bag_indices = bags.owners()
    d_logits = (scores - labels) / len(labels)
    d_pooled = np.outer(d_logits, weights["output"])[bag_indices]
    d_energy = attention * ((encoded - pooled[bag_indices]) * d_pooled).sum(axis=1)
    d_product = np.outer(d_energy, weights["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoder = d_encoded * (1 - encoded**2)
    return {
        "encoder": bags.values.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_energy,
        "output": pooled.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


def train(
    bags: Ragged,
    labels: np.ndarray,
    *,
    hidden: int,
    steps: int,
    batch: int,
    rate: float,
    decay: float,
    seed: int
) -> Weights:
    """Train with AdamW on random mini-batches of bags, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(bags.values.shape[1], hidden, rng)
    exp_avg = {name: np.zeros_like(values) for name, values in weights.items()}
    exp_avg_sq = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=batch)
        for name, grad in compute_gradients(
            weights, bags.take(batch_indices), labels[batch_indices]
        ).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (grad**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= (
                rate * (1 - step / (steps + 1)) * (update + decay * weights[name])
            )
    return weights
