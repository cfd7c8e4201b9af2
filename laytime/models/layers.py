"""Forward and backward passes of a small dense network on one mini-batch. Weights are views of one flat vector.

Several replicas of a network can run a training step at once, each on its own mini-batch. Weights and activations
then have a leading replica axis, and every replica has its own random generator.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np

_NORM_EPSILON = 1e-3
_NORM_MOMENTUM = 0.9
_ROWS_AT_ONCE, _LANES = 256, 16
_ONES = np.ones((2, _ROWS_AT_ONCE), np.float32)

Weights = list[dict[str, np.ndarray]]
RandomGenerators = np.random.Generator | list[np.random.Generator]


@dataclass(frozen=True)
class Layer:
    """A dense hidden layer with ReLU activation.

    ``normalize`` places batch normalization before or after the ReLU, ``penalty`` is the L2
    regularization coefficient, and ``residual`` adds the layer's input to its output before dropout.
    """

    units: int
    dropout: float = 0.0
    normalize: Literal["before", "after"] | None = None
    penalty: float = 0.0
    residual: bool = False


def _get_weight_shapes(
    layers: Sequence[Layer], input_dim: int
) -> list[dict[str, tuple[int, ...]]]:
    shapes = []
    for layer in (*layers, Layer(1)):
        vector_names = (
            ("bias", "gain", "shift", "mean", "variance")
            if layer.normalize
            else ("bias",)
        )
        shapes.append(
            {"matrix": (input_dim, layer.units)}
            | dict.fromkeys(vector_names, (layer.units,))
        )
        input_dim = layer.units
    return shapes


def unflatten(flat: np.ndarray, layers: Sequence[Layer], input_dim: int) -> Weights:
    """Split ``flat`` into named parameter views per layer. The last entry is the output layer."""
    weights, start = [], 0
    for shapes in _get_weight_shapes(layers, input_dim):
        weights.append({})
        for name, shape in shapes.items():
            stop = start + math.prod(shape)
            view_shape = shape if flat.ndim == 1 else (len(flat), -1, shape[-1])
            weights[-1][name], start = flat[..., start:stop].reshape(view_shape), stop
    return weights


def init_weights(
    layers: Sequence[Layer], input_dim: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize a flat weight vector with Glorot-uniform matrices, zero biases and identity batch normalization."""
    num_params = sum(
        math.prod(shape)
        for shapes in _get_weight_shapes(layers, input_dim)
        for shape in shapes.values()
    )
    flat = np.zeros(num_params, np.float32)
    for params in unflatten(flat, layers, input_dim):
        params["matrix"][:] = rng.uniform(-1, 1, params["matrix"].shape) * np.sqrt(
            6 / sum(params["matrix"].shape)
        )
        if "gain" in params:
            params["gain"][:] = params["variance"][:] = 1
    return flat


def compute_l2_penalty(layers: Sequence[Layer], weights: Weights) -> float:
    """Return the L2 regularization term of the loss."""
    squared_norms = (
        float(np.square(params["matrix"], dtype=float).sum()) for params in weights
    )
    return sum(
        layer.penalty * squared_norm
        for layer, squared_norm in zip(layers, squared_norms)
    )


def forward(
    layers: Sequence[Layer],
    weights: Weights,
    values: np.ndarray,
    rng: RandomGenerators | None = None,
) -> tuple[np.ndarray, list[dict[str, np.ndarray]]]:
    """Compute each row's logit. Passing ``rng`` enables training mode and records a tape for ``backward``."""
    tape = []
    for layer, params in zip(layers, weights):
        cache = {"input": values}
        values = values @ params["matrix"]
        values += params["bias"]
        if layer.normalize == "before":
            values = _batch_norm_forward(
                values, params, cache, training=rng is not None
            )
        if rng is None:
            np.maximum(values, np.zeros(values.shape, values.dtype), out=values)
        else:
            # When dropout directly follows the ReLU, fuse them into one mask for the forward and backward passes.
            fuse_dropout = (
                layer.dropout and layer.normalize != "after" and not layer.residual
            )
            active = (values > 0).ravel()
            mask = (
                sample_dropout_mask(rng, active.size, layer.dropout, active)
                if fuse_dropout
                else np.float32(active)
            )
            cache["active"] = mask.reshape(values.shape)
            values *= cache["active"]
        if layer.normalize == "after":
            values = _batch_norm_forward(
                values, params, cache, training=rng is not None
            )
        if layer.residual:
            values += cache["input"]
        if rng is not None:
            if layer.dropout and not fuse_dropout:
                cache["kept"] = sample_dropout_mask(
                    rng, values.size, layer.dropout
                ).reshape(values.shape)
                values *= cache["kept"]
            tape.append(cache)
    tape.append({"input": values})
    return (values @ weights[-1]["matrix"] + weights[-1]["bias"])[..., 0], tape


def sample_dropout_mask(
    rng: RandomGenerators, size: int, dropout: float, active: np.ndarray | None = None
) -> np.ndarray:
    """Sample an inverted dropout mask: 0 where dropped or not ``active``, and ``1 / (1 - dropout)`` elsewhere.

    Random draws are compared as raw bits, without converting them to floats.
    """
    generators = rng if isinstance(rng, list) else [rng]
    threshold = math.ceil(np.float32(dropout) * 2**24) << 8
    keep_mask = np.empty(size, bool)
    replica_size = size // len(generators)
    for generator, replica_mask in zip(generators, keep_mask.reshape(-1, replica_size)):
        np.greater_equal(
            generator.bit_generator.random_raw(-(-replica_size // 2)).view(np.uint32)[
                :replica_size
            ],
            threshold,
            out=replica_mask,
        )
    if active is not None:
        keep_mask &= active
    scaled_mask = keep_mask.astype(np.float32)
    scaled_mask *= 1 / np.float32(1 - dropout)
    return scaled_mask


def predict_logits(
    layers: Sequence[Layer], weights: Weights, values: np.ndarray
) -> np.ndarray:
    """Predict each row's logit, in small batches to keep the hidden activations in the CPU cache."""
    logits = np.empty(len(values))
    for start in range(0, len(values), _ROWS_AT_ONCE):
        batch_slice = slice(start, start + _ROWS_AT_ONCE)
        logits[batch_slice], _ = forward(layers, weights, values[batch_slice])
    return logits


def build_fused_predictor(
    layers: Sequence[Layer], weights: Weights
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an equivalent of ``predict_logits`` that uses one matmul and one element-wise maximum per layer.

    Biases and batch normalization are constant after training. Each layer's true activations equal ``scale``
    times the computed ones plus ``offset``, and both terms are folded into the next layer's weights.
    """
    fused_layers = []
    scale = np.ones(len(weights[0]["matrix"]))
    offset = np.zeros(len(weights[0]["matrix"]))
    for layer, params in zip(layers, weights):
        matrix, bias = (
            scale[:, None] * params["matrix"],
            offset @ params["matrix"] + params["bias"],
        )
        gain, shift = np.ones(layer.units), bias
        if layer.normalize:
            gain = params["gain"] / np.sqrt(params["variance"] + _NORM_EPSILON)
            shift = (bias - params["mean"]) * gain + params["shift"]
        if layer.normalize == "before":
            matrix, bias, gain = matrix * gain, shift, np.ones(layer.units)
        fused_layers.append(
            (
                matrix,
                np.tile(-bias, (_ROWS_AT_ONCE, 1)),
                (gain, scale) if layer.residual else None,
            )
        )
        scale, offset = (
            (np.ones(layer.units), shift + offset) if layer.residual else (gain, shift)
        )
    output_weights = weights[-1]["matrix"][:, 0]
    coefficients = scale * output_weights
    intercept = offset @ output_weights + weights[-1]["bias"][0]

    def predict(features: np.ndarray) -> np.ndarray:
        logits = np.empty(len(features))
        for start in range(0, len(features), _ROWS_AT_ONCE):
            values = features[start : start + _ROWS_AT_ONCE]
            for matrix, relu_thresholds, residual_scales in fused_layers:
                inputs, values = values, values @ matrix
                np.maximum(values, relu_thresholds[: len(values)], out=values)
                if residual_scales:
                    values *= residual_scales[0]
                    values += inputs * residual_scales[1]
            logits[start : start + _ROWS_AT_ONCE] = values @ coefficients
        return logits + intercept

    return predict


def backward(
    layers: Sequence[Layer],
    weights: Weights,
    tape: list[dict[str, np.ndarray]],
    grad_output: np.ndarray,
    gradients: Weights,
) -> None:
    """Backpropagate ``grad_output``, the loss gradient for each logit, into ``gradients``, including L2 terms."""
    _compute_dense_gradients(grad_output[..., None], tape[-1], gradients[-1])
    grad_output = grad_output[..., None] * weights[-1]["matrix"].mT
    for layer, params, cache, param_grads in reversed(
        list(zip(layers, weights, tape, gradients))
    ):
        if "kept" in cache:
            grad_output *= cache["kept"]
        grad_residual = grad_output.copy() if layer.residual else None
        if layer.normalize == "after":
            _batch_norm_backward(grad_output, params, cache, param_grads)
        grad_output *= cache["active"]
        if layer.normalize == "before":
            _batch_norm_backward(grad_output, params, cache, param_grads)
        _compute_dense_gradients(grad_output, cache, param_grads)
        if layer.penalty:
            param_grads["matrix"] += 2 * layer.penalty * params["matrix"]
        # The gradient with respect to the input features is not needed, so skip it for the first layer.
        if params is not weights[0]:
            grad_output = grad_output @ params["matrix"].mT
            if layer.residual:
                grad_output += grad_residual


def _compute_dense_gradients(
    grad_output: np.ndarray, cache: dict, param_grads: dict
) -> None:
    np.matmul(cache["input"].mT, grad_output, out=param_grads["matrix"])
    param_grads["bias"][:] = _sum_columns(grad_output)


def _sum_columns(values: np.ndarray) -> np.ndarray:
    """Sum each column, using a faster matmul where possible. Two rows of ones preserve the summation order."""
    if values.ndim == 2 or values.shape[1] > _ROWS_AT_ONCE or values.shape[2] % _LANES:
        return np.add.reduce(values, axis=-2, keepdims=values.ndim > 2)
    return (_ONES[:, : values.shape[1]] @ values)[:, :1]


def _batch_norm_forward(
    values: np.ndarray, params: dict, cache: dict, training: bool
) -> np.ndarray:
    """Apply batch normalization, overwriting ``values``."""
    mean = _sum_columns(values) / values.shape[-2] if training else params["mean"]
    variance = params["variance"]
    values -= mean
    if training:
        variance = _sum_columns(np.square(values)) / values.shape[-2]
        params["mean"] += (1 - _NORM_MOMENTUM) * (mean - params["mean"])
        params["variance"] += (1 - _NORM_MOMENTUM) * (variance - params["variance"])
    cache["inverse_std"] = 1 / np.sqrt(variance + _NORM_EPSILON)
    cache["standard"] = np.multiply(values, cache["inverse_std"], out=values)
    scaled = np.multiply(values, params["gain"], out=None if training else values)
    return np.add(scaled, params["shift"], out=scaled)


def _batch_norm_backward(
    grad_output: np.ndarray, params: dict, cache: dict, param_grads: dict
) -> None:
    """Backpropagate through batch normalization, overwriting ``grad_output`` with the input gradient."""
    correction = grad_output * cache["standard"]
    param_grads["shift"][:], param_grads["gain"][:] = _sum_columns(
        grad_output
    ), _sum_columns(correction)
    np.multiply(cache["standard"], param_grads["gain"], out=correction)
    correction += param_grads["shift"]
    correction /= grad_output.shape[-2]
    grad_output -= correction
    grad_output *= params["gain"] * cache["inverse_std"]
