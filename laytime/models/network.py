"""Dense neural networks with data-parallel training by parameter averaging (McDonald et al., 2010).

Rows are hash-partitioned into shards by id. Each shard runs Adam on its own rows from the same initial
state, and the results are averaged, weighted by row count. Shards are defined independently of Spark tasks,
so the model does not depend on the cluster size. Spark ML's multilayer perceptron is not used because it
lacks ReLU, dropout, normalization and early stopping, which these models require.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cache, partial
from itertools import batched, groupby, zip_longest
from types import SimpleNamespace
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from laytime.models.base import to_task_params, sigmoid, compute_train_stats
from laytime.models.layers import (
    Layer,
    backward,
    build_fused_predictor,
    forward,
    init_weights,
    predict_logits,
    unflatten,
    compute_l2_penalty,
)
from laytime.operators.areas import DECIMALS, compute_auc_by_score
from laytime.operators.blocks import (
    Block,
    cached_blocks,
    pack_features,
    expand,
    matrix,
    map_feature_batches,
    pack_groups,
    shard_count,
    total,
)
from laytime.operators.splits import SEED
from laytime.sources.documents import read_arrays, read_json, write_arrays, write_json
from laytime.sources.tables import create_small_table

_MIN_IMPROVEMENT = 1e-4
# Adam's beta1, beta2 and epsilon (which prevents division by zero).
_MOMENTUM_DECAY = 0.9
_SQUARES_DECAY = 0.999
_EPSILON = 1e-7
# Negligible in any sum, but large enough that its square is still a normal float32.
_FLUSH_TO_ZERO_THRESHOLD = 2.0**-60
_CACHE_LINE_BYTES = 64
# Maximum shards per stack, maximum total weights per stack, and number of stacks whose shards are sorted together.
_STACKED_SHARDS = 6
_STACKED_WEIGHTS = 250_000
_SORTED_STACKS = 2


class EpochMetrics(NamedTuple):
    """End-of-epoch metrics and the learning rate used. Losses include the L2 penalty."""

    epoch: int
    train_loss: float | None
    val_loss: float
    val_recall: float
    learning_rate: float


@dataclass(frozen=True)
class Network:
    """Hyperparameters for a network with a sigmoid output.

    Training stops ``patience`` epochs after the best validation loss or recall and restores that
    epoch's weights. The learning rate halves when the loss plateaus for ``rate_patience`` epochs.
    Each shard holds up to about ``shard_rows`` training rows, and shards are averaged ``averagings`` times
    per epoch: by default at least once every 128 steps, regardless of dataset size.
    The training loss is informational only; disabling ``track_train_loss`` omits it and saves a pass.
    """

    layers: tuple[Layer, ...]
    max_epochs: int = 100
    monitor: Literal["loss", "recall"] = "loss"
    patience: int = 15
    learning_rate: float = 1e-3
    rate_patience: int | None = 5
    min_rate: float = 1e-7
    batch_size: int = 64
    shard_rows: int = 8_192
    averagings: int = 1
    class_weights: tuple[float, float] = (1.0, 1.0)
    seed: int = SEED
    track_train_loss: bool = True

    def fit(
        self, train_df: DataFrame, validation_df: DataFrame | None = None
    ) -> "NetworkModel":
        """Fit on ``train_df``, holding out 20% for early stopping if ``validation_df`` is not given."""
        columns = (f"xxhash64(shipment_id, {self.seed}) AS key", "delayed", "features")
        if validation_df is None:
            df = train_df.selectExpr(
                *columns,
                f"pmod(xxhash64(shipment_id, {self.seed}, 'held'), 5) = 0 AS held",
            )
        else:
            df = train_df.selectExpr(*columns, "false AS held").union(
                validation_df.selectExpr(*columns, "true")
            )
        stats = compute_train_stats(train_df)
        num_shards = max(2, math.ceil(stats.rows / self.shard_rows))
        sharded_df = df.selectExpr("*", f"int(pmod(key, {num_shards})) AS shard")
        sharded_df = sharded_df.repartitionById(
            min(num_shards, shard_count(train_df.sparkSession, stats.rows, 1)), "shard"
        )
        with cached_blocks(pack_groups(sharded_df, "shard", _pack)) as blocks:
            return self._train(blocks, stats.width)

    def _train(self, blocks: RDD, width: int) -> "NetworkModel":
        weights = init_weights(self.layers, width, np.random.default_rng(self.seed))
        # State layout: weights, Adam's first and second moments, step count.
        state = np.concatenate([weights, np.zeros(2 * len(weights) + 1, np.float32)])
        history: list[EpochMetrics] = []
        snapshots, best_epoch, precomputed = [], 0, {}
        train_fn = partial(_train_shard, to_task_params(self), width)
        max_stack_size = max(1, _STACKED_WEIGHTS // len(weights))
        stacks = blocks.mapPartitions(
            partial(
                _group_shards, self.batch_size, min(max_stack_size, _STACKED_SHARDS)
            )
        )

        def run_pass(*funcs: Callable) -> np.ndarray:
            return total(
                stacks.map(
                    lambda shards: np.concatenate(
                        [func(*shards).ravel() for func in funcs]
                    )
                )
            )

        while len(history) < (
            last_epoch := min(self.max_epochs, best_epoch + self.patience)
        ):
            epoch, rate = len(history) + 1, self.rate_after(history)
            for round_args in [(rate, epoch, part) for part in range(self.averagings)]:
                weighted_sum = (
                    precomputed.pop(round_args)
                    if round_args in precomputed
                    else run_pass(partial(train_fn, state, *round_args))
                )
                if weighted_sum[-1]:
                    state = (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
            snapshots.append(state[: len(weights)].copy())
            eval_fn = partial(
                _evaluate_shards, self.layers, state, self.track_train_loss
            )
            round_args = (rate, epoch + 1, 0)
            # Start the next epoch in the same pass if even worst-case metrics would not stop training or lower the rate.
            if (
                epoch < last_epoch
                and self.rate_after(
                    [*history, EpochMetrics(epoch, None, math.inf, 0.0, rate)]
                )
                == rate
            ):
                eval_sums, precomputed[round_args] = np.split(
                    run_pass(eval_fn, partial(train_fn, state, *round_args)),
                    [-len(weighted_sum)],
                )
            else:
                eval_sums = run_pass(eval_fn)
            penalty = compute_l2_penalty(
                self.layers, unflatten(snapshots[-1], self.layers, width)
            )
            metrics = _build_epoch_metrics(
                epoch, rate, eval_sums.reshape(3, 2, 2), penalty
            )
            history.append(
                metrics if self.track_train_loss else metrics._replace(train_loss=None)
            )
            best_epoch = self.best_epoch(history)
        return NetworkModel(
            self.layers,
            snapshots[best_epoch - 1],
            tuple(history),
            best_epoch,
            tuple(snapshots),
        )

    def best_epoch(self, history: list[EpochMetrics]) -> int:
        """Return the best epoch number so far, choosing the earliest on ties."""
        return min(
            history,
            key=lambda metrics: (
                metrics.val_loss if self.monitor == "loss" else -metrics.val_recall
            ),
        ).epoch

    def rate_after(self, history: list[EpochMetrics]) -> float:
        """Return the learning rate for the epoch that follows ``history``."""
        rate = self.learning_rate
        best_loss = math.inf
        plateau_epochs = 0
        for metrics in history:
            best_loss, plateau_epochs = (
                (metrics.val_loss, 0)
                if metrics.val_loss < best_loss - _MIN_IMPROVEMENT
                else (best_loss, plateau_epochs + 1)
            )
            if plateau_epochs == self.rate_patience:
                rate = max(self.min_rate, rate / 2)
                plateau_epochs = 0
        return rate


@dataclass(frozen=True)
class NetworkModel:
    """A fitted network with the best epoch's weights and the training history.

    ``snapshots`` holds the weights after every epoch and is not saved.
    """

    layers: tuple[Layer, ...]
    weights: np.ndarray
    history: tuple[EpochMetrics, ...]
    best_epoch: int
    snapshots: tuple[np.ndarray, ...] = ()

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``probability`` column without a shuffle."""
        return rows.withColumn(
            "probability",
            map_feature_batches(
                partial(_predict_probabilities, self.layers, self.weights)
            ),
        )

    def learning_curves(
        self, train_df: DataFrame, validation_df: DataFrame
    ) -> DataFrame:
        """Return the training history with exact ROC AUCs per epoch. Requires a freshly fitted model."""
        layers, snapshots = self.layers, self.snapshots

        def predict_by_epoch(features: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    _predict_probabilities(layers, weights, features)
                    for weights in snapshots
                ]
            )

        df = train_df.selectExpr("delayed", "features", "false AS held").union(
            validation_df.selectExpr("delayed", "features", "true")
        )
        auc_df = (
            compute_auc_by_score(df, predict_by_epoch, len(snapshots))
            .groupBy(expr("place + 1 AS epoch"))
            .agg(
                expr("max(IF(held, NULL, auc)) AS train_auc"),
                expr("max(IF(held, auc, NULL)) AS val_auc"),
            )
        )
        schema = "epoch int, train_loss double, val_loss double, val_recall double, learning_rate double"
        curves_df = create_small_table(
            train_df.sparkSession, self.history, schema
        ).join(auc_df, "epoch")
        metric_cols = (
            "train_loss",
            "val_loss",
            "train_auc",
            "val_auc",
            "learning_rate",
        )
        return curves_df.selectExpr(
            "epoch", *metric_cols, f"epoch = {self.best_epoch} AS is_best"
        ).orderBy("epoch")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``."""
        write_arrays(spark, f"{folder}/weights.npz", {"weights": self.weights})
        document = {
            "layers": [asdict(layer) for layer in self.layers],
            "history": [epoch._asdict() for epoch in self.history],
            "best_epoch": self.best_epoch,
        }
        write_json(spark, f"{folder}/network.json", document)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NetworkModel":
        """Load a saved model from ``folder``."""
        document = read_json(spark, f"{folder}/network.json")
        return cls(
            tuple(Layer(**layer) for layer in document["layers"]),
            read_arrays(spark, f"{folder}/weights.npz")["weights"],
            tuple(
                EpochMetrics(*map(epoch.get, EpochMetrics._fields))
                for epoch in document["history"]
            ),
            document["best_epoch"],
        )


def _predict_probabilities(
    layers: tuple[Layer, ...], flat: np.ndarray, features: np.ndarray
) -> np.ndarray:
    logits = build_fused_predictor(
        layers, unflatten(flat.astype(np.float64), layers, features.shape[1])
    )(features)
    # Round because the low-order bits of a matrix product depend on the row's position in the batch.
    return sigmoid(logits).round(DECIMALS)


def _pack(shard: pa.Table) -> Block:
    shard = shard.sort_by("key")
    return {
        "number": shard["shard"][0].as_py(),
        **pack_features(matrix(shard["features"]).astype(np.float32)),
        "labels": shard["delayed"].to_numpy().astype(np.uint8),
        "held": shard["held"].to_numpy(),
    }


def _group_shards(
    batch_size: int, most: int, shards: Iterator[Block]
) -> Iterator[tuple[Block, ...]]:
    """Group a partition's shards into balanced stacks of up to ``most`` with similar batch size schedules."""

    def count_largest_batches(shard: Block) -> int:
        batch_sizes = _compute_batch_sizes(np.count_nonzero(~shard["held"]), batch_size)
        return batch_sizes.count(max(batch_sizes, default=0))

    for chunk in batched(shards, most * _SORTED_STACKS):
        yield from batched(
            sorted(chunk, key=count_largest_batches),
            math.ceil(len(chunk) / math.ceil(len(chunk) / most)),
        )


def _compute_batch_sizes(rows: int, batch_size: int) -> list[int]:
    """Split the row count evenly into as few batches as possible and return their sizes, largest first."""
    num_batches = math.ceil(rows / batch_size)
    return [(rows + i) // num_batches for i in reversed(range(num_batches))]


def _train_shard(
    network: SimpleNamespace,
    width: int,
    start: np.ndarray,
    rate: float,
    epoch: int,
    part: int,
    *shards: Block,
) -> np.ndarray:
    """Train each shard for one averaging round and return the sum of ``[*state, 1] * rows_trained``.

    Shards are stacked and stepped together because, on small batches, the overhead of a NumPy call is
    comparable to the computation itself.
    """
    features, labels, batch_sizes, dropout_rngs = _batches(
        network, width, epoch, part, shards
    )
    sample_weights = np.float32(network.class_weights)[labels]
    labels = labels.astype(np.float32)
    num_weights = len(start) // 3
    step_count = float(start[-1])
    buffers = _copy_cache_aligned(
        np.zeros(
            (4, len(shards), num_weights + -num_weights % _CACHE_LINE_BYTES),
            start.dtype,
        )
    )
    buffers[:3, :, :num_weights] = start[:-1].reshape(3, 1, -1)
    buffers_by_shard = list(zip(*buffers))
    scratch = _copy_cache_aligned(buffers[-1, 0])
    get_views = cache(
        lambda low, high: [
            unflatten(buffers[i, low:high], network.layers, width) for i in (0, -1)
        ]
    )
    for step, step_sizes in enumerate(batch_sizes.T.tolist()):
        step_count, high = step_count + 1, 0
        bias_corrected_rate = (
            rate
            * math.sqrt(1 - _SQUARES_DECAY**step_count)
            / (1 - _MOMENTUM_DECAY**step_count)
        )
        for size, group in groupby(step_sizes):
            low, high = high, high + len(list(group))
            if not size:
                continue
            batch, (weights, gradients) = np.s_[low:high, step, :size], get_views(
                low, high
            )
            logits, tape = forward(
                network.layers, weights, features[batch], dropout_rngs[low:high]
            )
            grad_logits = (
                (sigmoid(logits) - labels[batch]) * sample_weights[batch] / size
            )
            backward(network.layers, weights, tape, grad_logits, gradients)
            for shard_buffers in buffers_by_shard[low:high]:
                _adam_step(*shard_buffers, bias_corrected_rate, scratch)
    _flush_to_zero(*buffers[:3])
    counters = np.float32(
        [(float(start[-1]) + np.count_nonzero(sizes), 1) for sizes in batch_sizes]
    )
    return (
        np.hstack([*buffers[:3, :, :num_weights], counters])
        * batch_sizes.sum(axis=1, dtype=float)[:, None]
    ).sum(axis=0)


def _batches(
    network: SimpleNamespace,
    width: int,
    epoch: int,
    part: int,
    shards: tuple[Block, ...],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.random.Generator]]:
    """Return padded features, padded labels and batch sizes by shard and step, plus each shard's dropout RNG."""
    rngs = [
        np.random.default_rng([network.seed, epoch, shard["number"]])
        for shard in shards
    ]
    shuffled_indices = [
        rng.permutation(np.flatnonzero(~shard["held"]))[part :: network.averagings]
        for rng, shard in zip(rngs, shards)
    ]
    sizes_by_step = zip_longest(
        *(
            _compute_batch_sizes(len(indices), network.batch_size)
            for indices in shuffled_indices
        ),
        fillvalue=0,
    )
    batch_sizes = np.array(list(sizes_by_step), np.intp).reshape(-1, len(shards)).T
    valid_mask = np.arange(batch_sizes.max(initial=0)) < batch_sizes[..., None]
    features = np.empty((*valid_mask.shape, width), np.float32)
    labels = np.zeros(valid_mask.shape, np.uint8)
    for i, (shard, indices) in enumerate(zip(shards, shuffled_indices)):
        features[i][valid_mask[i]], labels[i][valid_mask[i]] = (
            expand(shard, indices),
            shard["labels"][indices],
        )
    return (
        features,
        labels,
        batch_sizes,
        [rng.spawn(network.averagings)[part] for rng in rngs],
    )


def _copy_cache_aligned(values: np.ndarray) -> np.ndarray:
    """Return a cache-aligned copy, so that SIMD instructions do not straddle cache lines."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][: values.nbytes]
        .view(values.dtype)
        .reshape(values.shape)
    )
    aligned[:] = values
    return aligned


def _flush_to_zero(flat: np.ndarray, momentum: np.ndarray, squares: np.ndarray) -> None:
    """Zero out negligible values in place, such as the L2-decayed weights of a dead unit.

    They would otherwise become subnormal floats, which are many times slower to multiply.
    """
    for values, threshold in (
        (flat, _FLUSH_TO_ZERO_THRESHOLD),
        (momentum, _FLUSH_TO_ZERO_THRESHOLD),
        (squares, _FLUSH_TO_ZERO_THRESHOLD**2),
    ):
        values[np.abs(values) < threshold] = 0


def _adam_step(
    flat: np.ndarray,
    momentum: np.ndarray,
    squares: np.ndarray,
    gradient: np.ndarray,
    rate: float,
    scratch: np.ndarray,
) -> None:
    """Update the weights and Adam moments in place without allocating. ``gradient`` is overwritten."""
    np.subtract(gradient, momentum, out=scratch)
    momentum += np.multiply(scratch, 1 - _MOMENTUM_DECAY, out=scratch)
    np.subtract(np.square(gradient, out=gradient), squares, out=gradient)
    squares += np.multiply(gradient, 1 - _SQUARES_DECAY, out=gradient)
    np.add(np.sqrt(squares, out=scratch), _EPSILON, out=scratch)
    flat -= np.divide(np.multiply(momentum, rate, out=gradient), scratch, out=scratch)


def _evaluate_shard(
    layers: tuple[Layer, ...], flat: np.ndarray, with_train: bool, shard: Block
) -> np.ndarray:
    """Return the row count, predicted positives (probability > 0.5) and total loss by holdout flag and class."""
    indices = np.flatnonzero(shard["held"] | with_train)
    features = expand(shard, indices)
    labels = shard["labels"][indices]
    is_holdout = shard["held"][indices]
    logits = predict_logits(
        layers, unflatten(flat, layers, features.shape[1]), features
    )
    group_ids = 2 * is_holdout.astype(np.intp) + labels
    losses = np.logaddexp(0, logits) - labels * logits
    return np.array(
        [np.bincount(group_ids, values, 4) for values in (None, logits > 0, losses)]
    ).reshape(3, 2, 2)


def _evaluate_shards(
    layers: tuple[Layer, ...], flat: np.ndarray, with_train: bool, *shards: Block
) -> np.ndarray:
    return sum(_evaluate_shard(layers, flat, with_train, shard) for shard in shards)


def _build_epoch_metrics(
    number: int, rate: float, sums: np.ndarray, penalty: float
) -> EpochMetrics:
    row_counts, predicted_positives, losses = sums
    train_loss, val_loss = (
        losses.sum(axis=1) / np.maximum(1, row_counts.sum(axis=1)) + penalty
    )
    return EpochMetrics(
        number,
        float(train_loss),
        float(val_loss),
        float(predicted_positives[1, 1] / max(1, row_counts[1, 1])),
        rate,
    )
