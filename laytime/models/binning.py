"""Feature binning and deterministic per-row random numbers, shared by the tree models."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laytime.models.base import TrainStats
from laytime.operators.blocks import Block, matrix, pack_batches, shard_count
from laytime.operators.quantiles import compute_array_order_statistics
from laytime.session import materialize

NUM_BINS = 32
_MIN_SHARD_ROWS = 16_000


def fit_cut_points(train_df: DataFrame, size: TrainStats) -> np.ndarray:
    """Compute ascending cut points for each feature, padded with infinity.

    The cut points are approximate quantiles over all rows, accurate to within half a bin.
    """

    def get_quantile_ranks(count: int, _: int) -> set[int]:
        return {step * (count - 1) // NUM_BINS for step in range(1, NUM_BINS)}

    cuts = np.full((size.width, NUM_BINS - 1), np.inf)
    for feature_index, stats in enumerate(
        compute_array_order_statistics(
            train_df, "features", size.width, get_quantile_ranks, 0.5 / NUM_BINS
        )
    ):
        # A cut at the maximum splits nothing. If a slot is free, give the minimum its own bin, however rare it is.
        cut_points = set(stats.ranked.values()) - {stats.maximum}
        if len(cut_points) < NUM_BINS - 1:
            cut_points.add(stats.minimum or 0.0)
        cuts[feature_index, : len(cut_points)] = sorted(cut_points)
    return cuts


def to_bins(features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's cut points strictly below it."""
    bins = np.empty(features.shape[::-1], np.uint8)
    for feature_index, (values, edges) in enumerate(
        zip(np.ascontiguousarray(features.T), cuts)
    ):
        np.sum(
            values > edges[edges < np.inf, None],
            axis=0,
            dtype=np.uint8,
            out=bins[feature_index],
        )
    return np.ascontiguousarray(bins.T)


def build_binned_table(
    rows: DataFrame,
    row_count: int,
    cuts: np.ndarray,
    seed: int,
    transform_blocks: Callable[[Iterator], Iterator] = iter,
) -> DataFrame:
    """Bin encoded rows and materialize them as an evenly partitioned table of packed blocks, reusable across fits."""
    keyed_df = rows.selectExpr(
        f"xxhash64(shipment_id, {seed}) AS key", "delayed", "features"
    )
    partitioned_df = keyed_df.repartition(
        shard_count(rows.sparkSession, row_count, _MIN_SHARD_ROWS), "key"
    )
    return materialize(
        pack_batches(
            partitioned_df, lambda batch: _pack_bins(batch, cuts), transform_blocks
        )
    )


def _pack_bins(batch: pa.RecordBatch, cuts: np.ndarray) -> Block:
    """Convert an Arrow batch to a block of sampling keys, labels and binned features."""
    return {
        "keys": batch["key"].to_numpy().view(np.uint64),
        "labels": batch["delayed"].to_numpy().astype(np.uint8),
        "bins": to_bins(matrix(batch["features"]), cuts),
    }


def uniform_draws(keys: np.ndarray, tree: int) -> np.ndarray:
    """Return a uniform pseudorandom number in [0, 1) per row, determined only by the row key and tree index."""
    # The increment, multipliers and shifts come from the SplitMix64 generator.
    mixed = keys + np.uint64(0x9E3779B97F4A7C15 * (int(tree) + 1) % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    mixed >>= 11
    return mixed.view(np.int64) * 2.0**-53
