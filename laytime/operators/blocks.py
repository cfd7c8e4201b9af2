"""Rows stored as NumPy blocks on the executors, for iterative training.

Each pass is a few array operations per block followed by a sum. Passes run on an RDD because training
takes hundreds of them, and RDDs avoid query planning and support tree aggregation.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_ROWS = 16_384
MAX_SHARD_ROWS = 2_000_000
_FAN_IN = 16

Block = dict[str, Any]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``matrix``."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def pack_features(features: np.ndarray, is_flag: np.ndarray | None = None) -> Block:
    """Compress a matrix losslessly by bit-packing its 0/1 columns, or the subset of them marked by ``is_flag``."""
    if is_flag is None:
        is_flag = ((features == 0) | (features == 1)).all(axis=0)
    flags = np.packbits(features == 1, axis=1)
    return {
        "is_flag": is_flag,
        "flags": flags,
        "numbers": features.compress(~is_flag, axis=1),
    }


def expand(block: Block, rows: np.ndarray | None = None) -> np.ndarray:
    """Unpack a ``pack_features`` block to the original matrix, optionally only at the row indices in ``rows``."""
    is_flag = block["is_flag"]
    flags = block["flags"]
    numeric_values = block["numbers"]
    if rows is not None:
        flags = flags.take(rows, axis=0)
        numeric_values = numeric_values.take(rows, axis=0)
    features = (
        np.unpackbits(flags)
        .reshape(len(flags), 8 * flags.shape[1])[:, : len(is_flag)]
        .astype(numeric_values.dtype)
    )
    # Adjacent columns are copied together, which is much faster than copying by a mask.
    for start, stop in np.flatnonzero(
        np.diff(np.concatenate([[True], is_flag, [True]]))
    ).reshape(-1, 2):
        features[:, start:stop], numeric_values = (
            numeric_values[:, : stop - start],
            numeric_values[:, stop - start :],
        )
    return features


def map_feature_batches(
    batch_fn: Callable[[np.ndarray], np.ndarray], kind: str = "double"
) -> Column:
    """Apply ``batch_fn`` to each batch of ``features`` as an Arrow UDF returning a scalar or a list per row."""

    def apply_to_batch(features: pa.Array) -> pa.Array:
        result = batch_fn(matrix(features))
        return pa.array(result) if result.ndim == 1 else to_list_array(result)

    # Marked nondeterministic so that Catalyst never copies the UDF into a filter and evaluates it twice.
    return arrow_udf(apply_to_batch, kind).asNondeterministic()("features")


def shard_count(spark: SparkSession, row_count: int, min_shard_rows: int) -> int:
    """Return the number of shards: one per core, adjusted to avoid tiny or oversized shards, and at least two."""
    target_shards = min(
        spark.sparkContext.defaultParallelism, row_count // min_shard_rows
    )
    return max(2, target_shards, math.ceil(row_count / MAX_SHARD_ROWS))


def pack_batches(
    rows: DataFrame,
    to_block: Callable[[pa.RecordBatch], Any],
    regroup: Callable[[Iterator], Iterator] = iter,
) -> DataFrame:
    """Apply ``to_block`` to Arrow batches of at most ``BLOCK_ROWS`` rows and return a DataFrame of pickled blocks.

    Each partition's blocks pass through ``regroup``, which may merge them.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
        )
        for block in regroup(map(to_block, chunks)):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return rows.mapInArrow(serialize_batches, "block binary")


def pack_groups(
    rows: DataFrame, key: str, to_block: Callable[[pa.Table], Any]
) -> DataFrame:
    """Apply ``to_block`` to each ``key`` group and return a DataFrame of pickled blocks. Groups must be small."""

    def serialize_group(group: pa.Table) -> pa.Table:
        return pa.table({"block": [pickle.dumps(to_block(group))]})

    return rows.groupBy(key).applyInArrow(serialize_group, "block binary")


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
    """Deserialize the blocks of a packed DataFrame within a task."""
    return (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )


def to_block_rdd(packed: DataFrame) -> RDD:
    """Deserialize a packed DataFrame into an RDD of blocks."""
    return reserialize_for_zip(packed.rdd.map(lambda row: pickle.loads(row.block)))


def reserialize_for_zip(rdd: RDD) -> RDD:
    """Reserialize with batch size 1. Otherwise every ``zip`` would send both sides through Python to align them."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


@contextmanager
def cached_blocks(packed: DataFrame) -> Iterator[RDD]:
    """Persist the block RDD within the context. Blocks lost with an executor are recomputed from ``packed``."""
    blocks = to_block_rdd(packed)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def total(parts: RDD) -> Any:
    """Sum an RDD of arrays with a tree reduction, so that no process receives more than a few of them."""
    depth = math.ceil(math.log(max(2, parts.getNumPartitions()), _FAN_IN))
    return (
        parts.reduce(_add_with_upcast)
        if depth == 1
        else parts.treeReduce(_add_with_upcast, depth)
    )


def finish_totals(
    parts: RDD, keys: int, finalize: Callable[[int, np.ndarray], Any]
) -> dict[int, Any]:
    """Sum (key, array) pairs by key and apply ``finalize`` to each sum. Keys must be in ``range(keys)``.

    Multiple keys are summed and finalized in parallel on the executors, and only the results are collected.
    """
    if keys == 1:
        return {0: finalize(0, total(parts.values()))}

    # A slot encodes a (partition group, key) pair. Each level of the reduction merges ``_FAN_IN`` groups.
    def get_parent_slot(slot: int) -> int:
        return slot // keys // _FAN_IN * keys + slot % keys

    partial_sums = parts.mapPartitionsWithIndex(
        lambda partition_id, pairs: (
            (partition_id * keys + key, sums) for key, sums in pairs
        )
    )
    num_groups = max(2, parts.getNumPartitions())
    while num_groups > 1:
        partial_sums = partial_sums.map(
            lambda pair: (get_parent_slot(pair[0]), pair[1])
        ).reduceByKey(_add_with_upcast, num_groups)
        num_groups = math.ceil(num_groups / _FAN_IN)
    results = partial_sums.map(lambda pair: (pair[0], finalize(*pair)))
    try:
        return results.collectAsMap()
    finally:
        results.cleanShuffleDependencies()


def _add_with_upcast(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two arrays in a 64-bit dtype, since partial sums may use narrower ones."""
    return np.add(first, second, dtype=np.result_type(first, np.int64))
