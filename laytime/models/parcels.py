"""Forest storage schema and serialization of the rows shuffled to its subtrees.

The forest is stored as a table of tree parts. ``wave`` is the index of the first tree in a part's tree batch,
and ``root`` is the node in that batch's top subtree where the part attaches. Rows for the same subtree are
packed into a *payload* of fixed-length byte records to reduce the number of shuffled rows. A record
uses only as many bits per feature as its bins require: one for a binary feature, and at most five.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

TREE_PART_SCHEMA = "wave int, root int, nodes binary"
PAYLOAD_SCHEMA = "tree int, root int, records binary"
# Sentinel ``root`` value for the part that holds a tree batch's top subtree.
TOP_SUBTREE_ID = -1

_BYTES_PER_TASK = 128 * 2**20
_SHUFFLED_BYTES_PER_CORE = 128 * 2**20
_ROWS_PER_BATCH = 2_000
_BIT_VALUES = np.packbits(np.eye(8, dtype=bool), axis=1)


def get_bit_planes(cuts: np.ndarray) -> list[np.ndarray]:
    """Return, for each bit of a bin index, the features with enough bins to use it. All features use bit 0."""
    max_bin = (cuts < np.inf).sum(axis=1)
    return [
        np.flatnonzero(max_bin >> bit) for bit in range(int(max_bin.max()).bit_length())
    ]


def pack_bins(bins: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Bit-pack each row's bin indices into as few bytes as possible."""
    return np.packbits(
        np.hstack(
            [
                bins[:, feature_indices] >> bit & 1
                for bit, feature_indices in enumerate(planes)
            ]
        ),
        axis=1,
    )


def get_packed_row_bytes(planes: list[np.ndarray]) -> int:
    """Return the size in bytes of a row packed by ``pack_bins``."""
    return -(-sum(map(len, planes)) // 8)


def wrap(tree: int, root_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Group records into one payload per subtree root in ``root_ids``."""
    # Downcast so that NumPy can use radix sort, which it applies to small integer types.
    order = root_ids.astype(np.min_scalar_type(root_ids.max(initial=0))).argsort(
        kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(root_ids[order], prepend=-1))
    offsets = (np.append(group_starts, len(order)) * records.shape[1]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order, axis=0).ravel()),
    ]
    return pa.record_batch(
        {
            "tree": np.full(len(group_starts), tree, np.int32),
            "root": root_ids[order[group_starts]].astype(np.int32),
            "records": pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
        }
    )


def read_records(payloads: pa.Table, record_bytes: int) -> np.ndarray:
    """Concatenate payloads into a byte matrix with one row per record."""
    return np.frombuffer(b"".join(payloads["records"].to_pylist()), np.uint8).reshape(
        -1, record_bytes
    )


def decode_payloads(
    payloads: pa.Table, planes: list[np.ndarray], trailing_bytes: int
) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Decode one subtree's payloads into its tree id, root id, and each row's bins and trailing bytes."""
    packed_bytes = get_packed_row_bytes(planes)
    records = read_records(payloads, packed_bytes + trailing_bytes)
    bins = np.empty((len(records), len(planes[0])), np.uint8)
    for start in range(0, len(records), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        bins[batch] = _unpack_bins(records[batch, :packed_bytes], planes).T
    return (
        payloads["tree"][0].as_py(),
        payloads["root"][0].as_py(),
        bins,
        records[:, packed_bytes:].copy(),
    )


def _unpack_bins(packed: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Invert ``pack_bins``, returning bins in feature-major order so that each step reads contiguous memory."""
    bits = np.ascontiguousarray(packed.T)[:, None] & _BIT_VALUES != 0
    columns, *higher_planes = np.split(
        bits.view(np.uint8).reshape(-1, len(packed)), np.cumsum(list(map(len, planes)))
    )
    for bit, (feature_indices, values) in enumerate(
        zip(planes[1:], higher_planes), start=1
    ):
        columns[feature_indices] |= values * np.uint8(2**bit)
    return columns


def plan_shuffle_batches(
    spark: SparkSession, wave: range, rows: int, row_bytes: int
) -> list[range]:
    """Split the trees in ``wave`` into sequential shuffle batches, so only one batch's payloads are on disk at once."""
    trees_per_batch = max(
        1,
        spark.sparkContext.defaultParallelism
        * _SHUFFLED_BYTES_PER_CORE
        // (rows * row_bytes),
    )
    return [
        wave[start : start + trees_per_batch]
        for start in range(0, len(wave), trees_per_batch)
    ]


def estimate_shuffle_partitions(spark: SparkSession, shuffled_bytes: int) -> int:
    """Estimate the shuffle partition count. Payloads cost more to process than their size suggests."""
    return max(
        2 * spark.sparkContext.defaultParallelism, shuffled_bytes // _BYTES_PER_TASK
    )
