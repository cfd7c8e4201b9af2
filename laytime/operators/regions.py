"""Shuffle payloads that route neighbour search rows to index *regions*, which are groups of adjacent cells.

A row is sent to a region once, however many of the region's cells it is assigned to. Rows in a batch that share
a region are serialized into one payload, which bit-packs indicator features and losslessly compresses the other
values in columnar order.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from laytime.operators.blocks import Block, pack_features, expand, matrix

PAYLOAD_SCHEMA = "region bigint, first_id bigint, parcel binary"
_CODEC = "zstd"


def wrap(
    modulus: int, max_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode rows with ``shipment_id``, ``features`` and ``cells`` into payloads by region (``cell % modulus``)."""
    for chunk in (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    ):
        ids = chunk["shipment_id"].to_numpy()
        packed = pack_features(matrix(chunk["features"]))
        cells = chunk["cells"].flatten().to_numpy()
        parent_indices = np.repeat(
            np.arange(len(chunk)), chunk["cells"].value_lengths().to_numpy()
        )
        records = []
        for region, positions in group_indices_by_value(cells % modulus).items():
            row_indices, counts = np.unique(
                parent_indices[positions], return_counts=True
            )
            numeric_features = np.asfortranarray(packed["numbers"][row_indices])
            block = packed | {
                "ids": ids[row_indices],
                "flags": packed["flags"][row_indices],
                "numbers": numeric_features,
            }
            payload = _serialize_payload(
                block | {"cells": cells[positions], "counts": counts.astype(np.int32)}
            )
            records.append(
                {
                    "region": region,
                    "first_id": int(ids[row_indices[0]]),
                    "parcel": payload,
                }
            )
        yield pa.RecordBatch.from_pylist(records)


def decode_payloads(payload_table: pa.Table) -> tuple[Block, dict[int, np.ndarray]]:
    """Decode payloads into one packed block, and return it with the row indices for each cell."""
    payloads = [
        _deserialize_payload(payload.as_buffer()) for payload in payload_table["parcel"]
    ]
    is_flag = np.all([payload["is_flag"] for payload in payloads], axis=0)
    for payload in payloads:
        if (payload["is_flag"] != is_flag).any():
            payload.update(pack_features(expand(payload), is_flag))
    ids, flags, numeric_features, cells, counts = (
        np.concatenate([payload.pop(name) for payload in payloads])
        for name in ("ids", "flags", "numbers", "cells", "counts")
    )
    parent_indices = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
    block = {
        "ids": ids,
        "flags": flags,
        "numbers": numeric_features,
        "is_flag": is_flag,
    }
    return block, {
        cell: parent_indices[positions]
        for cell, positions in group_indices_by_value(cells).items()
    }


def _serialize_payload(payload: Block) -> bytes:
    return pa.compress(pickle.dumps(payload), _CODEC, asbytes=True)


def _deserialize_payload(compressed: pa.Buffer) -> Block:
    payload = pickle.loads(pa.input_stream(compressed, _CODEC).read())
    return payload | {"numbers": np.ascontiguousarray(payload["numbers"])}


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs."""
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))
