"""Per-class weight histograms for the candidate features of tree nodes.

Each row's weight and label are packed into one byte, with the label in the lowest bit. The weight is bit-shifted
according to the label, so a single sum accumulates both classes. Large nodes are processed individually, reading
each candidate as a column and using one dot product per indicator. Small nodes are batched into a scatter-add.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from laytime.models.base import take_unchecked
from laytime.models.binning import NUM_BINS
from laytime.models.fields import Fields

# Processing a node individually pays off from MIN_OWN_ROWS rows. Packed float sums are exact up to MAX_TALLIED_ROWS.
MIN_OWN_ROWS, MAX_TALLIED_ROWS = 600, 2**14


class NodeRecords(NamedTuple):
    """Records grouped by node, with each node's start offset and record count."""

    records: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _build_packed_weights(bits_per_class: int) -> np.ndarray:
    weight_labels = np.arange(256, dtype=f"u{bits_per_class // 4}")
    return weight_labels >> 1 << bits_per_class * (weight_labels & 1)


_PACKED_WEIGHTS = _build_packed_weights(32).astype(float)


def build_histogram(
    binned_columns: Iterable[np.ndarray], is_flag: np.ndarray, weight_labels: np.ndarray
) -> np.ndarray:
    """Sum the weights of up to ``MAX_TALLIED_ROWS`` rows by (candidate, bin, class)."""
    weights = take_unchecked(_PACKED_WEIGHTS, weight_labels)
    packed_sums = np.zeros((len(is_flag), NUM_BINS))
    for candidate_idx, (bins, is_binary) in enumerate(
        zip(binned_columns, is_flag.tolist())
    ):
        if is_binary:
            packed_sums[candidate_idx, 1] = weights.dot(bins)
        else:
            packed_sums[candidate_idx] = np.bincount(bins, weights, NUM_BINS)
    packed_sums[:, 0] += weights.sum() - packed_sums.sum(axis=1)
    return packed_sums.astype(np.uint64).view(np.uint32).reshape(-1, NUM_BINS, 2)


def fill_large_node_histograms(
    histograms: np.ndarray,
    fields: Fields,
    node_records: NodeRecords,
    candidates: np.ndarray,
) -> None:
    """Fill the histograms of nodes with at least ``MIN_OWN_ROWS`` records, one node at a time."""
    for node in np.flatnonzero(node_records.sizes >= MIN_OWN_ROWS).tolist():
        records = node_records.records[node_records.starts[node] :][
            : node_records.sizes[node]
        ]
        feature_indices = candidates[node]
        for start in range(0, len(records), MAX_TALLIED_ROWS):
            batch = records[start : start + MAX_TALLIED_ROWS]
            histograms[node] += build_histogram(
                fields.columns(batch, feature_indices),
                fields.mask[feature_indices] <= 1,
                batch[:, -1],
            )


def fill_small_node_histograms(
    histograms: np.ndarray,
    fields: Fields,
    node_records: NodeRecords,
    candidates: np.ndarray,
    batch_size: int,
) -> None:
    """Fill the histograms of the smaller nodes for all candidates at once, about ``batch_size`` records at a time."""
    packed_weights = _build_packed_weights(8 * histograms.itemsize)
    packed_sums = histograms.ravel().view(packed_weights.dtype)
    num_candidates = candidates.shape[1]
    small_nodes = np.flatnonzero(node_records.sizes < MIN_OWN_ROWS)
    sizes = node_records.sizes[small_nodes]
    feature_indices = np.ascontiguousarray(candidates[small_nodes].T)
    row_offsets = np.append(0, sizes.cumsum())
    histogram_offsets = (
        small_nodes * num_candidates + np.arange(num_candidates)[:, None]
    ) * NUM_BINS
    row_indices = (node_records.starts[small_nodes] - row_offsets[:-1]).repeat(
        sizes
    ) + np.arange(row_offsets[-1])
    for start, stop in pairwise(
        np.unique(
            row_offsets.searchsorted(
                [*range(0, len(row_indices), batch_size), len(row_indices)]
            )
        ).tolist()
    ):
        batch_indices = row_indices[row_offsets[start] : row_offsets[stop]]
        bins = fields.read(
            node_records.records,
            feature_indices[:, start:stop],
            sizes[start:stop],
            batch_indices,
        )
        flat_indices = histogram_offsets[:, start:stop].repeat(
            sizes[start:stop], axis=1
        )
        flat_indices += bins
        weights = take_unchecked(
            packed_weights, node_records.records[:, -1][batch_indices]
        )
        np.add.at(
            packed_sums,
            flat_indices.ravel(),
            weights[None].repeat(num_candidates, axis=0).ravel(),
        )
