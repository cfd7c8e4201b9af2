"""Gradient boosting primitives for one block of binned rows: tree traversal, gradient histograms and split finding.

Each tree is one row in five arrays: ``position`` (feature index), ``cut`` (threshold) and ``gain`` for internal nodes
in level order, and ``value`` and training ``rows`` for leaves. Unsplit nodes use cut ``NUM_BINS``, so all rows go left.
"""

from typing import NamedTuple

import numpy as np

from laytime.models.base import take_unchecked, sigmoid
from laytime.models.binning import NUM_BINS

# Gradients are quantized to multiples of 1 / GRADIENT_SCALE, so sums do not depend on the partitioning.
# Adding _ROW_COUNT_UNIT to each packs the row count into the sum's upper bits, for up to MAX_SUMMED_ROWS rows.
GRADIENT_SCALE = 2.0**16
MAX_SUMMED_ROWS = 2**17
_ROW_COUNT_UNIT = 4 * MAX_SUMMED_ROWS * GRADIENT_SCALE
_CELLS_PER_BATCH = 2**15
_UPPER_LEVELS = 5

Trees = dict[str, np.ndarray]


class Cells(NamedTuple):
    """Histogram layout: the feature index, cut index and feature's last cell for the cell above each cut point."""

    position: np.ndarray
    cut: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, cuts: np.ndarray) -> "Cells":
        """Build the histogram layout from a table of cut points."""
        position, cut = np.nonzero(cuts < np.inf)
        return cls(position, cut, position.searchsorted(position, side="right") - 1)


class LevelState(NamedTuple):
    """State of the tree level being split: each row's packed gradient and node index, and the number of ``nodes``."""

    entries: np.ndarray
    node: np.ndarray
    nodes: int


def init_trees(count: int, depth: int) -> Trees:
    """Allocate trees with no splits and zero leaf values."""
    internal_shape = (count, 2**depth - 1)
    return {
        "position": np.zeros(internal_shape, np.int32),
        "cut": np.full(internal_shape, NUM_BINS, np.uint8),
        "gain": np.zeros(internal_shape),
        "value": np.zeros((count, 2**depth)),
        "rows": np.zeros((count, 2**depth)),
    }


def slice_trees(trees: Trees, start: int, stop: int) -> Trees:
    """Return a copy of the trees in the range ``[start, stop)``."""
    return {name: values[start:stop].copy() for name, values in trees.items()}


def route_to_depth(trees: Trees, tree: int, bins: np.ndarray, depth: int) -> np.ndarray:
    """Return each row's node at ``depth``, numbered from the left. Column-major ``bins`` avoid a copy.

    In the upper levels, evaluating every split on all rows is faster than a per-row split lookup.
    """
    columns = np.ascontiguousarray(bins.T)
    positions = trees["position"][tree]
    cuts = trees["cut"][tree]
    upper_depth = min(depth, _UPPER_LEVELS)
    child_offsets = np.zeros((1, len(bins)), np.uint8)
    for height, level in enumerate(reversed(range(upper_depth))):
        level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
        offsets = np.empty((2**level, len(bins)), np.uint8)
        for position, cut, goes_right in zip(
            positions[level_slice], cuts[level_slice], offsets.view(bool)
        ):
            np.greater(columns[position], cut, out=goes_right)
        if height:
            # Right-subtree indices always exceed left-subtree indices, so the maximum selects the branch taken.
            offsets *= child_offsets[1::2] + 2**height
            np.maximum(offsets, child_offsets[0::2], out=offsets)
        child_offsets = offsets
    node = child_offsets[0].astype(np.intp)
    for level in range(upper_depth, depth):
        level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
        flat_idx = take_unchecked(
            positions[level_slice].astype(np.intp) * len(bins), node
        )
        flat_idx += np.arange(len(bins))
        goes_right = take_unchecked(columns.ravel(), flat_idx) > take_unchecked(
            cuts[level_slice], node
        )
        node += node
        node += goes_right
    return node


def add_tree_margins(
    margin: float | np.ndarray, trees: Trees, bins: np.ndarray
) -> np.ndarray:
    """Return ``margin`` plus each row's leaf values from the fitted trees."""
    margin = np.zeros(len(bins)) + margin
    bins = np.asfortranarray(bins)
    for tree, leaf_values in enumerate(trees["value"]):
        margin += take_unchecked(
            leaf_values,
            route_to_depth(trees, tree, bins, len(leaf_values).bit_length() - 1),
        )
    return margin


def get_splittable_nodes(trees: Trees, tree: int, depth: int) -> np.ndarray:
    """Return the nodes at ``depth`` that can still be split: the root, or the children of split nodes."""
    if not depth:
        return np.zeros(1, np.intp)
    return np.flatnonzero(
        np.repeat(trees["cut"][tree, 2 ** (depth - 1) - 1 : 2**depth - 1] < NUM_BINS, 2)
    )


def build_cell_indices(bins: np.ndarray, cells: Cells) -> np.ndarray:
    """Build a padded column of histogram cell indices per row. Bin 0 needs no cell, and most indicators are 0."""
    row, position = np.nonzero(bins)
    nonzero_counts = np.count_nonzero(bins, axis=1)
    padding_cell = len(cells.position)
    padded = np.full(
        (len(bins), nonzero_counts.max()),
        padding_cell,
        np.min_scalar_type(padding_cell),
    )
    first_cell = cells.position.searchsorted(np.arange(bins.shape[1]))
    padded[np.arange(padded.shape[1]) < nonzero_counts[:, None]] = (
        first_cell[position] + bins[row, position] - 1
    )
    return np.ascontiguousarray(padded.T)


def compute_gradients_and_hessians(
    labels: np.ndarray, margin: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's packed negative gradient and quantized Hessian of the log loss. Weights must be in [0, 1]."""
    probability = sigmoid(margin)
    scale = weights * GRADIENT_SCALE
    entries = labels - probability
    entries *= scale
    np.rint(entries, out=entries)
    entries += _ROW_COUNT_UNIT if weights.min() > 0 else _ROW_COUNT_UNIT * (weights > 0)
    scale *= probability
    scale *= np.subtract(1, probability, out=probability)
    return entries, np.rint(scale, out=scale)


def histograms(
    cells: Cells, of_rows: np.ndarray, entries: np.ndarray, node: np.ndarray, nodes: int
) -> np.ndarray:
    """Sum the packed gradients by node and cell, given each row's cell indices in ``of_rows``."""
    stride = len(cells.position) + 1
    sums = np.zeros(nodes * stride, entries.dtype)
    # Process each row's cells in small batches to keep the working arrays in the CPU cache.
    batch_size = max(1, _CELLS_PER_BATCH // len(node))
    node_offsets = node * stride
    tiled_entries = np.tile(entries, batch_size)
    for start in range(0, len(of_rows), batch_size):
        flat_idx = (of_rows[start : start + batch_size] + node_offsets).ravel()
        np.add.at(sums, flat_idx, tiled_entries[: len(flat_idx)])
    return sums.reshape(nodes, stride)[:, :-1]


def level_histograms(
    cells: Cells, of_rows: np.ndarray, levels: list[LevelState]
) -> list[np.ndarray]:
    """Build ``histograms`` for several trees, processing two per pass when their joint histogram is small.

    The two trees' packed gradients are stored as the real and imaginary parts of a complex array.
    Both are integer-valued, so the sums exactly match those of separate passes.
    """
    pending = sorted(range(len(levels)), key=lambda idx: levels[idx].nodes)
    results = {}
    while pending:
        wide = levels[wide_idx := pending.pop()]
        if (
            pending
            and 4 * wide.nodes * levels[pending[0]].nodes * len(cells.position)
            <= of_rows.size
        ):
            narrow = levels[narrow_idx := pending.pop(0)]
            entries = wide.entries + 1j * narrow.entries
            node = wide.node * narrow.nodes + narrow.node
            joint = histograms(cells, of_rows, entries, node, wide.nodes * narrow.nodes)
            joint = joint.reshape(wide.nodes, narrow.nodes, -1)
            results[wide_idx], results[narrow_idx] = joint.real.sum(
                axis=1
            ), joint.imag.sum(axis=0)
        else:
            results[wide_idx] = histograms(cells, of_rows, *wide)
    return [results[idx] for idx in range(len(levels))]


def unpack_gradient_sums(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed sums into row counts and gradient sums."""
    row_counts = np.rint(packed * (1 / _ROW_COUNT_UNIT))
    return row_counts, packed - row_counts * _ROW_COUNT_UNIT


def sum_right_of_cuts(sums: np.ndarray, cells: Cells) -> np.ndarray:
    """Convert per-cell sums along the last axis into per-feature suffix sums, the totals right of each cut."""
    sums = sums.astype(np.int64)
    prefix_sums = sums.cumsum(axis=-1)
    sums -= prefix_sums
    sums += prefix_sums.take(cells.last, axis=-1)
    return sums.astype(np.float64)


def split_level(
    trees: Trees,
    tree: int,
    cells: Cells,
    totals: tuple[np.ndarray, np.ndarray],
    right_sums: np.ndarray,
    min_split: int,
    min_leaf: int,
) -> np.ndarray:
    """Split each open node in a level at the cut that minimizes the squared error of its gradients.

    ``totals`` holds the row counts and gradient sums of every node in the level, and ``right_sums`` holds
    those to the right of each cut for the open nodes. Return the totals for the next level.
    """
    open_nodes = get_splittable_nodes(trees, tree, len(totals[0]).bit_length() - 1)
    (rows, gradient), (right_rows, right_gradient) = (
        values[open_nodes] for values in totals
    ), right_sums
    # Among valid splits, the product of the child sizes is smallest when one child has exactly ``min_leaf`` rows.
    min_size_product = np.where(
        rows >= max(min_split, 2 * min_leaf), min_leaf * (rows - min_leaf), np.inf
    )
    size_product = (rows[:, None] - right_rows) * right_rows
    gains = np.square(
        right_gradient - right_rows * (gradient / np.maximum(rows, 1))[:, None]
    )
    gains *= size_product >= min_size_product[:, None]
    gains /= np.maximum(size_product, 1, out=size_product)

    nodes = np.arange(len(rows))
    best_cells = gains.argmax(axis=1)
    has_split = gains[nodes, best_cells] > 0
    tree_node_ids = len(totals[0]) - 1 + open_nodes
    trees["position"][tree, tree_node_ids] = cells.position[best_cells]
    trees["cut"][tree, tree_node_ids] = np.where(
        has_split, cells.cut[best_cells], NUM_BINS
    )
    right_totals = np.zeros((2, len(totals[0])))
    right_totals[:, open_nodes] = right_sums[:, nodes, best_cells] * has_split
    return np.stack([totals - right_totals, right_totals], axis=2).reshape(2, -1)
