"""Array-based tree layout for vectorized traversal of many rows.

Building the layout takes one pass over the nodes. Traversal then costs four lookups per row and level, and a
single traversal can be reused for any number of pruning configurations.
"""

from typing import NamedTuple

import numpy as np

from laytime.models.base import take_unchecked
from laytime.models.binning import NUM_BINS

_ROWS_AT_ONCE, _LEVELS_PER_CHECK = 16_384, 4


class Routes(NamedTuple):
    """Each node's feature index (``position``), threshold (``cut``) and ``left`` child. Leaves point to themselves."""

    position: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray) -> "Routes":
        """Build the traversal layout from an array of nodes."""
        is_internal = nodes["position"] >= 0
        return cls(
            nodes["position"].clip(0).astype(np.intp),
            np.where(is_internal, nodes["cut"], NUM_BINS),
            np.where(is_internal, nodes["left"], np.arange(len(nodes))),
        )

    def ends(self, bins: np.ndarray, root: int = 0) -> np.ndarray:
        """Return the id of the leaf that each row reaches from ``root``."""
        leaf_ids = np.empty(len(bins), np.intp)
        for start in range(0, len(bins), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            self._descend(bins[batch], root, leaf_ids[batch])
        return leaf_ids

    def _descend(self, bins: np.ndarray, root: int, leaf_ids: np.ndarray) -> None:
        flat_bins = bins.ravel()
        active_rows = np.arange(len(bins))
        node_ids = self.left[root] + (bins[:, self.position[root]] > self.cut[root])
        while active_rows.size:
            row_offsets = active_rows * bins.shape[1]
            for _ in range(_LEVELS_PER_CHECK):
                flat_indices = take_unchecked(self.position, node_ids)
                flat_indices += row_offsets
                goes_right = take_unchecked(flat_bins, flat_indices) > take_unchecked(
                    self.cut, node_ids
                )
                node_ids = take_unchecked(self.left, node_ids)
                node_ids += goes_right
            leaf_ids[active_rows] = node_ids
            still_active = np.flatnonzero(take_unchecked(self.cut, node_ids) < NUM_BINS)
            active_rows = take_unchecked(active_rows, still_active)
            node_ids = take_unchecked(node_ids, still_active)


def find_pruned_leaves(
    nodes: np.ndarray, leaf_ids: np.ndarray, limits: list[tuple[int, int]]
) -> np.ndarray:
    """Map ``leaf_ids`` to the leaves of the pruned tree for each ``(max_depth, min_split)`` pair.

    Depth increases and row count decreases along a path, so each limit truncates it at a single node.
    Ancestors have lower ids than their descendants, so the smaller id is the earlier cutoff.
    """
    node_ids = np.arange(len(nodes))
    internal_ids = np.flatnonzero(nodes["position"] >= 0)
    parents = node_ids.copy()
    left_children = nodes["left"][internal_ids]
    parents[left_children] = parents[left_children + 1] = internal_ids

    def find_cutoff_nodes(is_terminal: np.ndarray) -> np.ndarray:
        ancestors = np.where(take_unchecked(is_terminal, parents), parents, node_ids)
        while not np.array_equal(
            next_ancestors := take_unchecked(ancestors, ancestors), ancestors
        ):
            ancestors = next_ancestors
        return take_unchecked(ancestors, leaf_ids)

    max_depths, min_splits = map(set, zip(*limits))
    leaves_by_depth = {
        depth: find_cutoff_nodes(nodes["depth"] >= depth) for depth in max_depths
    }
    leaves_by_size = {
        size: find_cutoff_nodes(nodes["rows"] < size) for size in min_splits
    }
    return np.array(
        [
            np.minimum(leaves_by_depth[depth], leaves_by_size[size])
            for depth, size in limits
        ]
    )
