"""Per-partition histograms for the frontier nodes of a forest's crowns (the top levels of its trees).

Crowns get deeper as the data grows, and every pass must route the rows from the roots again. While a tree has few
frontier nodes, each node's rows are therefore held in a bitset, which is much cheaper to split than traversing the
tree for each row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np

from laytime.models.base import take_unchecked
from laytime.models.binning import NUM_BINS
from laytime.models.gini import gather_candidate_bins
from laytime.models.tallies import MAX_TALLIED_ROWS, MIN_OWN_ROWS, build_histogram
from laytime.operators.blocks import Block

_MIN_SHARE_ON_PATHS = 0.7
_JOINED_BLOCKS, _REMEMBERED_SPLITS = 12, 1_024


class Paths(NamedTuple):
    """The paths from ``roots`` to the frontier nodes at one depth, omitting all other nodes.

    Nodes are numbered from 1 within each level; 0 is a sentinel for rows that have left the paths. Each entry in
    ``levels`` holds the nodes' split features, their thresholds, and their left and right child IDs. ``reach`` is
    the number of frontier nodes under each root.
    """

    roots: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    reach: np.ndarray

    @classmethod
    def to(cls, nodes: np.ndarray, node_ids: np.ndarray) -> "Paths":
        """Build the paths bottom-up from ``node_ids``. Assumes children are stored in the order of their parents."""
        internal_ids = np.flatnonzero(nodes["position"] >= 0)
        levels = []
        frontier_counts = np.ones(len(node_ids))
        for _ in range(nodes["depth"][node_ids[0]]):
            parent_ranks, sides = np.divmod(
                node_ids - nodes["left"][internal_ids[0]], 2
            )
            node_ids, parents = np.unique(
                internal_ids[parent_ranks], return_inverse=True
            )
            children = np.zeros(2 * len(node_ids) + 2, np.intp)
            children[2 * parents + 2 + sides] = np.arange(1, len(sides) + 1)
            feature_ids, thresholds = (
                np.pad(nodes[name][node_ids], (1, 0)) for name in ("position", "cut")
            )
            levels.append((feature_ids.astype(np.intp), thresholds, children))
            frontier_counts = np.bincount(parents, frontier_counts)
        return cls(node_ids, levels[::-1], frontier_counts)

    def divide(
        self, place: int, rows: np.ndarray, split_fn: Callable[[int, int], np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Route the ``rows`` bitset from the root at index ``place``, and return a bitset for each frontier slot.

        ``split_fn(feature, threshold)`` must return the bitset of rows above that threshold.
        """
        bitsets = {place + 1: rows}
        for feature_ids, thresholds, children in self.levels:
            parent_bitsets, bitsets = bitsets, {}
            for node, bitset in parent_bitsets.items():
                right = bitset & split_fn(feature_ids.item(node), thresholds.item(node))
                (
                    bitsets[children.item(2 * node)],
                    bitsets[children.item(2 * node + 1)],
                ) = (bitset ^ right, right)
            bitsets.pop(0, None)
        return {node - 1: bitset for node, bitset in bitsets.items()}

    def follow(
        self, place: int, bins: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``rows`` that reach the frontier from the root at index ``place``, and their frontier slots."""
        flat = bins.ravel()
        offsets = rows * bins.shape[1]
        node = np.full(len(rows), place + 1)
        for feature_ids, thresholds, children in self.levels:
            goes_right = take_unchecked(
                flat, take_unchecked(feature_ids, node) + offsets
            ) > take_unchecked(thresholds, node)
            node += node
            node += goes_right
            node = take_unchecked(children, node)
            if np.count_nonzero(node) < _MIN_SHARE_ON_PATHS * len(node):
                active = np.flatnonzero(node > 0)
                offsets = offsets.take(active)
                node = node.take(active)
        active = np.flatnonzero(node > 0)
        return offsets.take(active) // bins.shape[1], node.take(active) - 1


def build_block_histograms(
    blocks: Iterable[Block],
    paths: Paths,
    candidates: np.ndarray,
    num_bins: np.ndarray,
    get_weights: Callable[[Block, int], np.ndarray],
) -> np.ndarray:
    """Sum sample weights by (slot, candidate feature, bin) and class. ``num_bins`` gives each feature's bin count.

    All blocks share one accumulator, so having more nodes than rows does not add to the cost of a block.
    """
    lengths = num_bins[candidates]
    offsets = 2 * (lengths.cumsum().reshape(lengths.shape) - lengths)
    sums = np.zeros(2 * lengths.sum(), np.uint32)
    valid_bins = np.arange(NUM_BINS) < num_bins[:, None]
    for group in batched(blocks, _JOINED_BLOCKS):
        use_bitset = paths.reach * MIN_OWN_ROWS <= sum(
            len(block["labels"]) for block in group
        )
        if use_bitset.any():
            for slot, hist in _tallies(
                group,
                paths,
                np.flatnonzero(use_bitset),
                candidates,
                num_bins <= 2,
                get_weights,
            ):
                counts = hist[valid_bins[candidates[slot]]].ravel()
                sums[offsets[slot, 0] :][: len(counts)] += counts
        for block in () if use_bitset.all() else group:
            labeled_bins = 2 * block["bins"] + block["labels"][:, None]
            for root_index in np.flatnonzero(~use_bitset):
                weights = get_weights(block, paths.roots[root_index])
                rows, slots = paths.follow(
                    root_index, block["bins"], np.flatnonzero(weights > 0)
                )
                cells = offsets.take(slots, axis=0).ravel()
                cells += gather_candidate_bins(labeled_bins, rows, slots, candidates)
                np.add.at(
                    sums,
                    cells,
                    np.repeat(
                        weights.take(rows).astype(sums.dtype), candidates.shape[1]
                    ),
                )
    return sums.reshape(-1, 2)


def _tallies(
    blocks: Sequence[Block],
    paths: Paths,
    root_indices: np.ndarray,
    candidates: np.ndarray,
    is_flag: np.ndarray,
    get_weights: Callable[[Block, int], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (slot, partial histogram) for the frontier nodes under the given roots, once per chunk of rows."""
    labels = np.concatenate([block["labels"] for block in blocks])
    columns = np.empty((len(is_flag), len(labels)), np.uint8)
    np.concatenate([block["bins"].T for block in blocks], axis=1, out=columns)
    split_fn = lru_cache(_REMEMBERED_SPLITS)(
        lambda feature, threshold: np.packbits(columns[feature] > threshold)
    )
    for root_index in root_indices.tolist():
        weights = np.concatenate(
            [get_weights(block, paths.roots[root_index]) for block in blocks]
        )
        weight_labels = 2 * weights + labels
        for slot, bitset in paths.divide(
            root_index, np.packbits(weights > 0), split_fn
        ).items():
            rows, feature_ids = _bitset_to_indices(bitset), candidates[slot]
            for start in range(0, len(rows), MAX_TALLIED_ROWS):
                chunk = rows[start : start + MAX_TALLIED_ROWS]
                bins = [
                    take_unchecked(columns[feature], chunk)
                    for feature in feature_ids.tolist()
                ]
                yield slot, build_histogram(
                    bins, is_flag[feature_ids], take_unchecked(weight_labels, chunk)
                )


def _bitset_to_indices(bits: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. Deep nodes have sparse bitsets, so their zero bytes are not unpacked."""
    if 2 * np.count_nonzero(bits) > len(bits):
        return np.flatnonzero(np.unpackbits(bits).view(bool))
    byte_indices = np.flatnonzero(bits != 0)
    bit_indices = np.flatnonzero(
        np.unpackbits(take_unchecked(bits, byte_indices)).view(bool)
    )
    return (
        take_unchecked(
            8 * (byte_indices - np.arange(len(byte_indices))), bit_indices >> 3
        )
        + bit_indices
    )
