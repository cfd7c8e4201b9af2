"""Level-wise training of Gini decision trees from local or distributed class histograms."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from laytime.models.base import take_unchecked
from laytime.models.binning import NUM_BINS
from laytime.models.fields import Fields, pad_records
from laytime.models.tallies import (
    NodeRecords,
    fill_large_node_histograms,
    fill_small_node_histograms,
)

# Trees are stored as flat node arrays, roots first. A node's right child is at index ``left + 1``.
NODE_DTYPE = np.dtype(
    [
        ("position", "i4"),
        ("left", "i4"),
        ("rows", "f4"),
        ("share", "f4"),
        ("gain", "f4"),
        ("depth", "u2"),
        ("cut", "u1"),
    ],
    align=True,
)
# Sentinel ``position`` (feature index) values for unsplit nodes: leaves, and nodes deferred to subtree training.
LEAF, HANDED_OVER = -1, -2
UNLIMITED_DEPTH = 2**16 - 1

_SUBTREE_CELLS_AT_ONCE, _VALUES_AT_ONCE = 2**19, 2**15
_SPLIT_DTYPE = np.dtype(
    [("position", "i4"), ("cut", "u1"), ("gain", "f8"), ("left_counts", "f8", 2)]
)

# Maps (nodes, open nodes, candidate features) to the ``find_best_cuts`` result, from local or distributed histograms.
SplitFinder = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SplitParams:
    """Stopping criteria, feature subsampling (``candidates`` of ``width`` features) and threshold randomization."""

    width: int
    candidates: int
    max_depth: int
    min_split: int
    min_leaf: int
    random_cuts: bool


def walk(
    nodes: np.ndarray,
    bins: np.ndarray,
    start: int | np.ndarray = 0,
    max_depth: int = UNLIMITED_DEPTH,
    min_split: int = 0,
) -> np.ndarray:
    """Return each row's terminal node, as if the tree had been grown with ``max_depth`` and ``min_split``."""
    node = np.zeros(len(bins), np.intp) + start
    terminal_nodes = node.copy()
    rows = np.arange(len(bins))
    while rows.size:
        position = nodes["position"][node]
        is_active = position >= 0
        if max_depth < UNLIMITED_DEPTH or min_split:
            is_active &= (nodes["depth"][node] < max_depth) & (
                nodes["rows"][node] >= min_split
            )
        if not is_active.all():
            active_idx = np.flatnonzero(is_active)
            rows = rows[active_idx]
            node = node[active_idx]
            position = position[active_idx]
        terminal_nodes[rows] = node = _children(nodes, node, position, bins, rows)
    return terminal_nodes


def build_row_histograms(
    fields: Fields, node_records: NodeRecords, candidates: np.ndarray, max_weight: int
) -> np.ndarray:
    """Sum row weights by (node, candidate, bin, class), using the smallest dtype that holds ``max_weight``."""
    histograms = np.zeros(
        (*candidates.shape, NUM_BINS, 2), np.min_scalar_type(max_weight)
    )
    fill_large_node_histograms(histograms, fields, node_records, candidates)
    fill_small_node_histograms(
        histograms,
        fields,
        node_records,
        candidates,
        max(1, _VALUES_AT_ONCE // candidates.shape[1]),
    )
    return histograms


def gather_candidate_bins(
    bins: np.ndarray, rows: np.ndarray, slots: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each row's bins for its slot's candidate features, flattened in row-major order."""
    flat_idx = candidates.take(slots, axis=0).ravel()
    flat_idx += np.repeat(rows * bins.shape[1], candidates.shape[1])
    return take_unchecked(bins.ravel(), flat_idx)


def grow_trees(
    params: SplitParams,
    counts: np.ndarray,
    depth: int,
    rng: np.random.Generator,
    find_splits: SplitFinder,
    max_cells: int,
    hand_over: int = 0,
) -> np.ndarray:
    """Grow a tree from each root, given the roots' class ``counts``.

    Splittable non-root nodes with at most ``hand_over`` rows are deferred to subtree training.
    Calls to ``find_splits`` are batched to at most ``max_cells`` histogram cells, with at least one node each.
    """
    nodes = np.empty(0, NODE_DTYPE)
    while len(counts):
        level_start, rows = len(nodes), counts.sum(axis=1)
        splittable = (
            counts.all(axis=1)
            & (rows >= max(params.min_split, 2 * params.min_leaf))
            & (depth < params.max_depth)
        )
        deferred = splittable & (rows <= hand_over) & (level_start > 0)
        level = np.zeros(len(counts), NODE_DTYPE)
        level["position"] = np.where(deferred, HANDED_OVER, LEAF)
        level["rows"], level["share"], level["depth"] = (
            rows,
            counts[:, 1] / np.maximum(rows, 1),
            depth,
        )
        nodes = np.concatenate([nodes.view(np.uint8), level.view(np.uint8)]).view(
            NODE_DTYPE
        )

        open_nodes = np.flatnonzero(splittable & ~deferred)
        splits = _find_best_splits(
            params,
            nodes,
            level_start + open_nodes,
            params.candidates,
            rng,
            find_splits,
            max_cells,
        )
        # If the sampled features give no valid split, retry with all features before making the node a leaf.
        if params.candidates < params.width:
            unsplit = splits["position"] == LEAF
            splits[unsplit] = _find_best_splits(
                params,
                nodes,
                level_start + open_nodes[unsplit],
                params.width,
                rng,
                find_splits,
                max_cells,
            )

        open_nodes = open_nodes[splits["position"] != LEAF]
        splits = splits[splits["position"] != LEAF]
        for name in ("position", "cut", "gain"):
            nodes[name][level_start + open_nodes] = splits[name]
        nodes["left"][level_start + open_nodes] = len(nodes) + 2 * np.arange(
            len(open_nodes)
        )
        counts = np.hstack(
            [splits["left_counts"], counts[open_nodes] - splits["left_counts"]]
        ).reshape(-1, 2)
        depth += 1
    return nodes


def grow_subtree(
    params: SplitParams,
    fields: Fields,
    records: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow a deferred node's subtree locally, reordering records at each level to keep them contiguous by node."""
    counts = np.bincount(records[:, -1] & 1, records[:, -1] >> 1, 2)
    # The current level begins at node ``level_start``, and ``sizes`` holds its record count per node.
    records, level_start, sizes = pad_records(records), 0, np.array([len(records)])

    def find_splits(
        nodes: np.ndarray, open_nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        nonlocal records, level_start, sizes
        if len(nodes) > (level_end := level_start + len(sizes)):
            (records, sizes), level_start = (
                _partition_records(
                    fields, records, sizes, nodes[level_start:level_end]
                ),
                level_end,
            )
        node_records = NodeRecords(
            records,
            (sizes.cumsum() - sizes)[open_nodes - level_start],
            sizes[open_nodes - level_start],
        )
        histograms = build_row_histograms(
            fields, node_records, candidates, int(nodes["rows"][open_nodes].max())
        )
        return find_best_cuts(params, histograms, candidates, rng)

    return grow_trees(
        params, counts[None], depth, rng, find_splits, _SUBTREE_CELLS_AT_ONCE
    )


def _partition_records(
    fields: Fields, records: np.ndarray, sizes: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records partitioned by child node, and the child sizes. Leaf records sort last and are dropped."""
    has_split = level["position"] >= 0
    num_children = 2 * np.count_nonzero(has_split)
    child_ids = (
        np.where(has_split, 2 * has_split.cumsum() - 2, num_children)
        .astype(np.min_scalar_type(num_children + 1))
        .repeat(sizes)
    )
    child_ids += fields.read(records, level["position"].clip(0), sizes) > level[
        "cut"
    ].repeat(sizes)
    order = child_ids.argsort(kind="stable")
    bounds = take_unchecked(child_ids, order).searchsorted(
        np.arange(num_children + 1, dtype=child_ids.dtype)
    )
    return records.take(order[: bounds[-1]], axis=0), np.diff(bounds)


def _children(
    nodes: np.ndarray,
    node_ids: np.ndarray,
    position: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    goes_right = (
        bins.ravel().take(rows * bins.shape[1] + position) > nodes["cut"][node_ids]
    )
    return nodes["left"][node_ids].astype(np.intp) + goes_right


def _sample_candidate_features(
    nodes: int, num_candidates: int, num_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a feature subset for each node. Each permutation supplies disjoint subsets for several nodes."""
    subsets_per_permutation = num_features // num_candidates
    permutations = rng.random(
        (-(-nodes // subsets_per_permutation), num_features)
    ).argsort(axis=1)
    return permutations[:, : subsets_per_permutation * num_candidates].reshape(
        -1, num_candidates
    )[:nodes]


def _find_best_splits(
    params: SplitParams,
    nodes: np.ndarray,
    open_nodes: np.ndarray,
    num_candidates: int,
    rng: np.random.Generator,
    find_splits: SplitFinder,
    max_cells: int,
) -> np.ndarray:
    """Find the best split for each open node among ``num_candidates`` randomly sampled features."""
    splits = np.empty(len(open_nodes), _SPLIT_DTYPE)
    batch_size = max(1, max_cells // (num_candidates * 2 * NUM_BINS))
    for start in range(0, len(open_nodes), batch_size):
        batch = open_nodes[start : start + batch_size]
        candidates = _sample_candidate_features(
            len(batch), num_candidates, params.width, rng
        )
        splits[start : start + batch_size] = find_splits(nodes, batch, candidates)
    return splits


def find_best_cuts(
    params: SplitParams,
    histograms: np.ndarray,
    candidates: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Find each node's split with the highest Gini gain, given weights by (node, candidate, bin, class).

    Histograms of deep nodes are sparse, so empty bins are dropped first.
    """
    num_candidates = candidates.shape[1]
    class_selector = np.tile(np.eye(2), NUM_BINS)
    node_on_time, node_late = class_selector @ histograms[:, 0].reshape(
        -1, 2 * NUM_BINS
    ).T.astype(float)
    # View each bin's two per-class booleans as one uint16 to test both at once.
    nonempty_bins = np.flatnonzero((histograms != 0).view(np.uint16) != 0)
    on_time, late = (
        histograms.reshape(-1, 2)
        .take(nonempty_bins, axis=0)
        .T.astype(np.int64, order="C")
    )
    # Segmented prefix sum over (node, candidate) pairs: take a global cumsum and subtract earlier segments' totals.
    segment_ids = nonempty_bins // NUM_BINS
    node_rows = node_on_time + node_late

    def segmented_cumsum(counts: np.ndarray, node_totals: np.ndarray) -> np.ndarray:
        segment_totals = np.repeat(node_totals.astype(np.int64), num_candidates)
        return counts.cumsum() - take_unchecked(
            segment_totals.cumsum() - segment_totals, segment_ids
        )

    left_rows, left_late = segmented_cumsum(
        on_time + late, node_rows
    ), segmented_cumsum(late, node_late)
    node = segment_ids // num_candidates
    max_left_rows = (node_rows - params.min_leaf).astype(np.int64)
    valid_cuts = np.flatnonzero(
        (left_rows >= params.min_leaf)
        & (left_rows <= take_unchecked(max_left_rows, node))
    )
    if params.random_cuts:
        starts, lengths = _runs(take_unchecked(segment_ids, valid_cuts))
        valid_cuts = valid_cuts[
            starts + (rng.random(len(starts)) * lengths).astype(np.intp)
        ]
    node = take_unchecked(node, valid_cuts)
    rows, (left_rows, left_late) = take_unchecked(node_rows, node), (
        take_unchecked(sums, valid_cuts).astype(float)
        for sums in (left_rows, left_late)
    )
    gains = (
        2
        * np.square(left_late * rows - left_rows * take_unchecked(node_late, node))
        / (rows * left_rows * (rows - left_rows))
    )

    splits = np.zeros(len(candidates), _SPLIT_DTYPE)
    splits["position"] = LEAF
    if len(gains):
        starts, lengths = _runs(node)
        max_gain_idx = np.flatnonzero(
            gains == np.repeat(np.maximum.reduceat(gains, starts), lengths)
        )
        best = max_gain_idx[max_gain_idx.searchsorted(starts)]
        split_nodes = node[best]
        best_cuts = valid_cuts[best]
        splits["position"][split_nodes] = candidates.ravel()[segment_ids[best_cuts]]
        # Place the threshold halfway to the next non-empty bin, so unseen values go to the nearer side.
        splits["cut"][split_nodes] = (
            (nonempty_bins[best_cuts] + nonempty_bins[best_cuts + 1] - 1)
            // 2
            % NUM_BINS
        )
        splits["gain"][split_nodes] = gains[best]
        splits["left_counts"][split_nodes] = np.column_stack(
            [left_rows[best] - left_late[best], left_late[best]]
        )
    return splits


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values in a sorted index array."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]
