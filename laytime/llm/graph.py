"""Construction and beam search of a robust-pruned directed graph for one shard (Subramanya et al., 2019).

A graph is stored as a matrix with one row of out-neighbours per point, padded with the point's own index.
Searches are batched and run in lockstep, so each step takes only a few vectorized operations.
"""

import numpy as np

ENTRY_POINTS = 16

_NODE_BITS = 20
MAX_POINTS = 1 << _NODE_BITS
_EMPTY_CANDIDATE = np.float64(np.inf).view(np.int64)
_SEARCH_CELLS = 1 << 14
_MIN_BATCH = 16


def build(points: np.ndarray, degree: int, beam_width: int, alpha: float) -> np.ndarray:
    """Build a graph over distinct ``points``, given with a central point first and the rest in random order.

    Points are inserted in batches of increasing size. The nodes expanded by a greedy search for each point are
    pruned to select its neighbours, and reverse edges are then added. A node may accumulate twice ``degree``
    edges before it is pruned again.
    """
    num_points = len(points)
    edges = np.repeat(
        np.arange(num_points, dtype=np.int32)[:, None], 2 * degree, axis=1
    )
    num_added = 1
    while num_added < num_points:
        new_nodes = np.arange(
            num_added,
            min(num_points, num_added + min(num_added // 4 + 1, batch_size(points))),
        )
        _, candidates = search(points[:num_added], edges, points[new_nodes], beam_width)
        edges[new_nodes, :degree] = prune_neighbours(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, alpha)
        num_added += len(new_nodes)
    return _connect_unreachable_nodes(
        points, prune_neighbours(points, np.arange(num_points), edges, degree, alpha)
    )


def batch_size(points: np.ndarray) -> int:
    """Return the number of searches per batch, chosen to limit working memory."""
    return max(_MIN_BATCH, _SEARCH_CELLS // max(64, points.shape[1]))


def search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found and the nodes expanded for each query, both padded with -1.

    Each beam entry is packed into one integer that sorts by distance: the high bits of the squared distance,
    the node index, and a low bit that marks the node as expanded.
    """
    seen = np.zeros((len(queries), len(points)), bool)
    beams = np.full((len(queries), beam_width), _EMPTY_CANDIDATE | 1)
    active, expanded = np.arange(len(queries)), []
    frontier = np.tile(np.arange(min(ENTRY_POINTS, len(points))), (len(queries), 1))
    while len(active):
        rows, slots = np.nonzero(~seen[active[:, None], frontier])
        query_ids = active[rows]
        nodes = frontier[rows, slots]
        seen[query_ids, nodes] = True
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(query_ids, axis=0)
        distances = np.einsum("ij,ij->i", diffs, diffs).view(np.int64)
        entries = np.full(frontier.shape, _EMPTY_CANDIDATE | 1)
        entries[rows, slots] = (
            distances >> (_NODE_BITS + 1) << _NODE_BITS | nodes
        ) << 1
        beams[active] = merged = np.sort(np.hstack([beams[active], entries]), axis=1)[
            :, :beam_width
        ]

        unexpanded = merged & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] |= 1
        expanded.append(np.full(len(queries), -1))
        expanded[-1][active] = (beams[active, nearest] >> 1) % MAX_POINTS
        frontier = edges[expanded[-1][active]]
    return np.where(beams < _EMPTY_CANDIDATE, (beams >> 1) % MAX_POINTS, -1), np.stack(
        expanded, axis=1
    )


def prune_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    raw_candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of ``raw_candidates``.

    Repeatedly select the nearest candidate and prune those closer to it than to the node. If slots remain,
    a second pass prunes only candidates that are ``alpha`` times closer. The strict pass runs first so that
    a dense cluster cannot fill the slots needed for the long-range edges leading out of it.
    """
    size = batch_size(points)
    if len(nodes) > size:
        batches = (slice(start, start + size) for start in range(0, len(nodes), size))
        return np.vstack(
            [
                prune_neighbours(
                    points, nodes[batch], raw_candidates[batch], degree, alpha
                )
                for batch in batches
            ]
        )

    candidates = np.where(raw_candidates < 0, nodes[:, None], raw_candidates)
    diffs = points[candidates] - points[nodes, None]
    dot_products = diffs @ diffs.transpose(0, 2, 1)
    dist_to_node = dot_products.diagonal(axis1=1, axis2=2).copy()
    dist_to_selected = np.where(candidates == nodes[:, None], 0.0, np.inf)
    selected = np.repeat(nodes[:, None], degree, axis=1).astype(np.int32)
    num_selected = np.zeros(len(nodes), int)
    for factor in (1.0, alpha**2):
        rows = np.flatnonzero(num_selected < degree)
        while len(rows):
            eligible_dists = np.where(
                factor * dist_to_selected[rows] > dist_to_node[rows],
                dist_to_node[rows],
                np.inf,
            )
            has_candidate = eligible_dists.min(axis=1) < np.inf
            rows = rows[has_candidate]
            best = eligible_dists.argmin(axis=1)[has_candidate]
            selected[rows, num_selected[rows]] = candidates[rows, best]
            dist_to_best = (
                dist_to_node[rows]
                + dist_to_node[rows, best, None]
                - 2 * dot_products[rows, best]
            )
            dist_to_selected[rows] = np.minimum(dist_to_selected[rows], dist_to_best)
            num_selected[rows] += 1
            rows = rows[num_selected[rows] < degree]
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add the reverse of each edge from ``new_nodes`` in place, pruning neighbour lists that overflow."""
    capacity = edges.shape[1]
    rows, slots = np.nonzero(edges[new_nodes] != new_nodes[:, None])
    targets, neighbours = _append_edges(
        edges, edges[new_nodes][rows, slots], new_nodes[rows]
    )
    overflow = (neighbours[:, capacity:] != targets[:, None]).any(axis=1)
    if overflow.any():
        pruned = prune_neighbours(
            points, targets[overflow], neighbours[overflow], capacity // 2, alpha
        )
        neighbours[overflow] = targets[overflow, None]
        neighbours[overflow, : capacity // 2] = pruned
    edges[targets] = neighbours[:, :capacity]


def _connect_unreachable_nodes(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Reconnect nodes that pruning cut off from the entry points, with an edge from the nearest reachable node."""
    reachable = np.zeros(len(points), bool)
    frontier = np.arange(min(ENTRY_POINTS, len(points)))
    sources = []
    orphans = []
    while not reachable.all():
        if not len(frontier):
            frontier = np.flatnonzero(~reachable)[:1]
            sources.append(
                search(points, edges, points[frontier], edges.shape[1])[0][0, 0]
            )
            orphans.append(frontier[0])
        reachable[frontier] = True
        frontier = np.unique(edges[frontier][~reachable[edges[frontier]]])
    if not orphans:
        return edges
    updated_nodes, neighbours = _append_edges(
        edges, np.array(sources), np.array(orphans)
    )
    repaired_edges = np.repeat(
        np.arange(len(points), dtype=np.int32)[:, None], neighbours.shape[1], axis=1
    )
    repaired_edges[:, : edges.shape[1]] = edges
    repaired_edges[updated_nodes] = neighbours
    return repaired_edges


def _append_edges(
    edges: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``sources`` and their neighbour lists with the corresponding ``targets`` appended."""
    order = np.argsort(sources, kind="stable")
    nodes, group_starts, rows = np.unique(
        sources[order], return_index=True, return_inverse=True
    )
    slots = (
        (edges[nodes] != nodes[:, None]).sum(axis=1)[rows]
        + np.arange(len(order))
        - group_starts[rows]
    )
    neighbours = np.repeat(nodes[:, None], max(edges.shape[1], slots.max() + 1), axis=1)
    neighbours[:, : edges.shape[1]] = edges[nodes]
    neighbours[rows, slots] = targets[order]
    return nodes, neighbours
