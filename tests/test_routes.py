"""Test precomputed tree routes and vote aggregation against naive tree traversal on synthetic data."""

from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from laytime.models import forest_model, gini, parcels, routes
from laytime.models.fields import Fields

CUTS = np.tile(np.arange(31.0), (4, 1))
LIMITS = list(product((0, 3, 9, gini.UNLIMITED_DEPTH), (0, 5, 40, 10_000)))


def make_tree_and_rows(train_row_count):
    rng = np.random.default_rng(0)
    fields = Fields.of(CUTS)
    records = fields.pack(rng.integers(32, size=(train_row_count, 4), dtype="u1"))
    records[:, -1] = rng.integers(2, 6, size=train_row_count)
    nodes = gini.grow_subtree(
        gini.SplitParams(4, 2, gini.UNLIMITED_DEPTH, 2, 1, False),
        fields,
        records,
        0,
        rng,
    )
    return nodes, rng.integers(32, size=(20_000, 4), dtype="u1")


@pytest.mark.parametrize("rows", [1, 600])
def test_single_traversal_finds_leaves_for_all_pruning_limits(rows):
    nodes, bins = make_tree_and_rows(rows)
    leaves = routes.find_pruned_leaves(
        nodes, routes.Routes.of(nodes).ends(bins), LIMITS
    )
    assert np.array_equal(
        leaves, [gini.walk(nodes, bins, 0, *limits) for limits in LIMITS]
    )


def test_paged_vote_totals_match_naive_traversal():
    (nodes, bins), bit_planes = make_tree_and_rows(600), parcels.get_bit_planes(CUTS)
    top_nodes = nodes[:1].copy()
    row_ids = 2**33 + 5_000 + np.arange(len(bins))
    top_nodes["position"] = gini.HANDED_OVER
    records = np.hstack(
        [parcels.pack_bins(bins, bit_planes), row_ids.view(np.uint8).reshape(-1, 8)]
    )
    subtree = pa.table({"nodes": [nodes.tobytes()]})
    payloads = [
        pa.table(parcels.wrap(tree, np.zeros(len(bins), int), records))
        for tree in range(3)
    ]
    partial_votes = pa.concat_tables(
        forest_model._predict_subtree(
            top_nodes, range(tree, 3), bit_planes, LIMITS, payload, subtree
        )
        for tree, payload in enumerate(payloads)
    )
    assert partial_votes.num_rows == 3 * 4

    variants = [(2, 5), (1, 12), (2, 0)]
    pages = [partial_votes.take([page, page + 4, page + 8]) for page in range(4)]
    vote_totals = pa.concat_tables(
        forest_model._sum_page_votes(LIMITS, variants, page) for page in pages
    )
    probabilities = [
        nodes["share"][gini.walk(nodes, bins, 0, *limits)].astype(float)
        for limits in LIMITS
    ]
    expected = np.column_stack(
        [
            tree_count * np.int64(probabilities[limit_index] * 2**32)
            for tree_count, limit_index in variants
        ]
    )
    assert vote_totals.to_pydict() == {
        "_row": row_ids.tolist(),
        "votes": expected.tolist(),
    }


def test_unpruned_broadcast_forest_avoids_node_by_node_traversal(monkeypatch):
    nodes, bins = make_tree_and_rows(600)
    monkeypatch.delattr(forest_model, "walk")
    broadcast_stub = SimpleNamespace(value={range(4, 5): nodes})
    limits = [(gini.UNLIMITED_DEPTH, 0)]
    votes = forest_model._sum_batch_votes(
        broadcast_stub, CUTS, limits, [(5, 0)], bins.astype(float)
    )
    assert np.array_equal(
        votes[:, 0],
        np.int64(nodes["share"][gini.walk(nodes, bins)].astype(float) * 2**32),
    )
