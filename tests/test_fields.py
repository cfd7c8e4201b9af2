"""Tests for growing subtrees from bit-packed records, using synthetic data."""

import numpy as np
import pytest

from laytime.models import gini
from laytime.models.fields import Fields

BIN_COUNTS = np.array([32, 2, 9, 3, 32, 5, *[2] * 30])
FIELDS = Fields.of(np.where(np.arange(1, 32) < BIN_COUNTS[:, None], 0, np.inf))
BINS = (
    np.random.default_rng(0)
    .integers(BIN_COUNTS, size=(700, len(BIN_COUNTS)))
    .astype(np.uint8)
)


def test_bins_round_trip_through_compact_packed_records():
    records = FIELDS.pack(BINS)
    assert records.shape == (700, 8)
    assert np.array_equal(
        FIELDS.read(records, np.arange(len(BIN_COUNTS))[:, None], np.array([700])),
        BINS.T,
    )


@pytest.mark.parametrize("at_once", [50, 2**15])
def test_leaf_stats_match_rows_routed_to_each_leaf(monkeypatch, at_once):
    monkeypatch.setattr(gini, "_VALUES_AT_ONCE", at_once)
    monkeypatch.setattr(gini, "_SUBTREE_CELLS_AT_ONCE", 32 * at_once)
    rng = np.random.default_rng(1)
    records = FIELDS.pack(BINS)
    labels = rng.integers(2, size=700)
    weights = rng.integers(1, 13, size=700)
    records[:, -1] = weights << 1 | labels
    nodes = gini.grow_subtree(
        gini.SplitParams(len(BIN_COUNTS), 6, 30, 25, 3, False), FIELDS, records, 0, rng
    )
    leaf_indices = gini.walk(nodes, BINS)
    is_leaf = nodes["position"] == gini.LEAF
    row_counts, delayed_counts = (
        np.bincount(leaf_indices, values, len(nodes))[is_leaf]
        for values in (weights, weights * labels)
    )
    assert len(row_counts) > 100 and np.array_equal(nodes["rows"][is_leaf], row_counts)
    assert nodes["share"][is_leaf] == pytest.approx(delayed_counts / row_counts)
