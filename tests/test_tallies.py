"""Test subtree histograms against naive sums on synthetic data."""

import numpy as np
import pytest

from laytime.models import gini, tallies
from laytime.models.fields import Fields

BIN_COUNTS = np.array([32, 2, 9, 3, 2, 2])
FIELDS = Fields.of(np.where(np.arange(1, 32) < BIN_COUNTS[:, None], 0, np.inf))


@pytest.mark.parametrize(
    ("sizes", "cell_bytes"),
    [([2, 1, 2], 1), ([599, 3, 600], 2), ([700], 2), ([5, 40_000, 300, 700], 4)],
)
def test_histograms_match_naive_sums_and_use_compact_dtypes(sizes, cell_bytes):
    rng, sizes = np.random.default_rng(0), np.array(sizes)
    starts = (sizes + 2).cumsum() - sizes
    row_count = (sizes + 2).sum()
    bins = rng.integers(BIN_COUNTS, size=(row_count, 6)).astype(np.uint8)
    weight_labels = rng.integers(2, 256, size=row_count)
    records = FIELDS.pack(bins)
    candidates = np.array([rng.permutation(6)[:4] for _ in sizes])
    records[:, -1], expected = weight_labels, np.zeros((len(sizes), 4, 32, 2), int)
    for node, rows in enumerate(map(slice, starts, starts + sizes)):
        for slot, feature in enumerate(candidates[node]):
            np.add.at(
                expected[node, slot],
                (bins[rows, feature], weight_labels[rows] & 1),
                weight_labels[rows] >> 1,
            )
    max_node_weight = int(expected.sum(axis=(2, 3)).max())
    actual = gini.build_row_histograms(
        FIELDS, tallies.NodeRecords(records, starts, sizes), candidates, max_node_weight
    )
    assert np.array_equal(actual, expected) and actual.itemsize == cell_bytes


def test_histogram_preserves_both_class_counts_at_max_weight():
    weight_labels = np.append(
        np.uint8(2), np.full(tallies.MAX_TALLIED_ROWS - 1, 255, np.uint8)
    )
    histogram = tallies.build_histogram(
        np.ones((2, len(weight_labels)), np.uint8),
        np.array([True, False]),
        weight_labels,
    )
    assert (
        histogram[:, :2].tolist() == [[[0, 0], [1, 127 * (len(weight_labels) - 1)]]] * 2
    )
