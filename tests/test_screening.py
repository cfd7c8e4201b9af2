"""Test single-region neighbour search against brute force on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from laytime.operators import neighbours, regions
from laytime.operators.blocks import to_list_array


def search(features):
    """Return each row's five nearest neighbours, excluding itself, across eight cells (one with a single point)."""
    ids, payload_tables = np.arange(len(features)), []
    for cells in (
        np.tile(np.arange(8), (len(ids), 1)),
        np.where(ids == 1, 7, ids % 7)[:, None],
    ):
        batch = pa.record_batch(
            {
                "shipment_id": ids,
                "features": to_list_array(features),
                "cells": to_list_array(cells),
            }
        )
        payload_tables.append(pa.Table.from_batches(regions.wrap(1, 100, [batch])))
    return (
        neighbours._search_region(*payload_tables, 5, True)["neighbour_id"]
        .to_numpy()
        .reshape(-1, 5)
    )


@pytest.mark.parametrize("listed", [10, 1_000_000])
def test_neighbours_are_exact_with_duplicates_outliers_and_distant_cluster(
    monkeypatch, listed
):
    monkeypatch.setattr(neighbours, "_MAX_LISTED_PAIRS", listed)
    features = np.random.default_rng(0).normal(size=(700, 6))
    features[::30], features[1], features[2] = features[0], 1e30, -1e45
    features[600:] += 1e7
    distances = np.linalg.norm(features[:, None] - features, axis=2)
    np.fill_diagonal(distances, np.inf)
    assert np.array_equal(search(features), distances.argsort(kind="stable")[:, :5])


def test_search_prunes_candidates_before_computing_exact_distances(monkeypatch):
    pair_counts = []
    distance_fn = neighbours._distances
    monkeypatch.setattr(
        neighbours,
        "_distances",
        lambda *args: pair_counts.append(len(args[-1])) or distance_fn(*args),
    )
    features = (
        np.random.default_rng(0).normal(size=(700, 6))
        + 3 * (np.arange(700) % 7)[:, None]
    )
    search(features)
    assert sum(pair_counts) < 700 * 10
