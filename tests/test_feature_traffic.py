"""Tests for how often full feature vectors are shuffled or sorted during neighbour search, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from laytime.operators import groups, neighbours, regions
from laytime.operators.blocks import expand, to_list_array, matrix
from tests.support import make_encoded_df


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_limit_duplicates_keeps_first_n_rows_per_vector(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = make_encoded_df(
        spark, [[1.0], [2.0], [1.0], [1.0], [3.0], [2.0], [2.0], [3.0], [4.0]]
    )
    limited_df = groups.limit_duplicates(df, "features", "shipment_id", 2)
    assert sorted(row.shipment_id for row in limited_df.collect()) == [
        0,
        1,
        2,
        4,
        5,
        7,
        8,
    ]
    assert groups.limit_duplicates(df, "features", "shipment_id", 3) is df


@pytest.mark.parametrize("at_once, sent", [(100, 3), (2, 12)])
def test_partition_emits_partial_means_instead_of_raw_points(
    monkeypatch, at_once, sent
):
    monkeypatch.setattr(neighbours, "_MEANS_AT_ONCE", at_once)
    features = np.random.default_rng(0).normal(size=(400, 4))
    cells = np.arange(400) % 3
    batches = pa.table({"cell": cells, "features": to_list_array(features)}).to_batches(
        100
    )
    means = pa.Table.from_batches(neighbours._compute_partition_means(iter(batches)))
    assert means.num_rows == sent
    for cell in range(3):
        cell_means = means.filter(means["cell"].to_numpy() == cell)
        mean = np.average(
            matrix(cell_means["features"]),
            axis=0,
            weights=cell_means["points"].to_numpy(),
        )
        assert mean == pytest.approx(features[cells == cell].mean(axis=0))


def test_payload_compresses_repeated_values_losslessly():
    features = np.random.default_rng(0).integers(30, size=(2_000, 10)) / 7
    columns = {
        "features": to_list_array(features),
        "cells": to_list_array(np.zeros((2_000, 1), int)),
    }
    payloads = pa.Table.from_batches(
        regions.wrap(
            1, 2_000, [pa.record_batch({"shipment_id": range(2_000), **columns})]
        )
    )
    assert payloads.nbytes < features.nbytes / 3
    assert np.array_equal(expand(regions.decode_payloads(payloads)[0]), features)
