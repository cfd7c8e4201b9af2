"""Test neighbour search with index cells grouped into regions on synthetic data."""

import numpy as np
import pyarrow as pa

from laytime.operators import regions
from laytime.operators.blocks import expand, to_list_array
from laytime.operators.neighbours import NeighbourIndex, SearchSettings
from tests.support import make_encoded_df


def test_rows_are_serialized_once_per_region_and_round_trip_unchanged():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.random((400, 80)) < 0.1, rng.normal(size=(400, 2))])
    features[-1, 3] = 0.25
    cells = to_list_array(np.tile([3, 13, -7, 23, 4], (400, 1)))
    batch = pa.record_batch(
        {
            "shipment_id": np.arange(400),
            "features": to_list_array(features),
            "cells": cells,
        }
    )
    payloads = pa.Table.from_batches(regions.wrap(10, 200, [batch]))
    assert (
        payloads["region"].to_pylist() == [3, 4, 3, 4]
        and payloads.nbytes < features.nbytes / 4
    )

    rows, indices_by_cell = regions.decode_payloads(payloads.take([0, 2]))
    assert np.array_equal(expand(rows), features) and sorted(indices_by_cell) == [
        -7,
        3,
        13,
        23,
    ]
    assert all(
        np.array_equal(rows["ids"][indices], np.arange(400))
        for indices in indices_by_cell.values()
    )


def test_grouping_cells_into_regions_preserves_neighbours(spark):
    points_df = make_encoded_df(
        spark, np.random.default_rng(0).normal(size=(800, 6))
    ).coalesce(2)
    single_region, multi_region = (
        NeighbourIndex.build(
            points_df, 5, SearchSettings(max_cell_rows=20, min_region_rows=size)
        )
        for size in (800, 100)
    )
    cells = {row.cell for row in multi_region.members.collect()}
    assert 1 < len({cell % multi_region.modulus for cell in cells}) < len(cells) / 2
    expected, actual = (
        sorted(index.search(points_df, exclude_self=True).collect())
        for index in (single_region, multi_region)
    )
    assert actual == expected and len(actual) == 5 * 800
