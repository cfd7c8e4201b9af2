"""Test order statistics of wide array columns on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest

from laytime.operators import quantiles
from tests.support import make_encoded_df


@pytest.mark.parametrize("rank_error", [0.0, 1 / 64])
def test_array_order_statistics_match_array_distributions(spark, rank_error):
    rng, row_count = np.random.default_rng(0), 12_000
    edge_values = rng.choice(
        [np.nan, np.inf, -np.inf, -0.0, 0.0, 1e30, -1e30, 2e30, 1e-200, 3.0], row_count
    )
    skewed_values = 5 + rng.random(row_count) ** 9 / 1e6
    flags = rng.random(row_count) < 0.1
    features = np.column_stack(
        [
            rng.normal(size=row_count) - 50,
            skewed_values,
            edge_values,
            flags,
            np.full(row_count, np.nan),
        ]
    )
    df = make_encoded_df(spark, features).coalesce(2)
    args = (
        "features",
        5,
        lambda size, _: {step * (size - 1) // 32 for step in range(33)},
        rank_error,
    )
    expected = [
        replace(stats, mean=None, squares=0.0)
        for stats in quantiles.compute_array_distributions(df, *args)
    ]
    assert quantiles.compute_array_order_statistics(df, *args) == expected
