"""Test the intermediate columns and feature lookups used by oversampling on synthetic data."""

import numpy as np
import pytest

from laytime.operators import groups, oversampling
from laytime.session import materialize
from tests.support import make_encoded_df


@pytest.mark.parametrize("twins", [0, 55], ids=["distinct rows", "popular neighbours"])
def test_feature_lookup_is_deferred_until_pairs_are_sampled(spark, monkeypatch, twins):
    features = np.random.default_rng(0).normal(size=(60, 3))
    materialized_columns = []
    salted_lookups = []
    features[:twins] = features[0]

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    def look_up_spy(*args, spread_by):
        salted_lookups.append(spread_by)
        return groups.look_up(*args, spread_by)

    monkeypatch.setattr(oversampling, "materialize", materialize_spy)
    monkeypatch.setattr(oversampling, "look_up", look_up_spy)
    synthetic = oversampling.generate_synthetic_rows(
        make_encoded_df(spark, features, [1] * 60).coalesce(2), 660, 60
    ).collect()
    assert (
        len(synthetic) == 600
        and "features" not in materialized_columns
        and bool(salted_lookups) == bool(twins)
    )
    for row in synthetic:
        base = features[row.base_id]
        target = features[row.neighbour_id]
        assert row.delayed == 1 and row.features == list(
            base + row.fraction * (target - base)
        )
