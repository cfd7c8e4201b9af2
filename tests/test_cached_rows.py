"""Tests for the size of rows cached between training passes, using synthetic data."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from laytime.models import linear, network
from laytime.operators import blocks


@pytest.mark.parametrize("learner", [network, linear], ids=["network", "linear"])
def test_cached_indicator_features_are_bit_packed(learner):
    rng = np.random.default_rng(0)
    zeros = np.zeros(1_000, np.int32)
    features = np.column_stack(
        [rng.integers(99, size=(1_000, 2)) / 4, rng.random((1_000, 80)) < 0.1]
    )
    other_columns = {
        "key": np.arange(1_000),
        "shard": zeros,
        "delayed": zeros,
        "held": zeros > 0,
    }
    block = learner._pack(
        pa.table({"features": blocks.to_list_array(features), **other_columns})
    )
    assert len(pickle.dumps(block)) < 40 * 1_000
    assert np.array_equal(blocks.expand(block)[:, :82], features)
