"""Tests for forests that shuffle rows for one batch of trees at a time, using synthetic data."""

from dataclasses import replace

import numpy as np
from pyspark import RDD

from laytime.models import parcels
from laytime.models.forest import Forest
from tests.support import make_encoded_df


def test_shuffle_files_are_cleaned_after_each_tree_batch_without_changing_scores(
    spark, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(200, 4))
    df = make_encoded_df(spark, features, features.sum(axis=1) > 0).coalesce(2)
    settings = Forest(trees=2)
    expected = sorted(settings.fit(df).score(df).collect())

    cleaned_rdd_ids = []
    original_cleanup = RDD.cleanShuffleDependencies

    def cleanup_spy(rdd, blocking=False):
        cleaned_rdd_ids.append(rdd.id())
        original_cleanup(rdd, blocking)

    monkeypatch.setattr(RDD, "cleanShuffleDependencies", cleanup_spy)
    monkeypatch.setattr(parcels, "_SHUFFLED_BYTES_PER_CORE", 1)
    model = replace(settings.fit(df), max_broadcast_bytes=0)
    assert len(cleaned_rdd_ids) == 2
    assert sorted(model.score(df).collect()) == expected and len(cleaned_rdd_ids) == 4


def test_rows_are_routed_to_subtrees_without_per_node_traversal(spark, monkeypatch):
    features = np.random.default_rng(0).normal(size=(200, 4))
    df = make_encoded_df(spark, features, features.sum(axis=1) > 0).coalesce(1)
    monkeypatch.delattr("laytime.models.gini._children")
    model = Forest(trees=8, bootstrap=False).fit(df)
    assert (
        model.parts.count() > 8
        and model.score(df).where("probability != delayed").isEmpty()
    )
