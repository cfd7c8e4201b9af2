"""Test shared training passes on synthetic data for boosted models that differ only in minimum node sizes."""

from dataclasses import replace

import numpy as np

from laytime.models import boosting
from laytime.operators import blocks
from tests.support import make_encoded_df


def test_models_share_aggregations_until_node_size_limits_cause_divergence(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3))
    train_df = make_encoded_df(
        spark, features, features.sum(axis=1) > rng.normal(size=200)
    ).coalesce(2)
    base = boosting.Boosting(trees=3, max_depth=4)
    model_ids_per_pass = []
    estimators = [
        base,
        replace(base, min_split=80),
        replace(base, min_split=1),
        replace(base, min_split=80, min_leaf=2),
    ]

    def finish_totals_spy(*args):
        results = blocks.finish_totals(*args)
        model_ids_per_pass.append(sorted(results))
        return results

    monkeypatch.setattr(boosting, "_PASSES_PER_MARGIN_UPDATE", 2)
    monkeypatch.setattr(boosting, "finish_totals", finish_totals_spy)
    shared_pass_models = boosting.fit_boosted_models(estimators, train_df)
    assert model_ids_per_pass[0] == [0] and model_ids_per_pass[-1] == [0, 1]

    monkeypatch.setattr(boosting, "_first_equals", lambda _: [0, 1, 2, 3])
    for actual, expected in zip(
        shared_pass_models,
        boosting.fit_boosted_models(estimators, train_df),
        strict=True,
    ):
        assert all(
            np.array_equal(values, expected.trees[name])
            for name, values in actual.trees.items()
        )
