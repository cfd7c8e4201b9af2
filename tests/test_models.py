"""Tests comparing the models with reference implementations and with each other, using small synthetic datasets."""

from dataclasses import replace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from laytime.models import (
    binning,
    boosting,
    catalog,
    forest,
    gini,
    layers,
    network,
    parcels,
)
from laytime.models.base import sigmoid, compute_train_stats
from laytime.models.binning import NUM_BINS, fit_cut_points, to_bins
from laytime.models.boosting import Boosting
from laytime.models.forest import Forest
from laytime.models.forest_model import PruningSpec
from laytime.models.gradients import route_to_depth
from laytime.models.layers import Layer
from laytime.models.linear import Logistic, SupportVectorClassifier
from laytime.models.network import EpochMetrics, Network
from laytime.operators import blocks
from laytime.session import materialize
from tests.support import auc, make_encoded_df

ROW_COUNT = 1_500


def sample(seed):
    """Generate features and delay labels. Labels depend on the first three features; the last feature is constant."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [
            rng.normal(size=(ROW_COUNT, 2)),
            rng.random(ROW_COUNT) < 0.2,
            rng.normal(size=(ROW_COUNT, 5)),
            np.ones(ROW_COUNT),
        ]
    )
    margin = 2 * features[:, 0] - features[:, 1] + 2 * features[:, 2] - 1
    return features, (rng.random(ROW_COUNT) < sigmoid(margin)).astype(int)


FEATURES, LABELS = sample(0)
HELD_FEATURES, HELD_LABELS = sample(1)


@pytest.fixture(scope="module")
def train(spark):
    return materialize(make_encoded_df(spark, FEATURES, LABELS).coalesce(2))


@pytest.fixture(scope="module")
def held(spark):
    return materialize(
        make_encoded_df(spark, HELD_FEATURES, HELD_LABELS, first_id=ROW_COUNT).coalesce(
            2
        )
    )


def probabilities(model, df):
    return model.score(df).toPandas().sort_values("shipment_id").probability.to_numpy()


def holdout_f1(probs):
    return (
        2 * HELD_LABELS[probs > 0.5].sum() / ((probs > 0.5).sum() + HELD_LABELS.sum())
    )


def collect_nodes(model):
    return np.frombuffer(
        b"".join(part.nodes for part in model.parts.collect()), gini.NODE_DTYPE
    )


def run_reference_boosting(settings, cuts):
    """Run standard sequential gradient boosting and return the training and holdout probabilities."""
    bins = to_bins(np.vstack([FEATURES, HELD_FEATURES]), cuts)
    weights = np.array(settings.class_weights)[LABELS]
    margin = np.full(
        2 * ROW_COUNT,
        np.log((weights[LABELS == 1].sum() + 0.5) / (weights[LABELS == 0].sum() + 0.5)),
    )
    goes_left = (bins[:, :, None] <= np.arange(NUM_BINS)).reshape(2 * ROW_COUNT, -1)

    def grow_node(node_rows, depth, gradient, hessian):
        train_rows = node_rows[node_rows < ROW_COUNT]
        left_counts = goes_left[train_rows].sum(axis=0)
        left_sums = gradient[train_rows] @ goes_left[train_rows]
        total = gradient[train_rows].sum()
        (valid_splits,) = np.nonzero(
            np.minimum(left_counts, len(train_rows) - left_counts) >= settings.min_leaf
        )
        if (
            depth == settings.max_depth
            or len(train_rows) < settings.min_split
            or not len(valid_splits)
        ):
            margin[node_rows] += (
                settings.learning_rate
                * total
                / (hessian[train_rows].sum() + settings.leaf_penalty)
            )
            return
        left_counts = left_counts[valid_splits]
        left_sums = left_sums[valid_splits]
        left_mask = goes_left[
            node_rows,
            valid_splits[
                np.argmax(
                    left_sums**2 / left_counts
                    + (total - left_sums) ** 2 / (len(train_rows) - left_counts)
                )
            ],
        ]
        for child_rows in (node_rows[left_mask], node_rows[~left_mask]):
            grow_node(child_rows, depth + 1, gradient, hessian)

    for _ in range(settings.trees):
        probs = sigmoid(margin[:ROW_COUNT])
        grow_node(
            np.arange(2 * ROW_COUNT),
            0,
            weights * (LABELS - probs),
            weights * probs * (1 - probs),
        )
    return np.split(sigmoid(margin), 2)


def log_loss(labels, probs):
    return -np.mean(np.log(np.where(labels == 1, probs, 1 - probs)))


def test_logistic_regression_converges_with_both_solvers(train):
    model = Logistic().fit(train)
    errors = probabilities(model, train) - LABELS
    assert (
        np.abs(errors @ FEATURES + model.weights).max() < 1e-6
        and abs(errors.sum()) < 1e-6
    )
    assert Logistic(max_newton_width=0).fit(train).weights == pytest.approx(
        model.weights, abs=1e-4
    )


def test_svm_probabilities_increase_with_margin(train, held):
    model = SupportVectorClassifier().fit(train)
    scored = model.score(held).toPandas().sort_values("margin")
    assert scored.probability.is_monotonic_increasing
    assert auc(scored.delayed, scored.probability) > 0.85
    assert probabilities(model, train).mean() == pytest.approx(LABELS.mean())


@pytest.mark.parametrize("leaf_penalty", [0.0, 1.0])
def test_first_boosted_tree_matches_reference(train, leaf_penalty):
    settings = Boosting(
        1,
        4,
        0.3,
        min_split=120,
        min_leaf=25,
        leaf_penalty=leaf_penalty,
        class_weights=(1.0, 2.0),
    )
    model = settings.fit(train)
    assert probabilities(model, train) == pytest.approx(
        run_reference_boosting(settings, model.cuts)[0], abs=1e-4
    )


def test_leaf_values_are_newton_steps_from_completed_previous_trees(train):
    settings = Boosting(trees=25, max_depth=4, learning_rate=0.3, min_leaf=25)
    model = settings.fit(train)
    bins = to_bins(FEATURES, model.cuts)
    margin = np.full(ROW_COUNT, model.start)
    for tree, values in enumerate(model.trees["value"]):
        leaf = route_to_depth(model.trees, tree, bins, settings.max_depth)
        probs = sigmoid(margin)
        step = (
            np.bincount(leaf, LABELS - probs)[leaf]
            / np.bincount(leaf, probs * (1 - probs))[leaf]
        )
        assert values[leaf] == pytest.approx(settings.learning_rate * step, abs=1e-3)
        margin += values[leaf]


def test_pipelined_boosting_matches_sequential_boosting_quality(train, held):
    recall_models = catalog.recall_models((1.0, 1.7))
    estimators = [
        catalog.BASELINES["gradient_boosting"],
        recall_models["weighted_boosting"],
        recall_models["deep_boosting"],
    ]
    # Deep trees fit noise: small changes to the cut points alone shift their training loss by 0.006.
    for settings, model, tolerance in zip(
        estimators, boosting.fit_boosted_models(estimators, train), (0.005, 0.01, 0.01)
    ):
        (ref_train_probs, ref_holdout_probs), probs = run_reference_boosting(
            settings, model.cuts
        ), probabilities(model, held)
        assert log_loss(LABELS, probabilities(model, train)) == pytest.approx(
            log_loss(LABELS, ref_train_probs), abs=tolerance
        )
        assert log_loss(HELD_LABELS, probs) == pytest.approx(
            log_loss(HELD_LABELS, ref_holdout_probs), abs=tolerance
        )
        assert auc(HELD_LABELS, probs) == pytest.approx(
            auc(HELD_LABELS, ref_holdout_probs), abs=0.005
        )
        assert np.corrcoef(probs, ref_holdout_probs)[0, 1] > 0.98
        importances = model.split_totals().gain_shares()
        assert importances.sum() == pytest.approx(1) and importances.argmax() == 0


def test_split_gains_sum_to_loss_reduction(train):
    model = Boosting(trees=12, max_depth=3, learning_rate=0.1).fit(train)
    loss_reduction = log_loss(
        LABELS, sigmoid(np.full(ROW_COUNT, model.start))
    ) - log_loss(LABELS, probabilities(model, train))
    splits, gains = model.split_totals()
    assert gains.sum() == pytest.approx(ROW_COUNT * loss_reduction, rel=0.01)
    assert (splits.sum(), splits[-1], gains[-1]) == (12 * 7, 0, 0)


def expected_tree_value(trees, tree, bins, known_mask, node=0):
    """Return the expected tree value for one row and the node's training row count.

    Splits on features outside ``known_mask`` average both children, weighted by training row count.
    """
    num_leaves = trees["value"].shape[1]
    if node >= num_leaves - 1:
        return (
            trees["value"][tree, node - num_leaves + 1],
            trees["rows"][tree, node - num_leaves + 1],
        )
    (left, left_count), (right, right_count) = (
        expected_tree_value(trees, tree, bins, known_mask, 2 * node + offset)
        for offset in (1, 2)
    )
    feature_index = trees["position"][tree, node]
    row_count = left_count + right_count
    if known_mask[feature_index]:
        return (
            right if bins[feature_index] > trees["cut"][tree, node] else left
        ), row_count
    return (left * left_count + right * right_count) / max(1, row_count), row_count


@pytest.mark.parametrize("depth", [1, 5, 6])
def test_contributions_match_brute_force_shapley_values(train, depth):
    model = Boosting(trees=3, max_depth=depth, learning_rate=0.5, min_leaf=30).fit(
        train
    )
    feature_groups = np.array([0, 1, 2, 3, 3, 3, 1, 3, 4])
    explanations = model.explain(
        train.where("shipment_id < 6"), feature_groups, 5
    ).toPandas()
    for row in explanations.itertuples():
        bins, expected = to_bins(FEATURES, model.cuts)[row.shipment_id], np.zeros(5)
        for order in permutations(range(4)):
            known_masks = [np.isin(feature_groups, order[:count]) for count in range(5)]
            margins = [
                sum(
                    expected_tree_value(model.trees, tree, bins, mask)[0]
                    for tree in range(3)
                )
                for mask in known_masks
            ]
            expected[list(order)] += np.diff(margins) / 24
        assert (
            list(row.contributions) == pytest.approx(expected, abs=1e-9)
            and row.contributions[4] == 0
        )
        assert row.base_value == pytest.approx(model.start + margins[0])


def test_cut_points_use_all_rows_and_isolate_rare_value(spark):
    df = spark.range(200_000).selectExpr(
        "id AS shipment_id",
        "int(id < 6) AS delayed",
        "array(double(id >= 6), double(id * 7919 % 200000)) AS features",
    )
    cuts = fit_cut_points(df, compute_train_stats(df))
    assert cuts[0, 0] == 0 and cuts[1] == pytest.approx(
        np.arange(1, NUM_BINS) * 200_000 / NUM_BINS, abs=100_000 / NUM_BINS
    )
    assert np.array_equal(
        fit_cut_points(df.repartition(3), compute_train_stats(df)), cuts
    )
    stump = Forest(trees=1, max_depth=1, subset="all", bootstrap=False).fit(df)
    assert list(probabilities(stump, df.where("shipment_id < 8"))) == [1] * 6 + [0] * 2


def test_totals_by_key_use_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    pairs = [
        (key, np.int32([2**30, partition * key]))
        for partition in range(5)
        for key in (0, 2)
    ]
    totals = blocks.finish_totals(
        spark.sparkContext.parallelize(pairs, 5), 3, lambda key, sums: sums.tolist()
    )
    assert totals == {0: [5 * 2**30, 0], 2: [5 * 2**30, 20]}


def test_jointly_trained_models_match_individually_trained_models(train, monkeypatch):
    estimators = [
        Boosting(trees=3, max_depth=4, class_weights=(1.0, 3.0)),
        Boosting(trees=14, max_depth=2, subsample=0.8),
    ]
    joint_models = boosting.fit_boosted_models(estimators, train)
    monkeypatch.setattr(binning, "shard_count", lambda *_: 5)
    for settings, model in zip(estimators, joint_models):
        assert np.array_equal(
            probabilities(model, train), probabilities(settings.fit(train), train)
        )


def test_boosting_recomputes_evicted_blocks(spark, train, monkeypatch):
    settings = Boosting(trees=16, max_depth=2, subsample=0.8)
    baseline_model = settings.fit(train)

    def evict_cache_and_finish_totals(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return blocks.finish_totals(*args)

    monkeypatch.setattr(boosting, "finish_totals", evict_cache_and_finish_totals)
    assert np.array_equal(
        settings.fit(train.repartition(5)).trees["value"], baseline_model.trees["value"]
    )


def test_single_tree_selects_best_gini_split_and_grows_until_pure(train):
    model = Forest(trees=1, subset="all", bootstrap=False).fit(train)
    assert np.array_equal(probabilities(model, train), LABELS)

    def impurity(goes_left):
        return sum(
            len(labels) * labels.mean() * (1 - labels.mean())
            for labels in (LABELS[goes_left], LABELS[~goes_left])
        )

    best_split = min(
        (
            column <= cut
            for column in to_bins(FEATURES, model.cuts).T
            for cut in np.unique(column)[:-1]
        ),
        key=impurity,
    )
    stump_scores = (
        model.score_pruned(train, [PruningSpec(1, max_depth=1)])
        .toPandas()
        .sort_values("shipment_id")
    )
    assert np.stack(stump_scores.probabilities)[:, 0] == pytest.approx(
        np.where(best_split, LABELS[best_split].mean(), LABELS[~best_split].mean())
    )


@pytest.mark.parametrize("random_cuts", [False, True])
def test_forest_respects_growth_limits_and_is_independent_of_partitioning(
    train, held, random_cuts
):
    settings = Forest(
        trees=40,
        max_depth=9,
        min_split=10,
        min_leaf=4,
        random_cuts=random_cuts,
        bootstrap=not random_cuts,
    )
    model = settings.fit(train)
    nodes = collect_nodes(model)
    probs = probabilities(model, held)
    assert (
        nodes["depth"].max(),
        nodes["rows"].min(),
        nodes["rows"][nodes["position"] >= 0].min(),
    ) == (9, 4, 10)
    assert auc(HELD_LABELS, probs) > 0.85
    assert np.array_equal(
        probabilities(settings.fit(train.repartition(5)), held), probs
    )
    importances = model.split_totals().gain_shares()
    assert (importances.sum(), importances.argmax(), importances[-1]) == (
        pytest.approx(1),
        0,
        0,
    )


def test_forest_shuffle_scoring_matches_broadcast_scoring(train, held):
    model = Forest(trees=6, max_subtree_cells=1_200, max_wave_nodes=110).fit(train)
    assert model.wave_trees == 3
    pruning_specs = [
        PruningSpec(6),
        PruningSpec(4, max_depth=1),
        PruningSpec(6, max_depth=7),
        PruningSpec(2, max_depth=30, min_split=40),
    ]
    batched_model = replace(
        model, max_broadcast_bytes=collect_nodes(model).nbytes * 2 // 3
    )
    broadcast_probs, batched_probs, shuffle_probs = (
        np.stack(
            variant.score_pruned(held, pruning_specs)
            .toPandas()
            .sort_values("shipment_id")
            .probabilities
        )
        for variant in (
            model,
            batched_model,
            replace(model, max_broadcast_bytes=0, max_group_rows=100),
        )
    )
    assert np.array_equal(broadcast_probs, batched_probs) and np.array_equal(
        broadcast_probs, shuffle_probs
    )


def test_depth_limited_forest_scores_match_with_and_without_subtrees(
    train, monkeypatch
):
    monkeypatch.setattr(forest, "_CELLS_PER_CHOICE", 1_000)
    settings = Forest(trees=8, max_depth=8, min_leaf=100, subset="all", bootstrap=False)
    single_part_model = settings.fit(train)
    subtree_model = replace(settings, max_wave_nodes=200).fit(train)
    assert single_part_model.parts.count() == 1 < subtree_model.parts.count()
    assert np.array_equal(
        probabilities(single_part_model, train), probabilities(subtree_model, train)
    )


def test_forest_broadcast_is_reused_across_scoring_calls(train, held, monkeypatch):
    model = Forest(trees=2).fit(train)
    expected = probabilities(model, held)
    monkeypatch.setattr(model.parts, "collect", None)
    assert np.array_equal(probabilities(model, held), expected)


@pytest.mark.parametrize("rows", [1, 10**5, 10**9, 10**13])
def test_top_levels_of_tree_batch_stay_within_node_limit(rows):
    settings = Forest(trees=300)
    subtree_threshold, trees_per_batch = settings.division(rows, 9)
    assert (
        0
        < trees_per_batch * (3 + 8 * rows // subtree_threshold)
        <= settings.max_wave_nodes
    )


def test_shuffle_records_use_one_bit_per_binary_feature():
    max_bin_indices = np.array([31, 5] + [1] * 70)
    cuts = np.where(np.arange(NUM_BINS - 1) < max_bin_indices[:, None], 0.0, np.inf)
    bins = np.random.default_rng(0).integers(
        max_bin_indices + 1, size=(50, 72), dtype="u1"
    )
    planes = parcels.get_bit_planes(cuts)
    records = np.column_stack(
        [parcels.pack_bins(bins, planes), np.full(50, 7, np.uint8)]
    )
    _, _, decoded_bins, trailing_bytes = parcels.decode_payloads(
        pa.table(parcels.wrap(0, np.zeros(50, int), records)), planes, 1
    )
    assert (
        records.shape[1] == 11
        and np.array_equal(decoded_bins, bins)
        and (trailing_bytes == 7).all()
    )


def test_large_group_of_duplicate_rows_is_excluded_from_subtrees(spark):
    features = FEATURES.copy()
    features[::3] = features[0]
    df = materialize(make_encoded_df(spark, features, LABELS).coalesce(2))
    model = Forest(trees=2, bootstrap=False, max_subtree_cells=300).fit(df)
    subtree_row_counts = [
        np.frombuffer(part.nodes, gini.NODE_DTYPE)["rows"][0]
        for part in model.parts.where("root >= 0").collect()
    ]
    assert max(subtree_row_counts) <= 100
    assert probabilities(model, df)[::3] == pytest.approx(LABELS[::3].mean())


@pytest.mark.parametrize(
    "learner",
    [Forest(trees=20), Boosting(trees=2), Logistic()],
    ids=lambda learner: type(learner).__name__,
)
def test_fit_accepts_single_class_and_rejects_empty_input(spark, learner):
    df = make_encoded_df(spark, FEATURES[:2], [1, 1])
    assert probabilities(learner.fit(df), df).min() > 0.8
    with pytest.raises(ValueError, match="no labelled rows"):
        learner.fit(df.limit(0))


def test_network_gradients_match_finite_differences():
    stack = (
        Layer(5, 0.3, "after", 0.01),
        Layer(5, 0.2, "after", residual=True),
        Layer(4, normalize="before"),
        Layer(3),
    )
    features = FEATURES[:16]
    labels = LABELS[:16]
    rng = np.random.default_rng(0)
    flat_weights = layers.init_weights(stack, features.shape[1], rng)
    flat_weights = flat_weights + rng.normal(0, 0.1, len(flat_weights))

    def run_forward(params):
        weights = layers.unflatten(params.copy(), stack, features.shape[1])
        return weights, *layers.forward(
            stack, weights, features, np.random.default_rng(1)
        )

    def compute_loss(params):
        weights, margins, _ = run_forward(params)
        return np.sum(np.logaddexp(0, margins) - labels * margins) + 0.01 * np.sum(
            weights[0]["matrix"] ** 2
        )

    weights, margins, tape = run_forward(flat_weights)
    gradient = np.zeros_like(flat_weights)
    layers.backward(
        stack,
        weights,
        tape,
        sigmoid(margins) - labels,
        layers.unflatten(gradient, stack, features.shape[1]),
    )
    assert gradient == pytest.approx(
        [
            (compute_loss(flat_weights + step) - compute_loss(flat_weights - step))
            / 2e-6
            for step in np.eye(len(flat_weights)) * 1e-6
        ],
        abs=1e-5,
    )


def test_network_early_stopping_restores_best_epoch(train, held):
    model = Network(
        (Layer(64, normalize="after"), Layer(32)), patience=3, learning_rate=0.02
    ).fit(train, held)
    best_metrics = model.history[model.best_epoch - 1]
    probs = probabilities(model, held)
    assert len(model.history) == model.best_epoch + 3
    assert best_metrics.val_loss == min(epoch.val_loss for epoch in model.history)
    assert best_metrics.val_loss == pytest.approx(
        -np.mean(np.log(np.where(HELD_LABELS == 1, probs, 1 - probs))), abs=1e-5
    )
    curves = model.learning_curves(train, held).collect()
    (best_row,) = (epoch for epoch in curves if epoch.is_best)
    assert (
        len(curves) == len(model.history) and best_row.val_loss == best_metrics.val_loss
    )
    assert (
        best_row.val_auc == pytest.approx(auc(HELD_LABELS, probs), abs=1e-12)
        and best_row.val_auc > 0.85
    )
    assert best_row.train_auc == pytest.approx(
        auc(LABELS, probabilities(model, train)), abs=1e-12
    )
    assert best_metrics.val_recall == np.mean(probs[HELD_LABELS == 1] > 0.5)


def test_sharded_network_training_is_independent_of_core_count(
    train, held, monkeypatch
):
    settings = Network(
        (Layer(16, dropout=0.1),), 8, learning_rate=0.05, shard_rows=100, averagings=2
    )
    probs_per_run = []
    for cores in (2, 8):
        monkeypatch.setattr(network, "shard_count", lambda *_, tasks=cores: tasks)
        probs_per_run.append(
            probabilities(settings.fit(train.repartition(cores), held), held)
        )
    assert np.array_equal(*probs_per_run) and auc(HELD_LABELS, probs_per_run[0]) > 0.85


def test_learning_rate_halves_after_five_epoch_plateau():
    settings = Network((), min_rate=0.0003)
    history = [
        EpochMetrics(epoch, 0, loss, 0, 0)
        for epoch, loss in enumerate([0.7, 0.6] + [0.59995] * 16, start=1)
    ]
    rates = [settings.rate_after(history[:epochs]) for epochs in range(19)]
    assert rates == [0.001] * 7 + [0.0005] * 5 + [0.0003] * 7


@pytest.mark.parametrize(
    "learner",
    [
        Forest(trees=3),
        Boosting(trees=3),
        Network((Layer(4, normalize="before"),), max_epochs=2),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_save_and_load_preserves_model_scores(spark, train, held, tmp_path, learner):
    model = learner.fit(train)
    for _ in range(2):
        model.save(spark, str(tmp_path))
    assert np.array_equal(
        probabilities(type(model).load(spark, str(tmp_path)), held),
        probabilities(model, held),
    )
