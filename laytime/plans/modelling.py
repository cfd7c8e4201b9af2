"""Jobs for training, comparing, tuning and explaining individual models."""

from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from laytime.functions.decisions import IS_LIKELY_DELAYED
from laytime.functions.metrics import (
    TOTAL_COUNT,
    CONFUSION_COLS,
    METRIC_EXPRS,
    metric_select_exprs,
)
from laytime.models import catalog, tuning
from laytime.models.base import Learner, Model
from laytime.models.network import Network, NetworkModel
from laytime.models.production import Calibrated, data_info, fit_recall_model
from laytime.models.store import UNCALIBRATED, ModelBundle
from laytime.models.study import Study, score_all
from laytime.operators import explanation
from laytime.operators.components import Components
from laytime.operators.curves import evaluate
from laytime.operators.evaluation import confusion
from laytime.plans.preparation import load_study
from laytime.session import (
    new_output_path,
    materialize,
    map_concurrently,
    run_concurrently,
)
from laytime.sources.metadata import project_info
from laytime.sources.tables import create_small_table, write_report

_PREDICTED = f"int({IS_LIKELY_DELAYED}) AS predicted"


def _fit_baseline(study: Study, name: str) -> Model:
    return study.fit({name: (catalog.BASELINES | catalog.BASELINE_NETWORKS)[name]})[
        name
    ]


def _disable_learning_curves(learners: Mapping[str, Learner]) -> dict[str, Learner]:
    """Return the learners with network training loss tracking disabled, for jobs that report no learning curves."""
    return {
        name: (
            replace(learner, track_train_loss=False)
            if isinstance(learner, Network)
            else learner
        )
        for name, learner in learners.items()
    }


def _score_test_set(study: Study, name: str, *extra_cols: str) -> DataFrame:
    learners = _disable_learning_curves(catalog.BASELINES | catalog.BASELINE_NETWORKS)
    scores_df = study.fit({name: learners[name]})[name].score(study.rows("test"))
    return scores_df.selectExpr(
        "shipment_id", "delayed", *extra_cols, "probability", _PREDICTED
    )


def _compute_calibrated_scores(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return (
        fit_recall_model(load_study(spark, data_dir, "robust"), name)
        .decisions()
        .drop("model_name")
    )


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression to convergence and score the test set; empty if the training set lacks a class."""
    study = load_study(spark, data_dir, "standard")
    if not all(study.train_classes):
        return create_small_table(
            spark,
            [],
            "shipment_id bigint, delayed int, probability double, predicted int",
        )
    return _score_test_set(study, "logistic_regression")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unpruned decision tree and score the test set."""
    return _score_test_set(load_study(spark, data_dir, "standard"), "decision_tree")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest of 100 unpruned trees on bootstrap samples and score the test set."""
    return _score_test_set(load_study(spark, data_dir, "standard"), "random_forest")


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 shallow gradient-boosted trees and score the test set."""
    return _score_test_set(load_study(spark, data_dir, "standard"), "gradient_boosting")


def support_vector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a support vector classifier and return each test shipment's margin and calibrated probability."""
    return _score_test_set(
        load_study(spark, data_dir, "standard"), "support_vector", "margin"
    )


def nearest_neighbour_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test shipment by majority vote of its five nearest neighbours in the training set."""
    return _score_test_set(
        load_study(spark, data_dir, "standard"), "nearest_neighbour", "neighbour_ids"
    )


def dense_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline dense network with early stopping and score the test set."""
    return _score_test_set(load_study(spark, data_dir, "standard"), "dense_network")


def batch_norm_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deeper, batch-normalized network and score the test set."""
    return _score_test_set(
        load_study(spark, data_dir, "standard"), "batch_norm_network"
    )


def residual_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the residual network and score the test set."""
    return _score_test_set(load_study(spark, data_dir, "standard"), "residual_network")


def network_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense network's loss, ROC AUC and learning rate per epoch."""
    study = load_study(spark, data_dir, "standard")
    return _fit_baseline(study, "dense_network").learning_curves(
        study.rows("train"), study.rows("validation")
    )


def _compute_learning_curves(
    study: Study, networks: Mapping[str, NetworkModel]
) -> DataFrame:
    def compute_model_curves(name: str) -> DataFrame:
        curves_df = networks[name].learning_curves(
            study.rows("train"), study.rows("validation")
        )
        return curves_df.selectExpr(f"'{name}' AS model_name", "*")

    return reduce(
        DataFrame.union,
        map_concurrently(study.shipments.sparkSession, compute_model_curves, networks),
    )


def network_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learning curves for all three baseline networks, to compare when each starts to overfit."""
    study = load_study(spark, data_dir, "standard")
    return _compute_learning_curves(study, study.fit(catalog.BASELINE_NETWORKS))


def baseline_network_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the three baseline networks' learning curves, with test metrics joined to each one's best epoch.

    Writes two reports to ``output_dir``: ``learning_curves`` and ``networks`` (metrics ranked by test F1).
    """
    output_dir = output_dir or new_output_path(spark, "networks")
    study = load_study(spark, data_dir, "standard")
    networks = study.fit(catalog.BASELINE_NETWORKS)
    scores_df = score_all(networks, study.rows("validation", "test"))
    curves_df, metrics_df = run_concurrently(
        spark,
        lambda: write_report(
            _compute_learning_curves(study, networks),
            f"{output_dir}/learning_curves",
            "model_name",
            "epoch",
        ),
        lambda: materialize(evaluate(scores_df, ["model_name", "split"])),
    )
    pivot_exprs = [
        expr(f"max(IF(split = '{split}', {name}, NULL)) AS {prefix}_{name}")
        for split, prefix in (("validation", "val"), ("test", "test"))
        for name in (*METRIC_EXPRS, "auc")
    ]
    rank_expr = "row_number() OVER (ORDER BY test_f1 DESC, model_name) AS rank"
    ranked_df = (
        metrics_df.groupBy("model_name").agg(*pivot_exprs).selectExpr("*", rank_expr)
    )
    write_report(ranked_df, f"{output_dir}/networks", "rank")

    test_metrics_df = metrics_df.where("split = 'test'").selectExpr(
        "*", "true AS is_best"
    )
    return curves_df.join(
        test_metrics_df, ["model_name", "is_best"], "left"
    ).selectExpr(
        *curves_df.columns,
        f"{study.split.rows('test')}L AS test_rows",
        f"{study.split.rows('test', 1)}L AS test_delayed",
        *CONFUSION_COLS,
        "f1 AS test_f1",
        "auc AS test_auc",
    )


def weighted_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production model on oversampled data, tune its threshold, and score validation and test."""
    return _compute_calibrated_scores(spark, data_dir, catalog.PRODUCTION_MODEL)


def deep_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 200 boosted trees of depth 7 on oversampled data, tune the threshold, and score validation and test."""
    return _compute_calibrated_scores(spark, data_dir, "deep_boosting")


def balanced_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the depth-limited forest on oversampled data, tune its threshold, and score validation and test."""
    return _compute_calibrated_scores(spark, data_dir, "balanced_forest")


def extra_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an extra-trees model on oversampled data, tune its threshold, and score validation and test."""
    return _compute_calibrated_scores(spark, data_dir, "extra_trees")


def recall_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both recall-tuned networks on oversampled data, tune their thresholds, and score validation and test."""
    study = load_study(spark, data_dir, "robust")
    return Calibrated.fit(
        study, _disable_learning_curves(catalog.recall_networks(study.class_weights))
    ).decisions()


def recall_network_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both recall-tuned networks by their validation metrics, each at its optimal threshold."""
    study = load_study(spark, data_dir, "robust")
    return Calibrated.fit(
        study, _disable_learning_curves(catalog.recall_networks(study.class_weights))
    ).validation_table()


def recall_network_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both recall-tuned networks on validation at their thresholds, for comparison with the tree models."""
    return recall_network_measures(spark, data_dir).drop("rank")


def pca_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a forest and a network on the retained principal components, score the test set, and write metrics."""
    study = load_study(spark, data_dir, "standard")
    pca = Components.fit(study.rows("train"))
    num_components = pca.needed_for()
    projected_df = materialize(
        pca.project(study.rows("train", "test"), max(1, num_components))
    )
    train_df = projected_df.where("split = 'train'")
    learners = catalog.PCA_MODELS
    models = dict(
        zip(
            learners,
            map_concurrently(
                spark, lambda learner: learner.fit(train_df), learners.values()
            ),
        )
    )
    scores_df = score_all(models, projected_df.where("split = 'test'"))
    metrics_df = confusion(scores_df, ["model_name"], IS_LIKELY_DELAYED).selectExpr(
        "model_name", *metric_select_exprs("accuracy", "f1")
    )
    write_report(
        metrics_df,
        f"{output_dir or new_output_path(spark, 'components')}/component_models",
    )
    return scores_df.selectExpr(
        "model_name",
        "shipment_id",
        "delayed",
        f"{num_components} AS components",
        "probability",
        _PREDICTED,
    )


def cross_validated_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate logistic regression F1 by 5-fold cross-validation, refitting the encoder and model per fold."""
    study = load_study(spark, data_dir, "standard")
    name = "logistic_regression"
    return tuning.cross_validate(
        {name: catalog.BASELINES[name]}, study.folds
    ).selectExpr(
        "fold",
        f"{study.split.rows('train')} - {TOTAL_COUNT} AS fit_rows",
        f"{TOTAL_COUNT} AS held_rows",
        "tp + fn AS held_delayed",
        "tp",
        "fp",
        "fn",
        "f1",
        "avg(f1) OVER () AS mean_f1",
        "stddev_pop(f1) OVER () AS std_f1",
    )


def baseline_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the six baseline models by validation F1 and write them to CSV with their cross-validation scores."""
    leaderboard_df = tuning.leaderboard(
        load_study(spark, data_dir, "standard"), catalog.BASELINES
    )
    return write_report(
        leaderboard_df,
        f"{output_dir or new_output_path(spark, 'leaderboard')}/leaderboard",
        "rank",
    )


def _refit_and_save_best_model(
    study: Study, search_result: tuning.SearchResult, output_dir: str
) -> None:
    """Refit with the best hyperparameters on the full training set, and save the model, parameters and score."""
    best_model_entry = {
        "name": "tuned_model",
        **UNCALIBRATED,
        "parameters": asdict(search_result.best),
        "cross_validated_f1": search_result.mean_f1(search_result.best),
    }
    document = {
        "project_info": project_info(),
        "data_info": data_info(study),
        "best_model": best_model_entry,
    }
    bundle = ModelBundle(
        study.preprocessor, study.fit({"tuned_model": search_result.best}), document
    )
    bundle.save(study.shipments.sparkSession, f"{output_dir}/model")


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: tuning.Grid = catalog.FOREST_GRID,
) -> DataFrame:
    """Run a cross-validated grid search for the random forest, then refit and save the best model."""
    study = load_study(spark, data_dir, "standard")
    search_result = tuning.search_forests(
        catalog.BASELINES["random_forest"], grid, study.folds
    )
    _refit_and_save_best_model(
        study, search_result, output_dir or new_output_path(spark, "forest-search")
    )
    return search_result.table(spark, grid)


def boosting_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: tuning.Grid = catalog.BOOSTING_GRID,
) -> DataFrame:
    """Run a cross-validated grid search for gradient boosting, then refit and save the best model."""
    study = load_study(spark, data_dir, "standard")
    search_result = tuning.search_boosting(
        catalog.BASELINES["gradient_boosting"], grid, study.folds
    )
    _refit_and_save_best_model(
        study, search_result, output_dir or new_output_path(spark, "boosting-search")
    )
    return search_result.table(spark, grid)


def _compute_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    study = load_study(spark, data_dir, "standard")
    importances = _fit_baseline(study, "random_forest").split_totals().gain_shares()
    return explanation.ranked_importances(
        spark, study.preprocessor.encoder.positions(), importances
    )


def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the baseline forest's feature importances, sum them by source column, and write the result to CSV."""
    path = f"{output_dir or new_output_path(spark, 'importance')}/feature_importance"
    return write_report(_compute_forest_importances(spark, data_dir), path, "rank")


def importance_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the baseline forest's ten most important features to at most five recommended actions."""
    return explanation.recommendations(_compute_forest_importances(spark, data_dir))
