"""Evaluation, threshold tuning and ensembling jobs over exported holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from laytime.functions.features import TOTAL_CONGESTION, nullify_non_finite
from laytime.functions.metrics import (
    TOTAL_COUNT,
    CONFUSION_COLS,
    METRIC_EXPRS,
    metric_select_exprs,
)
from laytime.functions.numbers import double
from laytime.operators import curves, ensembles, evaluation
from laytime.schema import LABELLED
from laytime.session import collect_at_most, new_output_path
from laytime.sources import metadata
from laytime.sources.documents import write_json
from laytime.sources.tables import read_table, write_report

MAIN_MODEL = "tuned_forest"
MAIN_NETWORK = "simple_net"
MEMBER_FAMILIES = {
    MAIN_MODEL: "ML",
    MAIN_NETWORK: "DL",
    "deep_net": "DL",
    "residual_net": "DL",
}
MAX_PUBLISHED_MODELS = 100_000

_MODEL_KEYS = ["model_name"]
_EMPTY_METRICS = (
    dict.fromkeys(CONFUSION_COLS, 0) | dict.fromkeys(METRIC_EXPRS, 0.0) | {"auc": None}
)


def _load_cases(
    spark: SparkSession, data_dir: str, holdout: str | None = None
) -> DataFrame:
    scores_df = read_table(spark, data_dir, "holdout_scores")
    filtered_df = scores_df.where(f"holdout = '{holdout}'") if holdout else scores_df
    return evaluation.join_scores_to_labels(
        filtered_df, read_table(spark, data_dir, "shipments")
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve, using every distinct test score as a threshold."""
    return curves.precision_recall_points(
        _load_cases(spark, data_dir, "test"), _MODEL_KEYS
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve on the test set, dropping redundant intermediate points."""
    return curves.roc_points(_load_cases(spark, data_dir, "test"), _MODEL_KEYS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC on the validation and test sets, to within 0.001."""
    return curves.approximate_auc(
        _load_cases(spark, data_dir), [*_MODEL_KEYS, "holdout"]
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's validation F1."""
    return curves.calibrate(
        _load_cases(spark, data_dir, "validation"), _MODEL_KEYS
    ).selectExpr(
        "model_name",
        f"{TOTAL_COUNT} AS cases",
        "threshold",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
    )


def best_f1_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold per model whose validation F1 is within 0.002 of the maximum, without sorting scores."""
    return curves.approximate_best_f1(
        _load_cases(spark, data_dir, "validation"), _MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision, recall and F1 at 50 thresholds from 0.2 to 0.8."""
    return evaluation.threshold_sweep(_load_cases(spark, data_dir, "test"), _MODEL_KEYS)


def lowest_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold minimizing each model's validation misclassification cost, and compute its test cost."""
    return curves.find_lowest_cost_thresholds(_load_cases(spark, data_dir), _MODEL_KEYS)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's test scores for on-time and delayed shipments."""
    return evaluation.score_histogram(_load_cases(spark, data_dir, "test"), _MODEL_KEYS)


def model_test_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models by test F1 and write their confusion counts, metrics and AUC to CSV."""
    families_df = read_table(spark, data_dir, "model_registry").select(
        "model_name", "family"
    )
    rank_expr = "row_number() OVER (ORDER BY f1 DESC, model_name) AS rank"
    ranked_df = (
        curves.evaluate(_load_cases(spark, data_dir, "test"), _MODEL_KEYS)
        .join(families_df, "model_name", "left")
        .selectExpr(
            "model_name", "family", rank_expr, *CONFUSION_COLS, *METRIC_EXPRS, "auc"
        )
    )
    return write_report(
        ranked_df,
        f"{output_dir or new_output_path(spark, 'metrics')}/model_comparison",
        "rank",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on the test set at the default threshold."""
    return evaluation.confusion_matrix(
        _load_cases(spark, data_dir, "test"), _MODEL_KEYS
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class and averaged precision, recall and F1 on the test set."""
    return evaluation.per_class_report(
        _load_cases(spark, data_dir, "test"), _MODEL_KEYS
    )


def risk_level_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision and recall by risk level."""
    return evaluation.risk_level_performance(
        _load_cases(spark, data_dir, "test"), _MODEL_KEYS
    )


def cost_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false negative and false positive costs, and its savings over the baseline."""
    return evaluation.cost_savings(_load_cases(spark, data_dir, "test"), _MODEL_KEYS)


def goal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's test recall, F1 and AUC against the release goals."""
    return evaluation.goal_check(_load_cases(spark, data_dir, "test"), _MODEL_KEYS)


def manual_review_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute manual review volume and automated prediction accuracy at each confidence cutoff."""
    return evaluation.automation_tradeoff(
        _load_cases(spark, data_dir, "test"), _MODEL_KEYS
    )


def batch_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test shipment's key features, its label and the main model's prediction."""
    cases_df = nullify_non_finite(
        _load_cases(spark, data_dir, "test").where(f"model_name = '{MAIN_MODEL}'")
    )
    feature_exprs = [
        "vessel_type",
        "vessel_age_years",
        "weather_risk_score",
        f"{TOTAL_CONGESTION} AS congestion",
    ]
    return evaluation.result_table(cases_df, feature_exprs)


def _load_member_scores_and_weights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    """Return the ensemble members' pivoted test scores and their validation F1 weights."""
    scores_df = read_table(spark, data_dir, "holdout_scores").where("holdout = 'test'")
    members = list(MEMBER_FAMILIES)
    return ensembles.pivot_member_scores(
        scores_df, members
    ), ensembles.compute_f1_weights(_load_cases(spark, data_dir, "validation"), members)


def _load_candidate_cases(
    spark: SparkSession, data_dir: str, candidates: list[str]
) -> DataFrame:
    member_scores_df, weights = _load_member_scores_and_weights(spark, data_dir)
    labels_df = (
        read_table(spark, data_dir, "shipments")
        .where(LABELLED)
        .select("shipment_id", "delayed")
    )
    return ensembles.score_candidates(
        member_scores_df.join(labels_df, "shipment_id"), weights, candidates
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine four models' test scores by simple average, F1-weighted average and majority vote."""
    return ensembles.ensemble_decisions(
        *_load_member_scores_and_weights(spark, data_dir)
    )


def ensemble_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the three ensemble strategies on the test set and write the metrics to CSV."""
    cases_df = _load_candidate_cases(spark, data_dir, list(ensembles.STRATEGIES))
    metrics_df = curves.evaluate(cases_df, ["candidate"], "is_delayed").selectExpr(
        "candidate AS strategy", f"{TOTAL_COUNT} AS cases", *METRIC_EXPRS, "auc"
    )
    return write_report(
        metrics_df,
        f"{output_dir or new_output_path(spark, 'ensembles')}/ensemble_results",
    )


def final_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best individual model or ensemble by F1 on the same test shipments."""
    families = ensembles.get_candidate_families(MEMBER_FAMILIES)
    confusion_df = evaluation.confusion(
        _load_candidate_cases(spark, data_dir, list(families)),
        ["candidate"],
        "is_delayed",
    )
    return ensembles.rank_candidates(
        confusion_df.selectExpr("*", *metric_select_exprs("f1")), families
    ).selectExpr(
        "candidate",
        "family",
        f"{TOTAL_COUNT} AS cases",
        "tp",
        "fp",
        "fn",
        "f1",
        "rank",
        "selected",
    )


def network_fallback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each holdout shipment by its network score, falling back to the main model if it has none."""
    return ensembles.fallback_decisions(
        read_table(spark, data_dir, "holdout_scores"), MAIN_NETWORK, MAIN_MODEL
    )


def publish_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune each model's threshold, write the best model's metadata to JSON, and return it as read back."""
    thresholds_df = curves.calibrate(
        _load_cases(spark, data_dir, "validation"), _MODEL_KEYS
    )
    ranking = collect_at_most(thresholds_df, MAX_PUBLISHED_MODELS, "models")
    ranking.sort(key=lambda row: (-row.f1, row.model_name))
    document = {
        "project_info": metadata.project_info(),
        "model_comparison": metadata.build_comparison_entry(ranking),
    }
    if ranking:
        best_row = ranking[0]
        test_df = _load_cases(spark, data_dir, "test")
        best_model_test_df = test_df.where(test_df.model_name == best_row.model_name)
        test_metrics = (
            curves.evaluate(
                best_model_test_df,
                _MODEL_KEYS,
                f"probability >= {double(best_row.threshold)}",
            ).first()
            or _EMPTY_METRICS
        )
        document["data_info"] = {
            "val_samples": sum(best_row[name] for name in CONFUSION_COLS),
            "test_samples": sum(test_metrics[name] for name in CONFUSION_COLS),
        }
        document["best_model"] = metadata.build_best_model_entry(
            best_row.model_name, best_row.threshold, best_row, test_metrics
        )

    path = f"{output_dir or new_output_path(spark, 'published')}/metadata.json"
    write_json(spark, path, document)
    return (
        metadata.read_metadata(spark, path)
        .where("best_model IS NOT NULL")
        .selectExpr("best_model.*", "model_comparison")
        .selectExpr(
            "name AS model_name",
            "size(model_comparison) AS models_compared",
            "optimal_threshold AS threshold",
            "validation_metrics.precision AS val_precision",
            "validation_metrics.recall AS val_recall",
            "validation_metrics.f1_score AS val_f1",
            "confusion_matrix.true_positives AS tp",
            "confusion_matrix.false_positives AS fp",
            "confusion_matrix.false_negatives AS fn",
            "confusion_matrix.true_negatives AS tn",
            "test_metrics.accuracy",
            "test_metrics.precision",
            "test_metrics.recall",
            "test_metrics.f1_score AS f1",
            "test_metrics.auc",
        )
    )
