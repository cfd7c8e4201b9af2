"""Exact ROC and precision-recall curves, AUC and decision thresholds for scored rows.

Each row has a ``probability`` and a ``delayed`` label of 0 or 1. ``keys`` are the columns whose groups, such
as models, are evaluated separately. Rows are first aggregated per distinct score, so ties add no overhead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laytime.functions.decisions import MEETS_DEFAULT_THRESHOLD, IS_LIKELY_DELAYED
from laytime.functions.metrics import (
    CONFUSION_COLS,
    FALSE_POSITIVE_COST,
    FALSE_NEGATIVE_COST,
    METRIC_EXPRS,
    confusion_counts,
    metric_select_exprs,
)
from laytime.functions.numbers import safe_divide
from laytime.operators.groups import join_summary, look_up, running_totals
from laytime.session import materialize

_CLASS_COUNTS = ("count_if(delayed = 1) AS late", "count_if(delayed = 0) AS timely")
_CONFUSION_COUNTS = (
    "running_late AS tp",
    "running_timely AS fp",
    "total_late - running_late AS fn",
    "total_timely - running_timely AS tn",
)
# For each on-time row, count the delayed rows with a higher score plus half of those tied with it.
_AUC = "try_divide(sum(timely * (running_late - late / 2)), double(sum(late)) * sum(timely)) AS auc"
_BEST_F1 = f"min_by(struct(probability AS threshold, tp, fp, fn, tn), struct(-{METRIC_EXPRS['f1']}, probability)) AS best"

_SCORE_BINS = 16_384


def _accumulate_by_descending_score(
    score_counts: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str] = ("late", "timely"),
) -> DataFrame:
    return running_totals(
        score_counts, keys, "probability", count_cols, descending=True
    )


def build_score_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct score's ``late`` and ``timely`` counts, and the confusion counts at that threshold."""
    score_counts = scored_df.groupBy(*keys, "probability").agg(
        *map(expr, _CLASS_COUNTS)
    )
    return _accumulate_by_descending_score(score_counts, keys).selectExpr(
        "*", *_CONFUSION_COUNTS
    )


def with_curve_points(
    scored_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Add the counts and rates obtained by using each row's score as an inclusive threshold."""
    curve_points = build_score_curve(scored_df, keys).selectExpr(
        *keys,
        "probability",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, total_late) AS recall",
        "try_divide(fp, total_timely) AS false_positive_rate",
    )
    return look_up(scored_df, curve_points, [*keys, "probability"], spread_by)


def evaluate(
    scored_df: DataFrame, keys: Sequence[str], prediction_expr: str = IS_LIKELY_DELAYED
) -> DataFrame:
    """Compute the confusion counts and metrics of ``prediction_expr``, and the exact ``auc`` of the scores."""
    score_counts = (
        scored_df.groupBy(*keys, "probability")
        .agg(*confusion_counts(prediction_expr))
        .selectExpr("*", "tp + fn AS late", "fp + tn AS timely")
    )
    total_exprs = [f"sum({name}) AS {name}" for name in CONFUSION_COLS]
    summary_df = (
        _accumulate_by_descending_score(score_counts, keys)
        .groupBy(*keys)
        .agg(*map(expr, [*total_exprs, _AUC]))
    )
    return summary_df.selectExpr(*keys, *CONFUSION_COLS, *metric_select_exprs(), "auc")


def find_best_f1_points(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's highest-F1 point from ``build_score_curve``, breaking ties by lowest ``threshold``."""
    best_points = curve.groupBy(*keys).agg(expr(_BEST_F1), expr(_AUC))
    return best_points.select(*keys, "best.*", "auc").selectExpr(
        "*", *metric_select_exprs()
    )


def calibrate(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's best-F1 ``threshold``, the counts and metrics at that threshold, and its ``auc``."""
    return find_best_f1_points(build_score_curve(scored_df, keys), keys)


def precision_recall_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a precision-recall point per distinct score, plus the endpoint with no predicted positives."""
    point_expr = """struct(probability AS threshold, tp + fp AS flagged, tp, tp / (tp + fp) AS precision,
                      coalesce(try_divide(tp, tp + fn), 1D) AS recall)"""
    endpoint_expr = "struct(double(NULL) AS threshold, 0L AS flagged, 0L AS tp, 1D AS precision, 0D AS recall)"
    points_expr = f"IF(tp + fp = late + timely, array({point_expr}, {endpoint_expr}), array({point_expr}))"
    return build_score_curve(scored_df, keys).selectExpr(
        *keys, f"inline({points_expr})"
    )


def roc_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC curve including its origin, dropping intermediate points between two equal steps."""
    is_first = "tp + fp = late + timely"
    point_expr = "struct(probability AS threshold, fp, tp)"
    origin_expr = "struct(double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
    points_expr = (
        f"IF({is_first}, array({origin_expr}, {point_expr}), array({point_expr}))"
    )
    return (
        build_score_curve(scored_df, keys)
        .where(f"{is_first} OR NOT (late <=> next_late AND timely <=> next_timely)")
        .selectExpr(*keys, "total_timely", "total_late", f"inline({points_expr})")
        .selectExpr(
            *keys,
            "threshold",
            "fp",
            "tp",
            "try_divide(fp, total_timely) AS false_positive_rate",
            "try_divide(tp, total_late) AS true_positive_rate",
        )
    )


def find_lowest_cost_thresholds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the threshold that minimizes misclassification cost on validation, and report its cost on test.

    Both values of ``holdout`` share one curve, so the test counts are available at the selected point.
    """
    class_conditions = {
        "val_late": "holdout = 'validation' AND delayed = 1",
        "val_timely": "holdout = 'validation' AND delayed = 0",
        "test_late": "holdout = 'test' AND delayed = 1",
        "test_timely": "holdout = 'test' AND delayed = 0",
    }
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in class_conditions.items()
    )
    score_counts = scored_df.groupBy(*keys, "probability").agg(*count_exprs)
    candidate_expr = f"""struct(
        {FALSE_NEGATIVE_COST} * (total_val_late - running_val_late) + {FALSE_POSITIVE_COST} * running_val_timely AS val_cost,
        probability AS threshold,
        total_test_late - running_test_late AS test_missed,
        running_test_timely AS test_false_alarms)"""
    return (
        _accumulate_by_descending_score(score_counts, keys, list(class_conditions))
        .groupBy(*keys)
        .agg(
            expr(
                f"min({candidate_expr}) FILTER (WHERE val_late + val_timely > 0) AS best"
            ),
            expr(
                f"sum(IF({MEETS_DEFAULT_THRESHOLD}, {FALSE_POSITIVE_COST} * test_timely, {FALSE_NEGATIVE_COST} * test_late)) AS at_default"
            ),
        )
        .where("best IS NOT NULL")
        .selectExpr(
            *keys,
            "best.threshold",
            "best.val_cost",
            "best.test_missed",
            "best.test_false_alarms",
            f"{FALSE_NEGATIVE_COST} * best.test_missed + {FALSE_POSITIVE_COST} * best.test_false_alarms AS test_cost",
            "at_default AS test_cost_at_default",
        )
    )


def approximate_auc(
    scored_df: DataFrame, keys: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Estimate ROC AUC from a histogram of the scores, to within ``max_error``."""
    count_exprs = ("sum(late + timely) AS cases", "sum(late) AS delayed_cases")
    # Only pairs within a bin of multiple distinct scores can be miscounted, each by at most 0.5.
    error_bound = safe_divide(
        "sum(IF(mixed, late / 2 * timely, 0))", "double(sum(late)) * sum(timely)"
    )
    return _aggregate_with_exact_fallback(
        scored_df, keys, [*count_exprs, _AUC], error_bound, max_error
    )


def approximate_best_f1(
    scored_df: DataFrame, keys: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Use a histogram of the scores to find a threshold whose true F1 is within ``max_error`` of the best."""
    # At best, a threshold inside a bin includes all of its true positives and none of its false positives.
    f1_upper_bound = safe_divide("2 * tp", "2 * tp + fp - IF(mixed, timely, 0) + fn")
    best_points = _aggregate_with_exact_fallback(
        scored_df,
        keys,
        [_BEST_F1],
        f"max({f1_upper_bound}) - max({METRIC_EXPRS['f1']})",
        max_error,
    )
    return best_points.select(*keys, "best.*").selectExpr(
        *keys,
        "tp + fp + fn + tn AS cases",
        "tp + fn AS delayed_cases",
        "threshold",
        *metric_select_exprs("f1"),
    )


def _build_binned_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the same curve as ``build_score_curve``, but only at the lowest score of each fixed-width bin."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    running_exprs = [
        f"sum({name}) OVER ({partition_clause} ORDER BY bin DESC) AS running_{name}"
        for name in ("late", "timely")
    ]
    total_exprs = [
        f"sum({name}) OVER ({partition_clause}) AS total_{name}"
        for name in ("late", "timely")
    ]
    score_range_exprs = (
        "min(probability) AS probability",
        "min(probability) < max(probability) AS mixed",
    )
    return (
        scored_df.groupBy(*keys, expr(f"int(probability * {_SCORE_BINS}) AS bin"))
        .agg(*map(expr, _CLASS_COUNTS + score_range_exprs))
        .selectExpr("*", *running_exprs, *total_exprs)
        .selectExpr("*", *_CONFUSION_COUNTS)
    )


def _aggregate_with_exact_fallback(
    scored_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: list[str],
    error_bound: str,
    max_error: float,
) -> DataFrame:
    """Aggregate the binned curve, using the exact curve for groups whose ``error_bound`` exceeds ``max_error``."""
    estimates = materialize(
        _build_binned_curve(scored_df, keys)
        .groupBy(*keys)
        .agg(*map(expr, [*agg_exprs, f"{error_bound} AS error"]))
    )
    accepted_estimates = estimates.where(f"error <= {max_error}D").drop("error")
    fallback_groups = estimates.where(f"error > {max_error}D").select(*keys, "error")
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_df = join_summary(scored_df, fallback_groups, keys, spread_by="*").where(
        "error IS NOT NULL"
    )
    return accepted_estimates.unionByName(
        build_score_curve(fallback_df, keys).groupBy(*keys).agg(*map(expr, agg_exprs))
    )
