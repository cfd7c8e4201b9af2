"""Evaluation reports for scored cases (rows with ``probability`` and a 0/1 ``delayed`` label), grouped by ``keys``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laytime.functions.decisions import (
    CONFIDENCE,
    MEETS_DEFAULT_THRESHOLD,
    IS_LIKELY_DELAYED,
    class_name,
    risk_level,
)
from laytime.functions.metrics import (
    BASELINE_METRICS,
    TOTAL_COUNT,
    FALSE_POSITIVE_COST,
    METRIC_TARGETS,
    FALSE_NEGATIVE_COST,
    METRIC_EXPRS,
    confusion_counts,
    metric_select_exprs,
)
from laytime.functions.numbers import double, bucket_index, safe_divide
from laytime.operators.curves import evaluate
from laytime.operators.groups import join_summary
from laytime.schema import LABELLED, VALID_SCORE
from laytime.session import materialize

SWEEP_THRESHOLDS = tuple((49 + 3 * step) / 245 for step in range(50))
HISTOGRAM_BINS = 30
CONFIDENCE_CUTOFFS_PCT = tuple(range(50, 100, 5))


def join_scores_to_labels(scores: DataFrame, shipments: DataFrame) -> DataFrame:
    """Deduplicate the valid scores in an export and join them to labelled shipments."""
    return (
        scores.where(VALID_SCORE)
        .distinct()
        .join(shipments.where(LABELLED), "shipment_id")
    )


def confusion(
    cases: DataFrame,
    keys: Sequence[str],
    prediction_expr: str = MEETS_DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each group."""
    return cases.groupBy(*keys).agg(*confusion_counts(prediction_expr))


def confusion_matrix(
    cases: DataFrame,
    keys: Sequence[str],
    prediction_expr: str = MEETS_DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each group's confusion matrix in long format, with each cell's share of its actual class."""
    stack_expr = """stack(4,
        'On Time', 'On Time', tn, tn + fp, 'On Time', 'Delayed', fp, tn + fp,
        'Delayed', 'On Time', fn, fn + tp, 'Delayed', 'Delayed', tp, fn + tp) AS (actual, predicted, cases, support)"""
    return (
        confusion(cases, keys, prediction_expr)
        .selectExpr(*keys, stack_expr)
        .selectExpr(
            *keys,
            "actual",
            "predicted",
            "cases",
            f"{safe_divide('cases', 'support')} AS share_of_actual",
        )
    )


def per_class_report(
    cases: DataFrame,
    keys: Sequence[str],
    prediction_expr: str = MEETS_DEFAULT_THRESHOLD,
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    on_time = [
        safe_divide("tn", "tn + fn"),
        safe_divide("tn", "tn + fp"),
        safe_divide("2 * tn", "2 * tn + fp + fn"),
    ]
    delayed = [METRIC_EXPRS["precision"], METRIC_EXPRS["recall"], METRIC_EXPRS["f1"]]
    entries = {
        "On Time": [*on_time, "tn + fp"],
        "Delayed": [*delayed, "tp + fn"],
        "accuracy": ["NULL", "NULL", METRIC_EXPRS["accuracy"], TOTAL_COUNT],
        "macro avg": [
            *(f"({a} + {b}) / 2" for a, b in zip(on_time, delayed)),
            TOTAL_COUNT,
        ],
        "weighted avg": [
            *(
                f"({a} * (tn + fp) + {b} * (tp + fn)) / {TOTAL_COUNT}"
                for a, b in zip(on_time, delayed)
            ),
            TOTAL_COUNT,
        ],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(exprs)}" for entry, exprs in entries.items()
    )
    return confusion(cases, keys, prediction_expr).selectExpr(
        *keys,
        f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support)",
    )


def risk_level_performance(
    cases: DataFrame,
    keys: Sequence[str],
    prediction_expr: str = MEETS_DEFAULT_THRESHOLD,
) -> DataFrame:
    """Report case counts, recall and precision for each risk level."""
    cases_with_risk = cases.selectExpr("*", f"{risk_level()} AS risk_level")
    return confusion(
        cases_with_risk, [*keys, "risk_level"], prediction_expr
    ).selectExpr(
        *keys,
        "risk_level",
        f"{TOTAL_COUNT} AS cases",
        "tp + fn AS delayed_cases",
        "tp + fp AS flagged",
        *metric_select_exprs("recall", "precision"),
    )


def cost_savings(
    cases: DataFrame,
    keys: Sequence[str],
    prediction_expr: str = MEETS_DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute false negative and false positive costs, and the savings relative to the baseline miss rate."""
    baseline_cost_per_delay = round(
        FALSE_NEGATIVE_COST * (1 - BASELINE_METRICS["recall"])
    )
    return (
        confusion(cases, keys, prediction_expr)
        .selectExpr(
            *keys,
            "tp + fn AS delayed_cases",
            "fn AS missed",
            "fp AS false_alarms",
            f"{baseline_cost_per_delay} * (tp + fn) AS baseline_cost",
            f"{FALSE_NEGATIVE_COST} * fn AS missed_cost",
            f"{FALSE_POSITIVE_COST} * fp AS false_alarm_cost",
        )
        .selectExpr("*", "baseline_cost - missed_cost AS savings")
        .selectExpr("*", "savings - false_alarm_cost AS net_savings")
    )


def goal_check(
    cases: DataFrame,
    keys: Sequence[str],
    prediction_expr: str = MEETS_DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare recall, F1 and AUC with the release targets and the baseline."""
    stack_args = ", ".join(
        f"'{name}', {name}, {target}D, {BASELINE_METRICS[name]}D"
        for name, target in METRIC_TARGETS.items()
    )
    return (
        evaluate(cases, keys, prediction_expr)
        .selectExpr(
            *keys,
            f"stack({len(METRIC_TARGETS)}, {stack_args}) AS (metric, achieved, goal, baseline)",
        )
        .selectExpr(
            *keys,
            "metric",
            "achieved",
            "goal",
            "coalesce(achieved > goal, false) AS goal_met",
            "baseline",
            "achieved / baseline AS improvement",
        )
    )


def _count_at_cutoffs(
    cases: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    cutoffs: Sequence[float],
    predicates: Mapping[str, str],
) -> DataFrame:
    """Count the cases matching each predicate on either side of each ascending cutoff, indexed by ``step``.

    ``above_<name>`` includes cases equal to the cutoff; ``below_<name>`` counts the rest. Cases are
    pre-aggregated into buckets between cutoffs to avoid replicating every case for each cutoff.
    """
    bucket_counts = cases.groupBy(
        *keys, expr(f"{bucket_index(value_expr, cutoffs, inclusive=True)} AS reached")
    ).agg(
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in predicates.items()
        )
    )
    above_exprs = [
        f"sum(IF(step < reached, {name}, 0)) AS above_{name}" for name in predicates
    ]
    below_exprs = [
        f"sum(IF(step < reached, 0, {name})) AS below_{name}" for name in predicates
    ]
    exploded = bucket_counts.selectExpr(
        "*", f"explode(sequence(0, {len(cutoffs) - 1})) AS step"
    )
    return exploded.groupBy(*keys, "step").agg(*map(expr, above_exprs + below_exprs))


def threshold_sweep(
    cases: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute precision, recall and F1 at each threshold. Thresholds must be in ascending order."""
    predicates = {"late": "delayed = 1", "timely": "delayed = 0"}
    return (
        _count_at_cutoffs(cases, keys, "probability", thresholds, predicates)
        .selectExpr(
            *keys,
            "step",
            f"array({', '.join(map(double, thresholds))})[step] AS threshold",
            "above_late AS tp",
            "above_timely AS fp",
            "below_late AS fn",
        )
        .selectExpr("*", *metric_select_exprs("precision", "recall", "f1"))
    )


def automation_tradeoff(
    cases: DataFrame,
    keys: Sequence[str],
    cutoffs_pct: Sequence[int] = CONFIDENCE_CUTOFFS_PCT,
) -> DataFrame:
    """Report workload and accuracy when only cases at or above each confidence cutoff are decided automatically."""
    predicates = {
        "cases": "true",
        "hits": f"({IS_LIKELY_DELAYED}) = (delayed = 1)",
        "misses": f"delayed = 1 AND NOT {IS_LIKELY_DELAYED}",
    }
    return _count_at_cutoffs(
        cases, keys, CONFIDENCE, [pct / 100 for pct in cutoffs_pct], predicates
    ).selectExpr(
        *keys,
        f"array({', '.join(map(str, cutoffs_pct))})[step] AS cutoff_pct",
        "above_cases AS automatic_cases",
        "below_cases AS manual_cases",
        "try_divide(above_hits, above_cases) AS automatic_accuracy",
        "above_misses AS automatic_missed",
    )


def with_bins(
    cases: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Add each group's score range (``lo``, ``hi``) and each case's equal-width ``bin`` within that range."""
    ranges = (
        cases.groupBy(*keys)
        .agg(expr("min(probability) AS low"), expr("max(probability) AS high"))
        .selectExpr(
            *keys,
            "IF(low = high, low - 0.5D, low) AS lo",
            "IF(low = high, high + 0.5D, high) AS hi",
        )
    )
    bin_expr = f"least({num_bins - 1}, int((probability - lo) / (hi - lo) * {num_bins})) AS bin"
    return join_summary(cases, ranges, keys, spread_by).selectExpr("*", bin_expr)


def score_histogram(
    cases: DataFrame, keys: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count cases per class in equal-width bins over each group's score range, including empty bins."""
    score_counts = materialize(cases.groupBy(*keys, "probability", "delayed").count())
    return (
        with_bins(score_counts, keys, "probability", num_bins)
        .groupBy(*keys, "lo", "hi", expr("bin AS filled"), "delayed")
        .agg(expr("sum(count) AS count"))
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin")
        .groupBy(*keys, "bin")
        .agg(
            expr(f"min(lo + bin * (hi - lo) / {num_bins}) AS bin_low"),
            expr(f"min(lo + (bin + 1) * (hi - lo) / {num_bins}) AS bin_high"),
            expr("sum(IF(filled = bin AND delayed = 0, count, 0)) AS on_time_cases"),
            expr("sum(IF(filled = bin AND delayed = 1, count, 0)) AS delayed_cases"),
        )
    )


def result_table(
    cases: DataFrame,
    feature_cols: Sequence[str],
    prediction_expr: str = MEETS_DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each case's ``feature_cols`` with its actual and predicted class, formatted for display."""
    return cases.selectExpr(
        "shipment_id",
        *feature_cols,
        f"{class_name('delayed = 1')} AS actual",
        f"{class_name(prediction_expr)} AS predicted",
        "concat(CAST(100 * probability AS decimal(4, 1)), '%') AS probability_text",
        f"({prediction_expr}) = (delayed = 1) AS is_match",
    )
