"""Classification metrics and costs, with a delay as the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from laytime.functions.numbers import safe_divide

# Cost in dollars per missed delay and per false alarm.
FALSE_NEGATIVE_COST = 10_000
FALSE_POSITIVE_COST = 1_000

# Targets a release must exceed, and the metrics of the untuned baseline model.
METRIC_TARGETS = {"recall": 0.55, "f1": 0.45, "auc": 0.72}
BASELINE_METRICS = {"recall": 0.194, "f1": 0.285, "auc": 0.627}

CONFUSION_COLS = ("tp", "fp", "fn", "tn")
METRIC_EXPRS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
}
TOTAL_COUNT = "(tp + fp + fn + tn)"
FALSE_POSITIVE_RATE = safe_divide("fp", "fp + tn")
COST = f"({FALSE_NEGATIVE_COST} * fn + {FALSE_POSITIVE_COST} * fp)"


def confusion_counts(predicted: str) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for a prediction against the ``delayed`` label."""
    return [
        expr(f"count_if(delayed = 1 AND ({predicted})) AS tp"),
        expr(f"count_if(delayed = 0 AND ({predicted})) AS fp"),
        expr(f"count_if(delayed = 1 AND NOT ({predicted})) AS fn"),
        expr(f"count_if(delayed = 0 AND NOT ({predicted})) AS tn"),
    ]


def metric_select_exprs(*names: str, prefix: str = "") -> list[str]:
    """Return select expressions that compute the named metrics (default: all four) from the confusion counts."""
    return [f"{METRIC_EXPRS[name]} AS {prefix}{name}" for name in names or METRIC_EXPRS]
