"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from laytime.schema import FIELD_TYPES


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts_sql(predicted: str) -> str:
    """Build the four confusion matrix aggregates for a boolean prediction expression."""
    return f"""count(*) FILTER (delayed = 1 AND {predicted}) AS tp,
               count(*) FILTER (delayed = 0 AND {predicted}) AS fp,
               count(*) FILTER (delayed = 1 AND NOT {predicted}) AS fn,
               count(*) FILTER (delayed = 0 AND NOT {predicted}) AS tn"""


def metrics_sql(relation: str, keys: str, predicted: str) -> str:
    """Build a subquery for each group's confusion counts, classification metrics and rank-sum AUC."""
    return f"""(
        SELECT {keys}, tp, fp, fn, tn, tp + fp + fn + tn AS cases,
               (tp + tn) / (tp + fp + fn + tn) AS accuracy, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1,
               (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
        FROM (SELECT {keys}, {confusion_counts_sql(predicted)}, sum(mid_rank * delayed) AS rank_sum
              FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
                              + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS mid_rank
                    FROM {relation})
              GROUP BY {keys}))"""


def score_curve_sql(relation: str, keys: str) -> str:
    """Build a subquery for each group's confusion counts, using every distinct score as a threshold."""
    return f"""(
        SELECT DISTINCT {keys}, probability AS threshold,
               (sum(delayed) OVER above)::BIGINT AS tp, (sum(1 - delayed) OVER above)::BIGINT AS fp,
               (sum(delayed) OVER whole - sum(delayed) OVER above)::BIGINT AS fn,
               (sum(1 - delayed) OVER whole - sum(1 - delayed) OVER above)::BIGINT AS tn
        FROM {relation}
        WINDOW above AS (PARTITION BY {keys} ORDER BY probability DESC), whole AS (PARTITION BY {keys}))"""


def best_f1_sql(relation: str, keys: str) -> str:
    """Build a subquery for the threshold that maximizes F1 in each group, breaking ties by lowest threshold."""
    return f"""(
        SELECT *, tp + fp + fn + tn AS cases, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1
        FROM {score_curve_sql(relation, keys)}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY f1 DESC, threshold) = 1)"""


PRECISION = safe_divide_sql("tp", "tp + fp")
RECALL = safe_divide_sql("tp", "tp + fn")
F1 = safe_divide_sql("2 * tp", "2 * tp + fp + fn")
FLAGGED = "probability >= 0.316::DOUBLE"
RISK_LEVEL = """CASE WHEN probability < 0.3 THEN 'LOW' WHEN probability < 0.5 THEN 'MEDIUM'
                     WHEN probability < 0.7 THEN 'HIGH' ELSE 'CRITICAL' END"""

_DOUBLE_COLUMNS = [name for name, dtype in FIELD_TYPES.items() if dtype == "double"]
FINITE_SHIPMENTS = f"(SELECT * REPLACE ({format_each('IF(isfinite({0}), {0}, NULL) AS {0}', _DOUBLE_COLUMNS)}) FROM shipments)"

LATEST_SCORES = """(
    SELECT * FROM served_scores
    WHERE shipment_id IS NOT NULL AND probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY scored_at DESC, score_id DESC) = 1)"""

LATEST_REPORTS = """(
    SELECT * FROM arrival_reports
    WHERE delayed IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY reported_at DESC, report_id DESC) = 1)"""
