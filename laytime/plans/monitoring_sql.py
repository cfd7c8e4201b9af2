"""DuckDB reference queries for the monitoring jobs, run against views of the input tables."""

from laytime.plans.common_sql import (
    FINITE_SHIPMENTS,
    FLAGGED,
    LATEST_REPORTS,
    LATEST_SCORES,
    RISK_LEVEL,
    best_f1_sql,
    format_each,
    metrics_sql,
    safe_divide_sql,
)
from laytime.plans.ingest_sql import SERVING_SETTINGS
from laytime.schema import CATEGORY_FIELDS, NUMERIC_FIELDS

_CASES = f"""(
    SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, probability, delayed
    FROM {LATEST_SCORES} JOIN {LATEST_REPORTS} USING (shipment_id))"""

DECISION_RECORDS = f"""
SELECT score_id, shipment_id, model_name, probability, cutoff AS threshold,
       IF(probability >= cutoff, 'DELAYED', 'ON TIME') AS prediction,
       greatest(probability, 1 - probability) AS confidence, {RISK_LEVEL} AS risk_level,
       CASE risk_level WHEN 'LOW' THEN '#28a745' WHEN 'MEDIUM' THEN '#ffc107'
                       WHEN 'HIGH' THEN '#fd7e14' ELSE '#dc3545' END AS risk_color,
       CASE risk_level WHEN 'LOW' THEN 'Normal monitoring sufficient'
                       WHEN 'MEDIUM' THEN 'Monitor closely, prepare contingency'
                       WHEN 'HIGH' THEN 'Alert logistics team, consider route alternatives'
                       ELSE 'IMMEDIATE ACTION: Contact customer, expedite alternatives' END AS recommendation,
       IF(probability >= cutoff, test_recall, NULL) AS expected_recall
FROM (SELECT DISTINCT *, coalesce(threshold, 0.316) AS cutoff
      FROM served_scores LEFT JOIN ({SERVING_SETTINGS}) USING (model_name) WHERE probability BETWEEN 0 AND 1)
"""

HIGH_VALUE_ALERTS = f"""
SELECT shipment_id, score_id, probability, coalesce(high_value, false) AS high_value,
       IF(high_value, 0.35::DOUBLE, 0.316::DOUBLE) AS threshold, probability > 0.6 AS urgent
FROM {LATEST_SCORES} WHERE probability >= threshold
"""

SHIPPER_TOP_RISKS = f"""
SELECT shipper_id, (row_number() OVER (PARTITION BY shipper_id ORDER BY probability DESC, shipment_id))::INT AS rank,
       shipment_id, probability, {RISK_LEVEL} AS risk_level,
       count(*) OVER (PARTITION BY shipper_id) AS at_risk_shipments
FROM {LATEST_SCORES} JOIN shipments USING (shipment_id)
WHERE {FLAGGED} AND shipper_id IS NOT NULL QUALIFY rank <= 10
"""

MONTHLY_FALSE_ALARMS = f"""
SELECT month_start, cases, tp + fn AS delayed_cases, tp + fp AS alarms, fp AS false_alarms, fn AS missed,
       (tp + fn) / cases AS delay_rate, {safe_divide_sql("fp", "fp + tn")} AS false_alarm_rate, recall
FROM {metrics_sql(_CASES, "month_start", FLAGGED)}
"""

MONTHLY_THRESHOLDS = f"""
WITH months AS (
    SELECT model_name, month_start, cases, threshold AS best_threshold, f1 AS best_f1,
           coalesce(lag(threshold) OVER (PARTITION BY model_name ORDER BY month_start), 0.316) AS carried_threshold
    FROM {best_f1_sql(_CASES, "model_name, month_start")}),
carried AS (SELECT * FROM {_CASES} JOIN months USING (model_name, month_start))
SELECT months.*, f1 AS carried_f1, fp AS carried_false_alarms
FROM months JOIN {metrics_sql("carried", "model_name, month_start", "probability >= carried_threshold")}
USING (model_name, month_start)
"""

LIVE_MODEL_COMPARISON = f"""
WITH costs AS (
    SELECT model_name, avg(cost) AS mean_cost, stddev_samp(cost) / sqrt(count(*)) AS cost_std_error
    FROM (SELECT model_name, IF({FLAGGED}, 1000 * (1 - delayed), 10000 * delayed) AS cost FROM {_CASES})
    GROUP BY model_name)
SELECT model_name, cases, tp, fp, fn, f1, auc, mean_cost, cost_std_error
FROM {metrics_sql(_CASES, "model_name", FLAGGED)} JOIN costs USING (model_name)
"""

_SHIPMENTS_WITH_PERIOD = f"""
    SELECT *, departed_at < TIMESTAMP '2025-01-01' AS is_base FROM {FINITE_SHIPMENTS} WHERE departed_at IS NOT NULL
    QUALIFY bool_or(is_base) OVER () AND bool_or(NOT is_base) OVER ()"""
_SHARES = """
    count(*) FILTER (is_base) AS base_rows, count(*) FILTER (NOT is_base) AS current_rows,
    greatest(0.0001, base_rows / sum(base_rows) OVER (PARTITION BY field_name)) AS a,
    greatest(0.0001, current_rows / sum(current_rows) OVER (PARTITION BY field_name)) AS b"""

_NUMERIC_UNPIVOT = (
    "SELECT is_base, '{0}' AS field_name, {0}::DOUBLE AS value FROM dated"
)
NUMERIC_DRIFT = f"""
WITH dated AS ({_SHIPMENTS_WITH_PERIOD}),
cells AS ({format_each(_NUMERIC_UNPIVOT, NUMERIC_FIELDS, " UNION ALL ")}),
ranked AS (
    SELECT field_name, value, count(*) OVER (PARTITION BY field_name ORDER BY value) AS reached,
           count(*) OVER (PARTITION BY field_name) AS size
    FROM cells WHERE is_base AND value IS NOT NULL),
deciles AS (
    SELECT field_name, [{format_each("min(value) FILTER (10 * reached >= {0} * size)", "123456789")}] AS edges
    FROM ranked GROUP BY field_name),
buckets AS (
    SELECT field_name, {_SHARES}
    FROM (SELECT *, IF(value IS NULL, -1, coalesce(len([edge FOR edge IN edges IF edge < value]), 0)) AS bucket
          FROM cells LEFT JOIN deciles USING (field_name))
    GROUP BY field_name, bucket)
SELECT *
FROM (SELECT field_name, avg(value) FILTER (is_base) AS base_mean, avg(value) FILTER (NOT is_base) AS current_mean,
             avg((value IS NULL)::INT) FILTER (is_base) AS base_missing_rate,
             avg((value IS NULL)::INT) FILTER (NOT is_base) AS current_missing_rate
      FROM cells GROUP BY field_name)
JOIN (SELECT field_name, sum((a - b) * ln(a / b)) AS psi FROM buckets GROUP BY field_name) USING (field_name)
"""

_CATEGORY_UNPIVOT = "SELECT is_base, '{0}' AS field_name, coalesce({0}, 'missing') AS field_value FROM dated"
CATEGORY_DRIFT = f"""
WITH dated AS ({_SHIPMENTS_WITH_PERIOD}), cells AS ({format_each(_CATEGORY_UNPIVOT, CATEGORY_FIELDS, " UNION ALL ")})
SELECT field_name, field_value, base_rows, current_rows, base_rows = 0 AS is_new, (a - b) * ln(a / b) AS psi_term,
       sum((a - b) * ln(a / b)) OVER (PARTITION BY field_name) AS field_psi
FROM (SELECT field_name, field_value, {_SHARES} FROM cells GROUP BY field_name, field_value)
"""
