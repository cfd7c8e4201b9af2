"""DuckDB SQL over the table views, giving each streaming job's output once all input is processed."""

from laytime.plans.common_sql import (
    FLAGGED,
    LATEST_SCORES,
    RISK_LEVEL,
    confusion_counts_sql,
    safe_divide_sql,
)

DELAY_ALERTS = f"""
SELECT DISTINCT score_id, shipment_id, scored_at, probability, {RISK_LEVEL} AS risk_level,
       shipper_id, origin_port, destination_port
FROM served_scores LEFT JOIN shipments USING (shipment_id) WHERE probability > 0.6 AND probability <= 1
"""

WINDOW_FALSE_ALARMS = f"""
WITH counted AS (
    SELECT DISTINCT score_id, probability, delayed,
           DATE '1970-01-01' + (30 * floor((scored_at::DATE - DATE '1970-01-01') / 30))::INT AS window_start
    FROM served_scores JOIN shipments USING (shipment_id)
    WHERE probability BETWEEN 0 AND 1 AND delayed IN (0, 1) AND logged_at <= scored_at + INTERVAL 7 DAYS)
SELECT window_start, scores, tp + fn AS delayed_scores, tp + fp AS alarms, fp AS false_alarms,
       (tp + fn) / scores AS delay_rate, {safe_divide_sql("fp", "fp + tn")} AS false_alarm_rate
FROM (SELECT window_start, count(*) AS scores, {confusion_counts_sql(FLAGGED)} FROM counted GROUP BY window_start)
"""

CURRENT_RISK = f"""
SELECT shipment_id, score_id, model_name, scored_at, probability, IF({FLAGGED}, 'DELAYED', 'ON TIME') AS prediction,
       {RISK_LEVEL} AS risk_level
FROM {LATEST_SCORES}
"""
