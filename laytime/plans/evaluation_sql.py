"""DuckDB reference queries for the evaluation jobs, run against views of the input tables."""

from laytime.plans.common_sql import (
    F1,
    FINITE_SHIPMENTS,
    FLAGGED,
    PRECISION,
    RECALL,
    RISK_LEVEL,
    best_f1_sql,
    confusion_counts_sql,
    score_curve_sql,
    format_each,
    metrics_sql,
    safe_divide_sql,
)

_VALID_SCORES = (
    "(SELECT DISTINCT * FROM holdout_scores WHERE probability BETWEEN 0 AND 1)"
)
_CASES = f"(SELECT u.*, delayed FROM {_VALID_SCORES} u JOIN shipments USING (shipment_id) WHERE delayed IN (0, 1))"
_TEST_CASES = f"(SELECT * FROM {_CASES} WHERE holdout = 'test')"
_VALIDATION_CASES = f"(SELECT * FROM {_CASES} WHERE holdout = 'validation')"
_DEFAULT_THRESHOLD_METRICS = metrics_sql(_TEST_CASES, "model_name", FLAGGED)
_MEMBERS = ("tuned_forest", "simple_net", "deep_net", "residual_net")

PRECISION_RECALL_CURVE = f"""
SELECT model_name, threshold, tp + fp AS flagged, tp, tp / (tp + fp) AS precision,
       IF(tp + fn = 0, 1, tp / (tp + fn)) AS recall
FROM {score_curve_sql(_TEST_CASES, "model_name")}
UNION ALL
SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM {_TEST_CASES}
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT * FROM {score_curve_sql(_TEST_CASES, "model_name")}
    WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY coalesce(2 * fp != lag(fp) OVER falling + lead(fp) OVER falling
                     OR 2 * tp != lag(tp) OVER falling + lead(tp) OVER falling, true))
SELECT model_name, threshold, fp, tp,
       fp / nullif(fp + tn, 0) AS false_positive_rate, tp / nullif(tp + fn, 0) AS true_positive_rate
FROM (SELECT * FROM points UNION SELECT model_name, NULL, 0, 0, tp + fn, fp + tn FROM points)
"""

BEST_F1_THRESHOLDS = f"""
SELECT model_name, cases, threshold, tp, fp, fn, precision, recall, f1 FROM {best_f1_sql(_VALIDATION_CASES, "model_name")}
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, step, threshold, tp, fp, fn, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1
FROM (SELECT model_name, step, (49 + 3 * step) / 245 AS threshold, {confusion_counts_sql("probability >= (49 + 3 * step) / 245")}
      FROM (SELECT *, unnest(range(50))::INT AS step FROM {_TEST_CASES}) GROUP BY model_name, step)
"""

LOWEST_COST_THRESHOLDS = f"""
WITH chosen AS (
    SELECT model_name, threshold, 10000 * fn + 1000 * fp AS val_cost FROM {score_curve_sql(_VALIDATION_CASES, "model_name")}
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY val_cost, threshold) = 1)
SELECT model_name, threshold, val_cost,
       count(*) FILTER (delayed = 1 AND probability < threshold) AS test_missed,
       count(*) FILTER (delayed = 0 AND probability >= threshold) AS test_false_alarms,
       10000 * test_missed + 1000 * test_false_alarms AS test_cost,
       10000 * count(*) FILTER (delayed = 1 AND NOT {FLAGGED})
           + 1000 * count(*) FILTER (delayed = 0 AND {FLAGGED}) AS test_cost_at_default
FROM chosen LEFT JOIN {_TEST_CASES} USING (model_name) GROUP BY model_name, threshold, val_cost
"""

SCORE_HISTOGRAM = f"""
WITH bins AS (
    SELECT model_name, IF(low = high, low - 0.5, low) AS lo, IF(low = high, high + 0.5, high) AS hi,
           unnest(range(30))::INT AS bin
    FROM (SELECT model_name, min(probability) AS low, max(probability) AS high FROM {_TEST_CASES} GROUP BY model_name))
SELECT model_name, bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
       count(*) FILTER (inside AND delayed = 0) AS on_time_cases,
       count(*) FILTER (inside AND delayed = 1) AS delayed_cases
FROM (SELECT *, least(29, floor((probability - lo) / (hi - lo) * 30)) = bin AS inside
      FROM bins JOIN {_TEST_CASES} USING (model_name))
GROUP BY model_name, bin, lo, hi
"""

MODEL_TEST_METRICS = f"""
SELECT model_name, family, (row_number() OVER (ORDER BY f1 DESC, model_name))::INT AS rank,
       tp, fp, fn, tn, accuracy, precision, recall, f1, auc
FROM {metrics_sql(_TEST_CASES, "model_name", "probability > 0.5")} LEFT JOIN model_registry USING (model_name)
"""

CONFUSION_MATRIX = f"""
WITH m AS {_DEFAULT_THRESHOLD_METRICS}
SELECT model_name, 'On Time' AS actual, 'On Time' AS predicted, tn AS cases, {safe_divide_sql("tn", "tn + fp")} AS share_of_actual
FROM m
UNION ALL SELECT model_name, 'On Time', 'Delayed', fp, {safe_divide_sql("fp", "tn + fp")} FROM m
UNION ALL SELECT model_name, 'Delayed', 'On Time', fn, {safe_divide_sql("fn", "tp + fn")} FROM m
UNION ALL SELECT model_name, 'Delayed', 'Delayed', tp, recall FROM m
"""

PER_CLASS_REPORT = f"""
WITH m AS {_DEFAULT_THRESHOLD_METRICS},
classes AS (
    SELECT model_name, entry, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1, tp + fn AS support
    FROM (SELECT model_name, 'Delayed' AS entry, tp, fp, fn FROM m
          UNION ALL SELECT model_name, 'On Time', tn, fn, fp FROM m))
SELECT * FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, cases FROM m
UNION ALL SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', {format_each("sum({0} * support) / sum(support)", ["precision", "recall", "f1"])},
       sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

RISK_LEVEL_PERFORMANCE = f"""
SELECT model_name, risk_level, cases, tp + fn AS delayed_cases, tp + fp AS flagged, recall, precision
FROM {metrics_sql(f"(SELECT *, {RISK_LEVEL} AS risk_level FROM {_TEST_CASES})", "model_name, risk_level", FLAGGED)}
"""

COST_SAVINGS = f"""
SELECT model_name, tp + fn AS delayed_cases, fn AS missed, fp AS false_alarms, 8060 * (tp + fn) AS baseline_cost,
       10000 * fn AS missed_cost, 1000 * fp AS false_alarm_cost, baseline_cost - missed_cost AS savings,
       savings - false_alarm_cost AS net_savings
FROM {_DEFAULT_THRESHOLD_METRICS}
"""

GOAL_CHECK = f"""
SELECT model_name, metric, achieved, goal, coalesce(achieved > goal, false) AS goal_met, baseline,
       achieved / baseline AS improvement
FROM (SELECT model_name, unnest(['recall', 'f1', 'auc']) AS metric, unnest([recall, f1, auc]) AS achieved,
             unnest([0.55, 0.45, 0.72])::DOUBLE AS goal, unnest([0.194, 0.285, 0.627])::DOUBLE AS baseline
      FROM {_DEFAULT_THRESHOLD_METRICS})
"""

AUTOMATION_TRADEOFF = f"""
SELECT model_name, cutoff_pct, count(*) FILTER (automatic) AS automatic_cases,
       count(*) FILTER (NOT automatic) AS manual_cases,
       avg(((probability > 0.5) = (delayed = 1))::INT) FILTER (automatic) AS automatic_accuracy,
       count(*) FILTER (automatic AND delayed = 1 AND probability <= 0.5) AS automatic_missed
FROM (SELECT *, greatest(probability, 1 - probability) >= cutoff_pct / 100 AS automatic
      FROM (SELECT *, unnest(range(50, 100, 5))::INT AS cutoff_pct FROM {_TEST_CASES}))
GROUP BY model_name, cutoff_pct
"""

RESULT_TABLE = f"""
SELECT shipment_id, vessel_type, vessel_age_years, weather_risk_score,
       origin_port_congestion + dest_port_congestion AS congestion, IF(t.delayed = 1, 'Delayed', 'On Time') AS actual,
       IF({FLAGGED}, 'Delayed', 'On Time') AS predicted,
       (100 * probability)::VARCHAR::DECIMAL(4, 1) || '%' AS probability_text, actual = predicted AS is_match
FROM {_TEST_CASES} t JOIN {FINITE_SHIPMENTS} USING (shipment_id) WHERE model_name = 'tuned_forest'
"""

_CANDIDATES = f"""
WITH validated AS {metrics_sql(_VALIDATION_CASES, "model_name", "probability > 0.5")},
aligned AS (
    SELECT shipment_id, {format_each("max(probability) FILTER (model_name = '{0}') AS {0}", _MEMBERS)},
           {format_each("coalesce((SELECT f1 FROM validated WHERE model_name = '{0}'), 0) AS w_{0}", _MEMBERS)}
    FROM {_VALID_SCORES} WHERE holdout = 'test' AND model_name IN ({format_each("'{0}'", _MEMBERS)})
    GROUP BY shipment_id HAVING count(*) = 4),
combined AS (
    SELECT *, ({format_each("{0}", _MEMBERS, " + ")}) / 4 AS plain, {format_each("({0} > 0.5)::INT", _MEMBERS, " + ")} AS votes,
           coalesce(({format_each("w_{0} * {0}", _MEMBERS, " + ")}) / nullif({format_each("w_{0}", _MEMBERS, " + ")}, 0),
                    plain) AS weighted
    FROM aligned),
candidates AS (
    SELECT shipment_id, unnest(range(7)) AS place,
           unnest(['tuned_forest', 'simple_average', 'weighted_average', 'majority_vote',
                   'simple_net', 'deep_net', 'residual_net']) AS candidate,
           unnest(['ML', 'ENSEMBLE', 'ENSEMBLE', 'ENSEMBLE', 'DL', 'DL', 'DL']) AS family,
           unnest([tuned_forest, plain, weighted, plain, simple_net, deep_net, residual_net]) AS probability, votes
    FROM combined),
decided AS (SELECT *, IF(candidate = 'majority_vote', votes >= 3, probability > 0.5) AS is_delayed FROM candidates),
labelled AS (SELECT d.*, delayed FROM decided d JOIN shipments USING (shipment_id) WHERE delayed IN (0, 1))
"""

ENSEMBLE_SCORES = f"""{_CANDIDATES}
SELECT shipment_id, candidate AS strategy, probability, IF(is_delayed, 'DELAYED', 'ON TIME') AS prediction,
       greatest(probability, 1 - probability) AS confidence
FROM decided WHERE family = 'ENSEMBLE'
"""

ENSEMBLE_METRICS = f"""{_CANDIDATES}
SELECT candidate AS strategy, cases, accuracy, precision, recall, f1, auc
FROM {metrics_sql("labelled", "candidate, family", "is_delayed")} WHERE family = 'ENSEMBLE'
"""

MODEL_SELECTION = f"""{_CANDIDATES}
SELECT candidate, family, cases, tp, fp, fn, f1, (row_number() OVER (ORDER BY f1 DESC, place))::INT AS rank,
       rank = 1 AS selected
FROM {metrics_sql("labelled", "candidate, family, place", "is_delayed")}
"""

FALLBACK_DECISIONS = f"""
SELECT shipment_id, model_name AS model_used, probability, IF({FLAGGED}, 'DELAYED', 'ON TIME') AS prediction,
       greatest(probability, 1 - probability) AS confidence
FROM {_VALID_SCORES} WHERE model_name IN ('simple_net', 'tuned_forest')
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY model_name = 'simple_net' DESC) = 1
"""

BEST_MODEL = f"""
WITH calibrated AS {best_f1_sql(_VALIDATION_CASES, "model_name")},
best AS (SELECT *, (count(*) OVER ())::INT AS models_compared FROM calibrated ORDER BY f1 DESC, model_name LIMIT 1),
tested AS (SELECT t.*, threshold FROM {_TEST_CASES} t JOIN best USING (model_name))
SELECT model_name, models_compared, threshold, b.precision AS val_precision, b.recall AS val_recall, b.f1 AS val_f1,
       {format_each("coalesce(t.{0}, 0) AS {0}", ["tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"])}, auc
FROM best b LEFT JOIN {metrics_sql("tested", "model_name", "probability >= threshold")} t USING (model_name)
"""
