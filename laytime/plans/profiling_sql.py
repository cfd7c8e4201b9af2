"""DuckDB SQL equivalents of the profiling jobs, run against views of the input tables."""

from laytime.plans.common_sql import FINITE_SHIPMENTS, format_each
from laytime.plans.preparation_sql import EXTENDED_FEATURES
from laytime.schema import NUMERIC_FIELDS, SCENARIO_FIELDS, SHIPMENT_TYPES

_KIND_BY_TYPE = {
    "int": "integer",
    "bigint": "integer",
    "double": "float",
    "string": "text",
    "timestamp_ntz": "time",
}

_UNPIVOTED_VALUES = "({})".format(
    format_each(
        f"SELECT shipment_id, delayed, '{{0}}' AS column_name, {{0}}::DOUBLE AS value FROM {FINITE_SHIPMENTS}",
        [*NUMERIC_FIELDS, "delayed"],
        " UNION ALL ",
    )
)
_QUARTILES = "quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75"

# Risk rules as (SQL condition, baseline points, extended points).
_RISK_RULE_POINTS = (
    ("vessel_age_years > 20", 15, 20),
    ("weather_risk_score > 7", 10, 15),
    ("sea_state IN ('Rough', 'Very Rough')", 12, 15),
    ("origin_port_congestion > 7", 8, 12),
    ("dest_port_congestion > 7", 8, 12),
    ("customs_complexity_score > 7", 10, 13),
    ("days_since_maintenance > 300", 7, 10),
    ("cargo_utilization_pct > 90", 6, 8),
    ("has_hazardous_cargo = 1", 5, 7),
    ("is_peak_season = 1", 4, 6),
    ("safety_inspection_score < 75", 5, 8),
)
_BASELINE_PCT = f"least(90, 5 + {' + '.join(f'IF({condition}, {points}, 0)' for condition, points, _ in _RISK_RULE_POINTS)})"
_EXTENDED_PCT = f"least(90, 5 + {' + '.join(f'IF({condition}, {points}, 0)' for condition, _, points in _RISK_RULE_POINTS)})"
_DELAY_RATE = """count(*) FILTER (delayed IN (0, 1)) AS labelled_rows,
                 avg(delayed) FILTER (delayed IN (0, 1)) AS delay_rate"""

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{_KIND_BY_TYPE[dtype]}' AS kind,
               count(*) AS total_rows, count({name}) AS filled_rows FROM finite"""
    for position, (name, dtype) in enumerate(SHIPMENT_TYPES.items(), start=1)
)
COLUMN_PROFILE = f"""
WITH finite AS {FINITE_SHIPMENTS}
SELECT *, total_rows - filled_rows AS missing_rows,
       100 * (total_rows - filled_rows) / nullif(total_rows, 0) AS missing_pct
FROM ({_COLUMN_COUNTS})
"""

MISSING_VALUE_COUNTS = f"SELECT column_name, missing_rows, missing_pct FROM ({COLUMN_PROFILE}) WHERE missing_rows > 0"

SHIPMENT_PREVIEW = "SELECT * FROM shipments ORDER BY shipment_id LIMIT 5"

CLASS_BALANCE = f"""
SELECT delayed, IF(delayed = 1, 'Delayed', 'On Time') AS class_name, count(*) AS shipments,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(origin_port_congestion) AS mean_origin_congestion, avg(dest_port_congestion) AS mean_dest_congestion
FROM {FINITE_SHIPMENTS} WHERE delayed IN (0, 1) GROUP BY delayed
"""

_SUMMARY_TEMPLATE = f"""
SELECT '{{0}}' AS column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
FROM (SELECT {{0}}::DOUBLE AS value FROM shipments WHERE isfinite({{0}}))
"""
NUMERIC_SUMMARY = format_each(
    _SUMMARY_TEMPLATE, [*NUMERIC_FIELDS, "delayed"], "UNION ALL"
)

BOX_STATISTICS = f"""
WITH chosen AS (
    SELECT * FROM {_UNPIVOTED_VALUES}
    WHERE column_name IN ('vessel_age_years', 'weather_risk_score') AND delayed IN (0, 1) AND value IS NOT NULL),
boxes AS (
    SELECT column_name, delayed, {_QUARTILES}, q25 - 1.5 * (q75 - q25) AS low_fence,
           q75 + 1.5 * (q75 - q25) AS high_fence
    FROM chosen GROUP BY column_name, delayed)
SELECT column_name, delayed, count(*) AS value_count, q25, median, q75,
       least(min(value) FILTER (value >= low_fence), q25) AS whisker_low,
       greatest(max(value) FILTER (value <= high_fence), q75) AS whisker_high,
       count(*) FILTER (value < low_fence OR value > high_fence) AS outliers
FROM chosen JOIN boxes USING (column_name, delayed)
GROUP BY column_name, delayed, q25, median, q75
"""

SEA_STATE_CROSSTAB = """
SELECT sea_state, count(*) FILTER (delayed = 0) AS on_time_rows, count(*) FILTER (delayed = 1) AS delayed_rows,
       100 * avg(1 - delayed) AS on_time_pct, 100 * avg(delayed) AS delayed_pct
FROM shipments WHERE sea_state IS NOT NULL AND delayed IN (0, 1) GROUP BY sea_state
"""

TOP_DELAY_CORRELATIONS = f"""
SELECT column_name AS field_name, (row_number() OVER (ORDER BY corr(value, delayed) DESC, column_name))::INT AS rank,
       corr(value, delayed) AS correlation, count(*) AS pairs
FROM {_UNPIVOTED_VALUES}
WHERE delayed IN (0, 1) AND value IS NOT NULL AND column_name != 'delayed'
GROUP BY column_name HAVING count(DISTINCT value) > 1 AND count(DISTINCT delayed) > 1
QUALIFY rank <= 10
"""

CORRELATION_MATRIX = f"""
WITH chosen AS (
    SELECT * FROM {_UNPIVOTED_VALUES}
    WHERE delayed IN (0, 1)
      AND (column_name = 'delayed' OR column_name IN (SELECT field_name FROM ({TOP_DELAY_CORRELATIONS}))))
SELECT a.column_name AS column_a, b.column_name AS column_b,
       nullif(corr(a.value, b.value), 'NaN') AS correlation, count(a.value + b.value) AS pairs
FROM chosen a JOIN chosen b USING (shipment_id) GROUP BY column_a, column_b
"""

RULE_RISK_SCORES = f"""
SELECT shipment_id, {_BASELINE_PCT} AS baseline_pct, {_EXTENDED_PCT} AS extended_pct,
       CASE WHEN extended_pct < 30 THEN 'LOW' WHEN extended_pct < 50 THEN 'MEDIUM'
            WHEN extended_pct < 70 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level
FROM {FINITE_SHIPMENTS}
"""

RISK_MIX_BY_SEA_STATE = f"""
SELECT sea_state, risk_level, count(*) AS shipments,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY sea_state) AS share_pct,
       count(*) FILTER (extreme_conditions = 1) AS extreme_rows, avg(extended_pct) AS mean_rule_pct,
       avg(weather_sea_risk) AS mean_weather_sea_risk, {_DELAY_RATE}
FROM (SELECT shipment_id, delayed, coalesce(sea_state, 'missing') AS sea_state FROM shipments)
JOIN ({RULE_RISK_SCORES}) USING (shipment_id) JOIN ({EXTENDED_FEATURES}) USING (shipment_id)
GROUP BY sea_state, risk_level
"""

ROUTE_DELAY_RATES = f"""
SELECT coalesce(origin_port, 'missing') AS origin_port, coalesce(destination_port, 'missing') AS destination_port,
       count(*) AS shipments, {_DELAY_RATE},
       median(origin_port_congestion + dest_port_congestion) AS median_congestion, avg({_EXTENDED_PCT}) AS mean_rule_pct
FROM {FINITE_SHIPMENTS} GROUP BY 1, 2
"""

WHAT_IF_RULE_RISK = f"""
WITH before AS (
    SELECT *, {_EXTENDED_PCT} AS pct_before, unnest((SELECT list(scenarios) FROM scenarios)) AS scenario
    FROM {FINITE_SHIPMENTS}),
after AS (
    SELECT scenario.scenario_name AS scenario_name, pct_before, {_EXTENDED_PCT} AS pct
    FROM (SELECT * REPLACE ({format_each("coalesce(scenario.{0}, {0}) AS {0}", SCENARIO_FIELDS)}) FROM before))
SELECT scenario_name, count(*) AS shipments, avg(pct_before) AS mean_pct_before, avg(pct) AS mean_pct_after,
       count(*) FILTER (pct > pct_before) AS raised, count(*) FILTER (pct < pct_before) AS lowered,
       count(*) FILTER (pct < 30) AS low_rows, count(*) FILTER (pct BETWEEN 30 AND 49) AS medium_rows,
       count(*) FILTER (pct BETWEEN 50 AND 69) AS high_rows, count(*) FILTER (pct >= 70) AS critical_rows
FROM after GROUP BY scenario_name
"""
