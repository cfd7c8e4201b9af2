"""DuckDB SQL equivalents of the preparation jobs, run against views of the input tables."""

from collections.abc import Sequence

from laytime.functions import features
from laytime.plans.common_sql import FINITE_SHIPMENTS, format_each
from laytime.plans.ingest_sql import PARSED_REQUESTS
from laytime.schema import FIELDS

_SEA_STATE_ORDINAL = (
    "list_position(['Calm', 'Moderate', 'Rough', 'Very Rough'], sea_state)"
)


def _derived_features_sql(weather_col: str, fuel_col: str, lower_bound_op: str) -> str:
    return f"""
    cargo_weight_tons / nullif({fuel_col}, 0) AS vessel_efficiency,
    distance_nautical_miles * number_of_port_calls / 1000 AS route_complexity,
    origin_port_congestion + dest_port_congestion AS port_total_congestion,
    {weather_col} * {_SEA_STATE_ORDINAL} AS weather_sea_risk,
    vessel_age_years * {weather_col} AS age_weather_interaction,
    (origin_port_congestion + dest_port_congestion) * customs_complexity_score AS congestion_customs_interaction,
    cargo_utilization_pct * distance_nautical_miles / 1000 AS utilization_distance_interaction,
    IF(departure_day IN ('Friday', 'Saturday') AND departure_hour BETWEEN 18 AND 23, 1, 0) AS high_risk_departure,
    IF(days_since_maintenance > 250, 1, 0) AS critical_maintenance_window,
    IF(vessel_age_years > 15 AND (weather_risk_score > 7 OR {_SEA_STATE_ORDINAL} >= 3), 1, 0) AS extreme_conditions,
    CASE WHEN vessel_age_years > 30 THEN NULL WHEN vessel_age_years > 20 THEN 'Old'
         WHEN vessel_age_years > 10 THEN 'Medium' WHEN vessel_age_years {lower_bound_op} 0 THEN 'New' END AS age_category,
    CASE WHEN cargo_utilization_pct > 100 THEN NULL WHEN cargo_utilization_pct > 85 THEN 'High'
         WHEN cargo_utilization_pct > 60 THEN 'Medium' WHEN cargo_utilization_pct {lower_bound_op} 0 THEN 'Low'
    END AS utilization_category,
    IF(departure_day IN ('Saturday', 'Sunday'), 1, 0) AS is_weekend_departure,
    IF(cargo_utilization_pct > 85, 1, 0) AS high_utilization,
    IF(days_since_maintenance > 180, 1, 0) AS maintenance_risk"""


def _impute_medians_sql(table: str, reference_table: str) -> str:
    return f"""(
    SELECT *, coalesce(weather_risk_score, (SELECT median(weather_risk_score) FROM {reference_table})) AS weather_used,
           coalesce(fuel_consumption_tons_day,
                    (SELECT median(fuel_consumption_tons_day) FROM {reference_table})) AS fuel_used
    FROM {table})"""


_SPLIT_ASSIGNMENTS = """(
    SELECT *, CASE WHEN place < test THEN 'test' WHEN place < held THEN 'validation' ELSE 'train' END AS split
    FROM (SELECT *, round(size / 5) AS test, round(size / 5) + round((size - round(size / 5)) / 5) AS held
          FROM (SELECT shipment_id, delayed, count(*) OVER (PARTITION BY delayed) AS size,
                       row_number() OVER (PARTITION BY delayed
                                          ORDER BY md5('42:' || shipment_id), shipment_id) - 1 AS place
                FROM shipments WHERE delayed IN (0, 1))))"""

STRATIFIED_SPLIT = f"SELECT shipment_id, delayed, split FROM {_SPLIT_ASSIGNMENTS}"

STRATIFIED_FOLDS = f"""
SELECT shipment_id, delayed, ((place - held) % 5)::INT AS fold FROM {_SPLIT_ASSIGNMENTS} WHERE split = 'train'
"""

SPLIT_CLASS_WEIGHTS = f"""
SELECT * EXCLUDE (weighted), delayed_rows / shipments AS delay_rate,
       IF(weighted, shipments / (2 * on_time_rows), NULL) AS on_time_weight,
       IF(weighted, shipments / (2 * delayed_rows), NULL) AS delayed_weight,
       IF(weighted, on_time_rows / delayed_rows, NULL) AS positive_weight_ratio
FROM (SELECT split, count(*) AS shipments, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
             count(*) FILTER (delayed = 0) AS on_time_rows, count(*) FILTER (delayed = 1) AS delayed_rows,
             split = 'train' AND count(DISTINCT delayed) = 2 AS weighted
      FROM {_SPLIT_ASSIGNMENTS} GROUP BY split)
"""

BASELINE_FEATURES = f"""
SELECT * REPLACE ({format_each("coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER ()) AS {0}", features.BASELINE_IMPUTED_COLS)})
FROM (SELECT shipment_id, {format_each("{0}", FIELDS + features.BASELINE_FEATURES)}, delayed
      FROM (SELECT *, {_derived_features_sql("weather_risk_score", "fuel_consumption_tons_day", ">")} FROM {FINITE_SHIPMENTS}))
"""

_EXTENDED = f"SELECT *, {_derived_features_sql('weather_used', 'fuel_used', '>')} FROM {_impute_medians_sql(FINITE_SHIPMENTS, FINITE_SHIPMENTS)}"
EXTENDED_FEATURES = f"SELECT shipment_id, {format_each('{0}', features.EXTENDED_FEATURES)} FROM ({_EXTENDED})"

SERVING_FEATURES = f"""
WITH train AS (SELECT * FROM {FINITE_SHIPMENTS} JOIN {_SPLIT_ASSIGNMENTS} USING (shipment_id) WHERE split = 'train'),
good AS (SELECT * FROM ({PARSED_REQUESTS}) WHERE status = 'ok')
SELECT request_id, weather_used, fuel_used, {_derived_features_sql("weather_used", "fuel_used", ">=")}
FROM {_impute_medians_sql("good", "train")}
"""


def _split_ctes_sql(features_sql: str, categorical_cols: Sequence[str]) -> str:
    """Build the CTEs ``featured`` (feature rows with their split) and ``train`` (the training subset)."""
    return f"""
    WITH featured AS MATERIALIZED (
        SELECT t.* REPLACE ({format_each("coalesce({0}, 'missing') AS {0}", categorical_cols)}), split
        FROM ({features_sql}) t JOIN {_SPLIT_ASSIGNMENTS} USING (shipment_id)),
    train AS MATERIALIZED (SELECT * FROM featured WHERE split = 'train')"""


_STANDARD_CTES = _split_ctes_sql(BASELINE_FEATURES, features.BASELINE_CATEGORICAL_COLS)
_ROBUST_CTES = _split_ctes_sql(_EXTENDED, features.EXTENDED_CATEGORICAL_COLS)

_SCALING_STATS_TEMPLATE = """
    SELECT '{0}' AS column_name, count(*) - count({0}) AS missing_rows, any_value(fill) AS fill_value,
           avg(value) AS mean,
           IF(min(value) = max(value), 1, stddev_pop(value)) AS standard_scale,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
           IF(q25 = q75, 1, q75 - q25) AS robust_scale
    FROM (SELECT {0}, coalesce(median({0}::DOUBLE) OVER (), 0) AS fill, coalesce({0}, fill) AS value FROM train)
    HAVING count(*) > 0"""
_SCALING_STATS_UNION = format_each(
    _SCALING_STATS_TEMPLATE, features.EXTENDED_NUMERIC_COLS, " UNION ALL "
)
SCALING_STATISTICS = f"{_ROBUST_CTES} {_SCALING_STATS_UNION}"


def _encoded_matrix_sql(numeric_sql: str, categorical_cols: Sequence[str]) -> str:
    return f"""
    SELECT shipment_id, split, delayed,
           [{numeric_sql}]
           || {format_each("[IF(level = {0}, 1, 0)::DOUBLE FOR level IN levels_{0}]", categorical_cols, " || ")} AS features
    FROM (SELECT *, {format_each("(SELECT list_sort(list(DISTINCT {0})) FROM train) AS levels_{0}", categorical_cols)}
          FROM featured)"""


_STANDARDIZED = """coalesce(({0} - (SELECT avg({0}) FROM train))
                            / (SELECT IF(min({0}) = max({0}), 1, stddev_pop({0})) FROM train), 0)"""
STANDARD_MATRIX = _STANDARD_CTES + _encoded_matrix_sql(
    format_each(_STANDARDIZED, features.BASELINE_NUMERIC_COLS),
    features.BASELINE_CATEGORICAL_COLS,
)

_ROBUSTLY_SCALED = """coalesce(({0} - (SELECT fill_value FROM scalings WHERE column_name = '{0}'))
                               / (SELECT robust_scale FROM scalings WHERE column_name = '{0}'), 0)"""
ROBUST_MATRIX = (
    f"{_ROBUST_CTES}, scalings AS MATERIALIZED ({_SCALING_STATS_UNION})"
    + _encoded_matrix_sql(
        format_each(_ROBUSTLY_SCALED, features.EXTENDED_NUMERIC_COLS),
        features.EXTENDED_CATEGORICAL_COLS,
    )
)


def _feature_names_sql(
    variant: str,
    ctes: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> str:
    order_by = f"list_position([{format_each("'{0}'", [*numeric_cols, *categorical_cols])}], source_column), category_value"
    return f"""({ctes}
    SELECT '{variant}' AS variant, (row_number() OVER (ORDER BY {order_by}) - 1)::INT AS position,
           concat_ws('_', source_column, category_value) AS feature_name, source_column, category_value,
           (count(*) OVER ())::INT AS input_width
    FROM ({format_each("SELECT '{0}' AS source_column, NULL::VARCHAR AS category_value", numeric_cols, " UNION ALL ")}
          UNION ALL {format_each("SELECT DISTINCT '{0}', {0} FROM train", categorical_cols, " UNION ALL ")}))"""


ENCODED_FEATURE_NAMES = f"""
{_feature_names_sql("standard", _STANDARD_CTES, features.BASELINE_NUMERIC_COLS, features.BASELINE_CATEGORICAL_COLS)}
UNION ALL
{_feature_names_sql("robust", _ROBUST_CTES, features.EXTENDED_NUMERIC_COLS, features.EXTENDED_CATEGORICAL_COLS)}
"""

OVERSAMPLING_COUNTS = f"""
WITH train AS (
    SELECT count(*) FILTER (delayed = 0) AS on_time, count(*) FILTER (delayed = 1) AS late FROM {_SPLIT_ASSIGNMENTS}
    WHERE split = 'train')
SELECT *, on_time_rows + delayed_rows AS total_rows
FROM (SELECT 'before' AS stage, on_time AS on_time_rows, late AS delayed_rows FROM train
      UNION ALL
      SELECT 'after', IF(on_time < 2, on_time, greatest(on_time, late)), IF(late < 2, late, greatest(on_time, late))
      FROM train)
"""
