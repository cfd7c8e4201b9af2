"""Derived shipment features: eight for the baseline study, fifteen for the production model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from laytime.functions.numbers import derive, double, finite_or_null
from laytime.schema import CATEGORY_FIELDS, FIELD_TYPES, NUMERIC_FIELDS

WEATHER_COL = "weather_risk_score"
FUEL_COL = "fuel_consumption_tons_day"
ROUGH_SEA = "sea_state IN ('Rough', 'Very Rough')"
SEA_SEVERITY = "CASE sea_state WHEN 'Calm' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Rough' THEN 3 WHEN 'Very Rough' THEN 4 END"
TOTAL_CONGESTION = "origin_port_congestion + dest_port_congestion"

# Inclusive upper bound of each category; the lowest category starts at 0.
AGE_CATEGORIES = {"New": 10, "Medium": 20, "Old": 30}
UTILIZATION_CATEGORIES = {"Low": 60, "Medium": 85, "High": 100}

BASELINE_FEATURES = (
    "vessel_efficiency",
    "route_complexity",
    "port_total_congestion",
    "maintenance_risk",
    "age_category",
    "is_weekend_departure",
    "high_utilization",
    "weather_sea_risk",
)
EXTENDED_FEATURES = (
    "vessel_efficiency",
    "route_complexity",
    "port_total_congestion",
    "weather_sea_risk",
    "age_weather_interaction",
    "congestion_customs_interaction",
    "utilization_distance_interaction",
    "high_risk_departure",
    "critical_maintenance_window",
    "extreme_conditions",
    "age_category",
    "utilization_category",
    "is_weekend_departure",
    "high_utilization",
    "maintenance_risk",
)

# Baseline columns that can have missing values. Flags are never null.
BASELINE_IMPUTED_COLS = (
    *NUMERIC_FIELDS,
    "vessel_efficiency",
    "route_complexity",
    "port_total_congestion",
    "weather_sea_risk",
)
BASELINE_CATEGORICAL_COLS = (*CATEGORY_FIELDS, "age_category")
BASELINE_NUMERIC_COLS = (
    *NUMERIC_FIELDS,
    *(name for name in BASELINE_FEATURES if name not in BASELINE_CATEGORICAL_COLS),
)
EXTENDED_CATEGORICAL_COLS = (*CATEGORY_FIELDS, "age_category", "utilization_category")
EXTENDED_NUMERIC_COLS = (
    *NUMERIC_FIELDS,
    *(name for name in EXTENDED_FEATURES if name not in EXTENDED_CATEGORICAL_COLS),
)

Medians = Mapping[str, float | None]


def _flag(condition: str) -> str:
    return f"IF({condition}, 1, 0)"


def _bucketize(value: str, upper_bounds: Mapping[str, int], include_zero: bool) -> str:
    below_range = f"{value} < 0" if include_zero else f"{value} <= 0"
    cases = " ".join(
        f"WHEN {value} <= {bound} THEN '{name}'" for name, bound in upper_bounds.items()
    )
    return f"CASE WHEN {below_range} THEN NULL {cases} END"


def _feature_exprs(
    weather_col: str, fuel_col: str, include_zero: bool = False
) -> dict[str, str]:
    """Return the SQL expression for each feature, using the given weather and fuel columns."""
    return {
        "vessel_efficiency": f"cargo_weight_tons / nullif({fuel_col}, 0)",
        "route_complexity": "distance_nautical_miles * number_of_port_calls / 1000",
        "port_total_congestion": TOTAL_CONGESTION,
        "weather_sea_risk": f"{weather_col} * {SEA_SEVERITY}",
        "age_weather_interaction": f"vessel_age_years * {weather_col}",
        "congestion_customs_interaction": f"({TOTAL_CONGESTION}) * customs_complexity_score",
        "utilization_distance_interaction": "cargo_utilization_pct * distance_nautical_miles / 1000",
        "high_risk_departure": _flag(
            "departure_day IN ('Friday', 'Saturday') AND departure_hour BETWEEN 18 AND 23"
        ),
        "critical_maintenance_window": _flag("days_since_maintenance > 250"),
        "extreme_conditions": _flag(
            f"vessel_age_years > 15 AND ({WEATHER_COL} > 7 OR {ROUGH_SEA})"
        ),
        "age_category": _bucketize("vessel_age_years", AGE_CATEGORIES, include_zero),
        "utilization_category": _bucketize(
            "cargo_utilization_pct", UTILIZATION_CATEGORIES, include_zero
        ),
        "is_weekend_departure": _flag("departure_day IN ('Saturday', 'Sunday')"),
        "high_utilization": _flag("cargo_utilization_pct > 85"),
        "maintenance_risk": _flag("days_since_maintenance > 180"),
    }


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite field values with null."""
    return derive(
        rows,
        {
            name: finite_or_null(name)
            for name in rows.columns
            if FIELD_TYPES.get(name) == "double"
        },
    )


def impute_missing(rows: DataFrame, medians: Medians) -> DataFrame:
    """Impute null and non-finite values with the given medians, casting those columns to double."""
    return derive(
        rows,
        {
            name: f"coalesce({finite_or_null(name)}, {double(median)})"
            for name, median in medians.items()
        },
    )


def with_baseline_features(rows: DataFrame) -> DataFrame:
    """Add the eight baseline features. Missing input values propagate to all features except the flags."""
    exprs = _feature_exprs(WEATHER_COL, FUEL_COL)
    return derive(
        nullify_non_finite(rows), {name: exprs[name] for name in BASELINE_FEATURES}
    )


def with_extended_features(
    rows: DataFrame, medians: Medians, *, include_zero: bool = False
) -> DataFrame:
    """Add the fifteen production features and their imputed inputs, ``weather_used`` and ``fuel_used``.

    Missing weather and fuel values are imputed from ``medians`` first. With ``include_zero``, as in
    serving, an age or utilization of exactly 0 maps to the lowest category instead of null.
    """
    imputed_df = derive(
        nullify_non_finite(rows),
        {
            "weather_used": f"coalesce({WEATHER_COL}, {double(medians[WEATHER_COL])})",
            "fuel_used": f"coalesce({FUEL_COL}, {double(medians[FUEL_COL])})",
        },
    )
    return derive(imputed_df, _feature_exprs("weather_used", "fuel_used", include_zero))
