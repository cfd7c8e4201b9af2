"""Column names and types of the input tables."""

from collections.abc import Mapping

# The 25 fields that describe a shipment, in table order.
FIELD_TYPES = {
    "vessel_type": "string",
    "vessel_age_years": "int",
    "vessel_capacity_teu": "int",
    "origin_port": "string",
    "destination_port": "string",
    "distance_nautical_miles": "double",
    "fuel_consumption_tons_day": "double",
    "crew_size": "int",
    "cargo_weight_tons": "double",
    "cargo_utilization_pct": "double",
    "season": "string",
    "weather_risk_score": "double",
    "sea_state": "string",
    "origin_port_congestion": "double",
    "dest_port_congestion": "double",
    "customs_complexity_score": "double",
    "departure_hour": "int",
    "departure_day": "string",
    "fuel_price_index": "double",
    "freight_rate_index": "double",
    "days_since_maintenance": "int",
    "safety_inspection_score": "double",
    "number_of_port_calls": "int",
    "has_hazardous_cargo": "int",
    "is_peak_season": "int",
}
FIELDS = tuple(FIELD_TYPES)
CATEGORY_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "string")
NUMERIC_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] != "string")

# The fields that a what-if scenario can override.
SCENARIO_FIELDS = (
    "vessel_age_years",
    "weather_risk_score",
    "sea_state",
    "origin_port_congestion",
    "dest_port_congestion",
    "days_since_maintenance",
    "cargo_utilization_pct",
    "customs_complexity_score",
)

SHIPMENT_TYPES = {
    "shipment_id": "bigint",
    "shipper_id": "bigint",
    "departed_at": "timestamp_ntz",
    **FIELD_TYPES,
    "delayed": "int",
}

TABLE_TYPES = {
    "shipments": SHIPMENT_TYPES,
    "shipment_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "shipper_id": "bigint",
        "body": "string",
    },
    "form_posts": {
        "post_id": "bigint",
        "posted_at": "timestamp_ntz",
        **dict.fromkeys(FIELDS, "string"),
    },
    "holdout_scores": {
        "shipment_id": "bigint",
        "model_name": "string",
        "holdout": "string",
        "probability": "double",
    },
    "served_scores": {
        "score_id": "bigint",
        "shipment_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "probability": "double",
        "high_value": "boolean",
    },
    "arrival_reports": {
        "report_id": "bigint",
        "shipment_id": "bigint",
        "reported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "delayed": "int",
    },
    "model_registry": {
        "model_name": "string",
        "family": "string",
        "metadata": "string",
    },
    "field_options": {"field_name": "string", "option_value": "string"},
    "scenarios": {
        "scenario_name": "string",
        **{name: FIELD_TYPES[name] for name in SCENARIO_FIELDS},
    },
}

# Filter predicates for labelled rows and valid probabilities. Both exclude NaN.
LABELLED = "delayed IN (0, 1)"
VALID_SCORE = "probability BETWEEN 0 AND 1"

# Placeholder for null categorical values when counting or encoding.
MISSING = "missing"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
