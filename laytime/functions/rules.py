"""Additive risk rules that score delay risk as an integer percentage, with no training required."""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from laytime.functions.decisions import risk_level

BASE_PCT = 5
MAX_PCT = 90


class Condition(NamedTuple):
    """A predicate on one field, and the points it adds under the baseline and extended rules."""

    test: str
    baseline: int
    extended: int


# The eleven risk conditions, keyed by field name.
CONDITIONS = {
    "vessel_age_years": Condition("> 20", 15, 20),
    "weather_risk_score": Condition("> 7", 10, 15),
    "sea_state": Condition("IN ('Rough', 'Very Rough')", 12, 15),
    "origin_port_congestion": Condition("> 7", 8, 12),
    "dest_port_congestion": Condition("> 7", 8, 12),
    "customs_complexity_score": Condition("> 7", 10, 13),
    "days_since_maintenance": Condition("> 300", 7, 10),
    "cargo_utilization_pct": Condition("> 90", 6, 8),
    "has_hazardous_cargo": Condition("= 1", 5, 7),
    "is_peak_season": Condition("= 1", 4, 6),
    "safety_inspection_score": Condition("< 75", 5, 8),
}


def meets_condition(field: str) -> str:
    """Return the predicate for a field's condition. Nulls yield false; non-finite values must already be null."""
    return f"coalesce({field} {CONDITIONS[field].test}, false)"


def rule_score_pct(
    rule: Literal["baseline", "extended"] = "extended",
    met: Mapping[str, str] | None = None,
) -> str:
    """Return an expression for a rule's score. If given, ``met`` overrides the predicate of every condition."""
    met = met or {field: meets_condition(field) for field in CONDITIONS}
    points = (
        f"IF({met[field]}, {getattr(condition, rule)}, 0)"
        for field, condition in CONDITIONS.items()
    )
    return f"least({MAX_PCT}, {BASE_PCT} + {' + '.join(points)})"


def rule_risk_level(score_pct: str) -> str:
    """Return an expression that maps an integer percentage score to its risk level."""
    return risk_level(f"({score_pct}) / 100")
