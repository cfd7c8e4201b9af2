"""Map a delay probability to a prediction, a risk level and a recommendation."""

from collections.abc import Iterable
from typing import NamedTuple

# Decision thresholds: for models without their own threshold, for high-value cargo, and for urgent alerts.
DEFAULT_THRESHOLD = 0.316
HIGH_VALUE_THRESHOLD = 0.35
URGENT_THRESHOLD = 0.6

# Uncalibrated models predict a delay above 0.5; calibrated models do so at or above their threshold.
IS_LIKELY_DELAYED = "probability > 0.5D"
MEETS_DEFAULT_THRESHOLD = f"probability >= {DEFAULT_THRESHOLD}D"
MEETS_THRESHOLD = "probability >= threshold"


class RiskBand(NamedTuple):
    """A risk level with its minimum probability, display colour and recommended action."""

    level: str
    start: float
    color: str
    recommendation: str


# The four risk levels, with the colours and recommendations returned to callers.
RISK_BANDS = (
    RiskBand("LOW", 0.0, "#28a745", "Normal monitoring sufficient"),
    RiskBand("MEDIUM", 0.3, "#ffc107", "Monitor closely, prepare contingency"),
    RiskBand(
        "HIGH", 0.5, "#fd7e14", "Alert logistics team, consider route alternatives"
    ),
    RiskBand(
        "CRITICAL",
        0.7,
        "#dc3545",
        "IMMEDIATE ACTION: Contact customer, expedite alternatives",
    ),
)

CONFIDENCE = "greatest(probability, 1 - probability)"


def _risk_band_case(probability: str, labels: Iterable[str]) -> str:
    cases = [
        f"WHEN {probability} >= {band.start}D THEN '{label}'"
        for band, label in zip(RISK_BANDS, labels)
    ]
    return f"CASE {' '.join(reversed(cases))} END"


def _boolean_case(condition: str, if_true: str, if_false: str) -> str:
    return f"CASE ({condition}) WHEN true THEN '{if_true}' WHEN false THEN '{if_false}' END"


def risk_level(probability: str = "probability") -> str:
    """Return an expression that maps a probability to its risk level."""
    return _risk_band_case(probability, (band.level for band in RISK_BANDS))


def prediction_label(is_delayed: str) -> str:
    """Return an expression for the prediction label sent to callers."""
    return _boolean_case(is_delayed, "DELAYED", "ON TIME")


def class_name(is_delayed: str) -> str:
    """Return an expression for the class name shown in reports."""
    return _boolean_case(is_delayed, "Delayed", "On Time")


def decision_exprs(is_delayed: str = MEETS_THRESHOLD) -> dict[str, str]:
    """Return the full set of scoring expressions. All yield null if ``probability`` and ``is_delayed`` are null."""
    return {
        "prediction": prediction_label(is_delayed),
        "confidence": CONFIDENCE,
        "risk_level": risk_level(),
        "risk_color": _risk_band_case(
            "probability", (band.color for band in RISK_BANDS)
        ),
        "recommendation": _risk_band_case(
            "probability", (band.recommendation for band in RISK_BANDS)
        ),
    }


def batch_decision_exprs(is_delayed: str) -> dict[str, str]:
    """Return the reduced set of batch scoring expressions. The recommendation depends only on ``is_delayed``."""
    return {
        "prediction": prediction_label(is_delayed),
        "confidence": CONFIDENCE,
        "risk_level": risk_level(),
        "recommendation": _boolean_case(
            is_delayed, "Alert logistics team", "Monitor normally"
        ),
    }
