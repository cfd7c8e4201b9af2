"""Model score ensembling and selection among individual models and ensembles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from laytime.functions.decisions import (
    CONFIDENCE,
    MEETS_DEFAULT_THRESHOLD,
    IS_LIKELY_DELAYED,
    prediction_label,
)
from laytime.functions.metrics import metric_select_exprs
from laytime.functions.numbers import double
from laytime.operators.evaluation import confusion
from laytime.schema import VALID_SCORE

STRATEGIES = ("simple_average", "weighted_average", "majority_vote")
# Break F1 ties in favour of the simpler model family.
FAMILY_ORDER = ("ML", "ENSEMBLE", "DL")

Weights = Mapping[str, float]


def pivot_member_scores(scores: DataFrame, members: Sequence[str]) -> DataFrame:
    """Pivot scores to one row per shipment and one column per member. The aggregation also deduplicates rows."""
    return (
        scores.where(VALID_SCORE)
        .where(col("model_name").isin(list(members)))
        .groupBy("shipment_id")
        .agg(
            *(
                expr(f"max(IF(model_name = '{name}', probability, NULL)) AS {name}")
                for name in members
            )
        )
    )


def compute_f1_weights(
    validation_cases: DataFrame, members: Sequence[str]
) -> dict[str, float]:
    """Return each member's validation F1 by name, defaulting to 0 for members with no cases."""
    counts = confusion(
        validation_cases.where(col("model_name").isin(list(members))),
        ["model_name"],
        IS_LIKELY_DELAYED,
    )
    return dict.fromkeys(members, 0.0) | dict(
        counts.selectExpr("model_name", *metric_select_exprs("f1")).collect()
    )


def build_candidate_expressions(weights: Weights) -> dict[str, tuple[str, str]]:
    """Map each member and strategy to its (probability, is_delayed) SQL expressions over the member columns."""
    mean = f"({' + '.join(weights)}) / {len(weights)}"
    weighted_sum = " + ".join(
        f"{double(weight)} * {name}" for name, weight in weights.items()
    )
    weighted_mean = (
        f"({weighted_sum}) / {double(sum(weights.values()))}"
        if any(weights.values())
        else mean
    )
    votes = " + ".join(f"int({name} > 0.5D)" for name in weights)
    return {name: (name, f"{name} > 0.5D") for name in weights} | {
        "simple_average": (mean, f"{mean} > 0.5D"),
        "weighted_average": (weighted_mean, f"{weighted_mean} > 0.5D"),
        "majority_vote": (mean, f"2 * ({votes}) > {len(weights)}"),
    }


def score_candidates(
    member_scores: DataFrame, weights: Weights, candidates: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Return ``probability`` and ``is_delayed`` for each ``candidate`` (member or strategy) in long format.

    ``member_scores`` has one column per member in ``weights``. Rows missing any member's score are dropped
    so that all candidates cover the same rows. Other columns are passed through.
    """
    candidate_exprs = build_candidate_expressions(weights)
    stack_args = ", ".join(
        f"'{name}', {', '.join(candidate_exprs[name])}" for name in candidates
    )
    return member_scores.dropna(subset=list(weights)).selectExpr(
        *(name for name in member_scores.columns if name not in weights),
        f"stack({len(candidates)}, {stack_args}) AS (candidate, probability, is_delayed)",
    )


def ensemble_decisions(
    member_scores: DataFrame, weights: Weights, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Return the probability, prediction and confidence for each shipment and ensemble strategy."""
    return score_candidates(member_scores, weights, strategies).selectExpr(
        "shipment_id",
        "candidate AS strategy",
        "probability",
        f"{prediction_label('is_delayed')} AS prediction",
        f"{CONFIDENCE} AS confidence",
    )


def get_candidate_families(member_families: Mapping[str, str]) -> dict[str, str]:
    """Map each member and strategy to its model family, in tie-breaking order."""
    families = {**member_families, **dict.fromkeys(STRATEGIES, "ENSEMBLE")}
    return dict(
        sorted(families.items(), key=lambda entry: FAMILY_ORDER.index(entry[1]))
    )


def rank_candidates(metrics: DataFrame, families: Mapping[str, str]) -> DataFrame:
    """Add ``family``, ``rank`` and ``selected``, ranking by F1 and breaking ties by the order of ``families``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{family}'" for name, family in families.items()
    )
    tiebreaker = f"array_position(array({', '.join(map(repr, families))}), candidate)"
    return metrics.selectExpr(
        "*",
        f"CASE candidate {when_clauses} END AS family",
        f"row_number() OVER (ORDER BY f1 DESC, {tiebreaker}) AS rank",
    ).selectExpr("*", "rank = 1 AS selected")


def fallback_decisions(scores: DataFrame, preferred: str, fallback: str) -> DataFrame:
    """Predict with the preferred model where it has a valid score, otherwise with the fallback model."""
    return (
        pivot_member_scores(scores, [preferred, fallback])
        .selectExpr(
            "shipment_id",
            f"IF({preferred} IS NULL, '{fallback}', '{preferred}') AS model_used",
            f"coalesce({preferred}, {fallback}) AS probability",
        )
        .selectExpr(
            "*",
            f"{prediction_label(MEETS_DEFAULT_THRESHOLD)} AS prediction",
            f"{CONFIDENCE} AS confidence",
        )
    )
