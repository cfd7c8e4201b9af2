"""Reports built on the additive risk rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laytime.functions.decisions import RISK_BANDS
from laytime.functions.features import TOTAL_CONGESTION, nullify_non_finite
from laytime.functions.numbers import derive
from laytime.functions.rules import (
    CONDITIONS,
    meets_condition,
    rule_score_pct,
    rule_risk_level,
)
from laytime.operators.groups import group_medians
from laytime.schema import LABELLED, MISSING, SCENARIO_FIELDS

_LABELLED_ROWS = f"count_if({LABELLED}) AS labelled_rows"
_DELAY_RATE = f"avg(delayed) FILTER (WHERE {LABELLED}) AS delay_rate"


def with_rule_scores(shipments: DataFrame) -> DataFrame:
    """Add ``baseline_pct``, ``extended_pct`` and a ``risk_level`` derived from ``extended_pct``."""
    return (
        nullify_non_finite(shipments)
        .selectExpr(
            "*",
            f"{rule_score_pct('baseline')} AS baseline_pct",
            f"{rule_score_pct('extended')} AS extended_pct",
        )
        .selectExpr("*", f"{rule_risk_level('extended_pct')} AS risk_level")
    )


def risk_level_distribution(features_df: DataFrame, field: str) -> DataFrame:
    """Return the risk level distribution for each value of ``field``. Requires the production features."""
    level_stats_df = (
        derive(
            with_rule_scores(features_df), {field: f"coalesce({field}, '{MISSING}')"}
        )
        .groupBy(field, "risk_level")
        .agg(
            expr("count(*) AS shipments"),
            expr("count_if(extreme_conditions = 1) AS extreme_rows"),
            expr("avg(extended_pct) AS mean_rule_pct"),
            expr("avg(weather_sea_risk) AS mean_weather_sea_risk"),
            expr(_LABELLED_ROWS),
            expr(_DELAY_RATE),
        )
    )
    share_expr = (
        f"100 * shipments / sum(shipments) OVER (PARTITION BY {field}) AS share_pct"
    )
    return level_stats_df.selectExpr(
        *level_stats_df.columns[:3], share_expr, *level_stats_df.columns[3:]
    )


def route_delay_rates(shipments: DataFrame) -> DataFrame:
    """Return each route's delay rate, exact median congestion and mean rule score."""
    route_keys = ["origin_port", "destination_port"]
    scored_df = derive(
        with_rule_scores(shipments),
        {key: f"coalesce({key}, '{MISSING}')" for key in route_keys}
        | {"congestion": TOTAL_CONGESTION},
    )
    route_stats_df = scored_df.groupBy(*route_keys).agg(
        expr("count(*) AS shipments"),
        expr(_LABELLED_ROWS),
        expr(_DELAY_RATE),
        expr("avg(extended_pct) AS mean_rule_pct"),
    )
    return route_stats_df.join(
        group_medians(scored_df, route_keys, "congestion"), route_keys, "left"
    ).selectExpr(
        *route_keys,
        "shipments",
        "labelled_rows",
        "delay_rate",
        "median AS median_congestion",
        "mean_rule_pct",
    )


def what_if_rule_risk(shipments: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Summarize how each scenario changes the rule scores across all shipments.

    The score depends only on eleven boolean conditions, so one scan aggregates any number of
    shipments into counts for at most 2,048 patterns, and the scenarios are applied to those.
    """
    condition_cols = [expr(f"{meets_condition(name)} AS {name}") for name in CONDITIONS]
    pattern_counts_df = nullify_non_finite(shipments).groupBy(*condition_cols).count()
    overrides_df = nullify_non_finite(
        derive(
            scenarios,
            {f"sets_{name}": f"{name} IS NOT NULL" for name in SCENARIO_FIELDS},
        )
    ).withColumn(
        "patterns", pattern_counts_df.agg(expr("collect_list(struct(*))")).scalar()
    )

    met_before = {name: f"pattern.{name}" for name in CONDITIONS}
    met_after = met_before | {
        name: f"IF(sets_{name}, {meets_condition(name)}, pattern.{name})"
        for name in SCENARIO_FIELDS
    }
    level_count_exprs = [
        f"sum(IF({rule_risk_level('after')} = '{band.level}', count, 0)) AS {band.level.lower()}_rows"
        for band in RISK_BANDS
    ]
    return (
        overrides_df.selectExpr("*", "explode(patterns) AS pattern")
        .selectExpr(
            "scenario_name",
            "pattern.count",
            f"{rule_score_pct(met=met_before)} AS before",
            f"{rule_score_pct(met=met_after)} AS after",
        )
        .groupBy("scenario_name")
        .agg(
            expr("sum(count) AS shipments"),
            expr("sum(count * before) / sum(count) AS mean_pct_before"),
            expr("sum(count * after) / sum(count) AS mean_pct_after"),
            expr("sum(IF(after > before, count, 0)) AS raised"),
            expr("sum(IF(after < before, count, 0)) AS lowered"),
            *map(expr, level_count_exprs),
        )
    )
