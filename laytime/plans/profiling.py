"""Exploring the raw shipments, and the rule-based view of their risk."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laytime.operators import profile, risk
from laytime.operators.encoding import FeatureRecipe
from laytime.schema import NUMERIC_FIELDS
from laytime.session import new_output_path, run_concurrently, ensure_min_partitions
from laytime.sources.tables import read_table, write_report


def profile_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column, and write all the exploration tables as CSV."""
    output_dir = output_dir or new_output_path(spark, "profile")
    shipments = read_table(spark, data_dir, "shipments")

    def write_columns() -> DataFrame:
        columns = write_report(
            profile.profile_columns(shipments), f"{output_dir}/columns", "position"
        )
        write_report(
            profile.filter_columns_with_missing_values(columns),
            f"{output_dir}/missing_values",
        )
        return columns

    def write_correlations() -> None:
        top = write_report(
            top_delay_correlations(spark, data_dir),
            f"{output_dir}/top_delay_correlations",
            "rank",
        )
        write_report(
            _build_correlation_matrix(top, shipments),
            f"{output_dir}/correlation_matrix",
            "column_a",
            "column_b",
        )

    def write_result(job: Callable[[SparkSession, str], DataFrame]) -> None:
        write_report(job(spark, data_dir), f"{output_dir}/{job.__name__}")

    others = (
        shipment_preview,
        numeric_summary,
        class_balance,
        box_stats_by_class,
        sea_state_delay_crosstab,
    )
    return run_concurrently(
        spark,
        write_columns,
        write_correlations,
        *(partial(write_result, job) for job in others),
    )[0]


def shipment_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Show the shipments with the lowest ids."""
    return read_table(spark, data_dir, "shipments").orderBy("shipment_id").limit(rows)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that have null or non-finite values."""
    return profile.filter_columns_with_missing_values(
        profile.profile_columns(read_table(spark, data_dir, "shipments"))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and delayed shipments, with each class's mean port congestion."""
    return profile.class_balance(read_table(spark, data_dir, "shipments"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every numeric field and the label exactly."""
    return profile.numeric_summary(
        read_table(spark, data_dir, "shipments"), [*NUMERIC_FIELDS, "delayed"]
    )


def numeric_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every numeric field's quartiles to a thousandth in rank, which saves the last scans."""
    return profile.approximate_quartiles(
        read_table(spark, data_dir, "shipments"), NUMERIC_FIELDS
    )


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vessel age and weather risk between the classes, as the numbers behind a box plot."""
    return profile.box_statistics(
        read_table(spark, data_dir, "shipments"),
        ["vessel_age_years", "weather_risk_score"],
    )


def sea_state_delay_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the on-time and delayed percentages of each sea state."""
    return profile.delay_crosstab(read_table(spark, data_dir, "shipments"), "sea_state")


def top_delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten numeric fields that rise most with delay."""
    return profile.top_delay_correlations(
        read_table(spark, data_dir, "shipments"), NUMERIC_FIELDS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the ten fields that rise most with delay with each other and with the label."""
    return _build_correlation_matrix(
        top_delay_correlations(spark, data_dir),
        read_table(spark, data_dir, "shipments"),
    )


def rule_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every shipment by the two additive risk rules."""
    scored = risk.with_rule_scores(read_table(spark, data_dir, "shipments"))
    return scored.select("shipment_id", "baseline_pct", "extended_pct", "risk_level")


def risk_mix_by_sea_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each sea state's shipments spread over the risk levels, and how often each level was late."""
    shipments = read_table(spark, data_dir, "shipments")
    return risk.risk_level_distribution(
        FeatureRecipe.fit(shipments, "robust").derive(shipments), "sea_state"
    )


def route_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each route's delay rate, median congestion and mean rule score."""
    return risk.route_delay_rates(read_table(spark, data_dir, "shipments"))


def what_if_rule_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each named scenario would shift the rule score of all shipments."""
    return risk.what_if_rule_risk(
        read_table(spark, data_dir, "shipments"),
        read_table(spark, data_dir, "scenarios"),
    )


def _build_correlation_matrix(top_fields: DataFrame, shipments: DataFrame) -> DataFrame:
    fields = [row.field_name for row in top_fields.collect()]
    return profile.correlation_matrix(
        ensure_min_partitions(shipments.selectExpr(*fields, "delayed")), fields
    )
