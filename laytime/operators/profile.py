"""Data profiling for the raw shipment table."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laytime.functions.decisions import class_name
from laytime.functions.numbers import double, finite_or_null
from laytime.operators.quantiles import QUARTILES, describe, compute_distributions
from laytime.schema import LABELLED
from laytime.sources.tables import create_small_table

_TYPE_LABELS = {
    "int": "integer",
    "bigint": "integer",
    "double": "float",
    "string": "text",
    "timestamp_ntz": "time",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and missing value statistics in a single scan."""
    count_exprs = [
        f"count({finite_or_null(name) if dtype == 'double' else name}) AS {name}"
        for name, dtype in df.dtypes
    ]
    stack_args = ", ".join(
        f"'{name}', {position}, '{_TYPE_LABELS.get(dtype, dtype)}', total_rows, {name}"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return (
        df.selectExpr("count(*) AS total_rows", *count_exprs)
        .selectExpr(
            f"stack({len(count_exprs)}, {stack_args}) AS (column_name, position, kind, total_rows, filled_rows)"
        )
        .selectExpr("*", "total_rows - filled_rows AS missing_rows")
        .selectExpr("*", "try_divide(100 * missing_rows, total_rows) AS missing_pct")
    )


def filter_columns_with_missing_values(profile_df: DataFrame) -> DataFrame:
    """Filter the output of ``profile_columns`` to columns with missing values."""
    return profile_df.where("missing_rows > 0").select(
        "column_name", "missing_rows", "missing_pct"
    )


def class_balance(shipments: DataFrame) -> DataFrame:
    """Return the shipment count, percentage share and mean port congestion of each class."""
    class_stats_df = (
        shipments.where(LABELLED)
        .groupBy("delayed")
        .agg(
            expr("count(*) AS shipments"),
            expr(
                f"avg({finite_or_null('origin_port_congestion')}) AS mean_origin_congestion"
            ),
            expr(
                f"avg({finite_or_null('dest_port_congestion')}) AS mean_dest_congestion"
            ),
        )
    )
    return class_stats_df.selectExpr(
        "delayed",
        f"{class_name('delayed = 1')} AS class_name",
        "shipments",
        "100 * shipments / sum(shipments) OVER () AS share_pct",
        "mean_origin_congestion",
        "mean_dest_congestion",
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    rows = [
        (
            name,
            dist.count,
            dist.mean,
            dist.std(1),
            dist.minimum,
            *map(dist.quantile, QUARTILES),
            dist.maximum,
        )
        for name, dist in zip(columns, describe(df, columns))
    ]
    return create_small_table(
        df.sparkSession,
        rows,
        "column_name string, value_count bigint, mean double, std double, "
        "min_value double, q25 double, median double, q75 double, max_value double",
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return each column's exact count, min and max, and quartiles accurate to ``rank_error * count`` ranks."""

    def get_quartile_ranks(count: int, _: int = 0) -> list[int]:
        return [int(q * count) for q in QUARTILES]

    rows = [
        (
            name,
            dist.count,
            dist.minimum,
            *map(dist.ranked.get, get_quartile_ranks(dist.count)),
            dist.maximum,
        )
        for name, dist in zip(
            columns, compute_distributions(df, columns, get_quartile_ranks, rank_error)
        )
    ]
    return create_small_table(
        df.sparkSession,
        rows,
        "column_name string, value_count bigint, "
        "min_value double, q25 double, median double, q75 double, max_value double",
    )


def box_statistics(shipments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return box plot statistics per column and class: quartiles, 1.5 IQR whiskers and outlier count."""
    value_exprs = {
        (name, label): f"IF(delayed = {label}, {finite_or_null(name)}, NULL)"
        for name in columns
        for label in (0, 1)
    }
    box_exprs = []
    for ((name, label), value), dist in zip(
        value_exprs.items(), describe(shipments, list(value_exprs.values()))
    ):
        q25, median, q75 = (dist.quantile(q) or 0.0 for q in QUARTILES)
        low_fence = double(q25 - 1.5 * (q75 - q25))
        high_fence = double(q75 + 1.5 * (q75 - q25))
        box_exprs.append(
            f"""struct(
                '{name}' AS column_name, {label} AS delayed, count({value}) AS value_count,
                {double(q25)} AS q25, {double(median)} AS median, {double(q75)} AS q75,
                least(min({value}) FILTER (WHERE {value} >= {low_fence}), {double(q25)}) AS whisker_low,
                greatest(max({value}) FILTER (WHERE {value} <= {high_fence}), {double(q75)}) AS whisker_high,
                count_if({value} NOT BETWEEN {low_fence} AND {high_fence}) AS outliers)"""
        )
    box_stats_df = shipments.selectExpr(f"array({', '.join(box_exprs)}) AS boxes")
    return box_stats_df.selectExpr("inline(boxes)").where("value_count > 0")


def delay_crosstab(shipments: DataFrame, field: str) -> DataFrame:
    """Return on-time and delayed counts and row percentages for each value of a categorical field."""
    return (
        shipments.where(f"{LABELLED} AND {field} IS NOT NULL")
        .groupBy(field)
        .agg(
            expr("count_if(delayed = 0) AS on_time_rows"),
            expr("count_if(delayed = 1) AS delayed_rows"),
        )
        .selectExpr(
            "*",
            "100 * on_time_rows / (on_time_rows + delayed_rows) AS on_time_pct",
            "100 * delayed_rows / (on_time_rows + delayed_rows) AS delayed_pct",
        )
    )


def correlations(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in a single scan, using pairwise complete rows.

    Rows are first aggregated by null pattern. Only those few groups are exploded into column pairs,
    whose moments are then pooled.
    """
    columns = sorted({name for pair in column_pairs for name in pair})
    finite_df = df.selectExpr(
        *(f"{finite_or_null(name)} AS {name}" for name in columns)
    )
    null_pattern = (
        f"concat({', '.join(f'IF({name} IS NULL, 0, 1)' for name in columns)})"
    )
    column_stats = ", ".join(
        f"struct(avg({name}) AS mean, min({name}) AS low, max({name}) AS high)"
        for name in columns
    )
    moments = ", ".join(
        f"struct({columns.index(a)} AS a, {columns.index(b)} AS b, covar_pop({a}, {b}) AS xy, "
        f"var_pop({a}) AS xx, var_pop({b}) AS yy)"
        for a, b in column_pairs
    )
    pattern_stats_df = finite_df.groupBy(expr(null_pattern)).agg(
        expr("count(*) AS rows"),
        expr(f"array({column_stats}) AS sides"),
        expr(f"array({moments}) AS moments"),
    )

    pair_window = "OVER (PARTITION BY a, b)"
    names_array = f"array({', '.join(map(repr, columns))})"
    mean_deltas = [
        f"{var}.mean - sum(n * {var}.mean) {pair_window} / sum(n) {pair_window} AS d{var}"
        for var in "xy"
    ]
    xx, xy, yy = (f"sum(n * ({a}{b} + d{a} * d{b}))" for a, b in ("xx", "xy", "yy"))
    # Detect constant columns by min and max, because rounding error can make their variance nonzero.
    is_defined = " AND ".join(
        f"min(IF(n > 0, {var}.low, NULL)) < max(IF(n > 0, {var}.high, NULL))"
        for var in "xy"
    )
    pearson = f"IF(a = b, 1D, try_divide({xy}, sqrt({xx}) * sqrt({yy})))"
    return (
        pattern_stats_df.selectExpr("rows", "sides", "inline(moments)")
        .selectExpr(
            "*", "sides[a] AS x", "sides[b] AS y", "IF(xy IS NULL, NULL, rows) AS n"
        )
        .selectExpr("*", *mean_deltas)
        .groupBy("a", "b")
        .agg(
            expr(f"IF({is_defined}, {pearson}, NULL) AS correlation"),
            expr("coalesce(sum(n), 0) AS pairs"),
        )
        .selectExpr(
            f"{names_array}[a] AS column_a",
            f"{names_array}[b] AS column_b",
            "correlation",
            "pairs",
        )
    )


def top_delay_correlations(
    shipments: DataFrame, fields: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` fields with the highest signed correlation with the delay label."""
    return (
        correlations(shipments.where(LABELLED), [(name, "delayed") for name in fields])
        .where("correlation IS NOT NULL")
        .selectExpr(
            "column_a AS field_name",
            "row_number() OVER (ORDER BY correlation DESC, column_a) AS rank",
            "correlation",
            "pairs",
        )
        .where(f"rank <= {top_n}")
    )


def correlation_matrix(shipments: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the long-format correlation matrix of the fields and label by mirroring its upper triangle."""
    triangle_df = correlations(
        shipments.where(LABELLED),
        list(combinations_with_replacement([*fields, "delayed"], 2)),
    )
    symmetric_pairs = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    return triangle_df.selectExpr(
        f"explode({symmetric_pairs}) AS cell", "correlation", "pairs"
    ).selectExpr("cell[0] AS column_a", "cell[1] AS column_b", "correlation", "pairs")
