"""Test exact and approximate order statistics against NumPy references."""

import numpy as np
import pyarrow as pa
import pytest

from laytime.operators.encoding import compute_scaling_stats
from laytime.operators.profile import approximate_quartiles
from laytime.operators.quantiles import QUARTILES, describe
from laytime.plans.profiling import numeric_quartiles_approx
from laytime.schema import NUMERIC_FIELDS
from laytime.session import materialize
from tests.support import collect_by_key, read_stored_rows

ROW_COUNT = 30_001


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=ROW_COUNT),
        "one_hot_value": np.where(
            rng.random(ROW_COUNT) < 1 / 3, 0.25, rng.random(ROW_COUNT)
        ),
        "last_bits_only": 1 + rng.integers(0, 9000, ROW_COUNT) * 2.0**-52,
        "all_magnitudes": rng.choice([-1, 1], ROW_COUNT)
        * 10.0 ** rng.uniform(-100, 100, ROW_COUNT),
        "constant": np.full(ROW_COUNT, 0.1),
        "mostly_gaps": np.where(
            rng.random(ROW_COUNT) < 0.4,
            rng.normal(size=ROW_COUNT),
            rng.choice([np.nan, np.inf, -np.inf], ROW_COUNT),
        ),
        "some_gaps": np.where(
            rng.random(ROW_COUNT) < 0.8, rng.exponential(size=ROW_COUNT), np.nan
        ),
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    return materialize(spark.createDataFrame(pa.table(columns)))


def assert_within_rank_error(values, row):
    max_rank_error = 0.001 * len(values) + 1
    assert (row["value_count"], row["min_value"], row["max_value"]) == (
        len(values),
        values.min(),
        values.max(),
    )
    for q, name in zip(QUARTILES, ("q25", "median", "q75")):
        assert (values < row[name]).sum() <= q * len(values) + max_rank_error
        assert (values <= row[name]).sum() >= q * len(values) - max_rank_error


def test_quantiles_and_moments_are_exact(table, columns):
    quantiles = (0.0, 0.1, 0.25, 0.5, 0.9999, 1.0)
    for values, stats in zip(
        columns.values(), describe(table, list(columns), quantiles)
    ):
        values = values[np.isfinite(values)]
        assert (stats.count, stats.missing) == (len(values), ROW_COUNT - len(values))
        assert [stats.quantile(q) for q in quantiles] == pytest.approx(
            np.quantile(values, quantiles), rel=1e-12, abs=0
        )
        assert all(
            np.sort(values)[rank] == value for rank, value in stats.ranked.items()
        )
        assert (stats.mean, stats.std(1)) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )


def test_scaling_stats_match_median_imputed_column(table, columns):
    for name, stats in compute_scaling_stats(
        table, ["mostly_gaps", "some_gaps", "one_hot_value"]
    ).items():
        is_finite = np.isfinite(columns[name])
        imputed = np.where(
            is_finite, columns[name], np.median(columns[name][is_finite])
        )
        q25, median, q75 = np.quantile(imputed, QUARTILES)
        assert stats == pytest.approx(
            (
                (~is_finite).sum(),
                median,
                imputed.mean(),
                imputed.std(),
                q25,
                q75,
                q75 - q25 or 1,
            )
        )


def test_constant_column_has_unit_scale(table):
    stats = compute_scaling_stats(table, ["constant"])["constant"]
    assert (stats.mean, stats.standard_scale, stats.robust_scale) == (0.1, 1.0, 1.0)


def test_approximate_quartiles_are_within_rank_error_across_distributions(
    table, columns
):
    for name, row in collect_by_key(
        approximate_quartiles(table, list(columns)), "column_name"
    ).items():
        assert_within_rank_error(columns[name][np.isfinite(columns[name])], row)


def test_approximate_quartiles_of_an_empty_table_are_null(table):
    row = collect_by_key(
        approximate_quartiles(table.limit(0), ["normal"]), "column_name"
    )["normal"]
    assert list(row.values()) == ["normal", 0, None, None, None, None, None]


def test_approximate_shipment_quartiles_are_within_rank_error(spark, medium_dir):
    shipments = read_stored_rows(medium_dir, "shipments")
    quartiles_by_column = collect_by_key(
        numeric_quartiles_approx(spark, medium_dir), "column_name"
    )
    assert tuple(quartiles_by_column) == NUMERIC_FIELDS
    for name, row in quartiles_by_column.items():
        values = np.array([shipment[name] for shipment in shipments], float)
        assert_within_rank_error(values[np.isfinite(values)], row)
