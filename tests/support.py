"""Helpers for building test tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from laytime.schema import TABLE_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Defaults for a synthetic shipment in calm conditions that triggers none of the risk conditions.
LOW_RISK_FIELDS = {
    "vessel_type": "Tanker",
    "vessel_age_years": 8,
    "vessel_capacity_teu": 10000,
    "origin_port": "Northpier",
    "destination_port": "Southquay",
    "distance_nautical_miles": 5000.0,
    "fuel_consumption_tons_day": 50.0,
    "crew_size": 20,
    "cargo_weight_tons": 4000.0,
    "cargo_utilization_pct": 40.0,
    "season": "Spring",
    "weather_risk_score": 2.0,
    "sea_state": "Calm",
    "origin_port_congestion": 3.0,
    "dest_port_congestion": 4.0,
    "customs_complexity_score": 2.5,
    "departure_hour": 10,
    "departure_day": "Tuesday",
    "fuel_price_index": 1.0,
    "freight_rate_index": 1.25,
    "days_since_maintenance": 30,
    "safety_inspection_score": 95.0,
    "number_of_port_calls": 2,
    "has_hazardous_cargo": 0,
    "is_peak_season": 0,
}


def make_shipment(shipment_id, **overrides):
    base = {
        "shipment_id": shipment_id,
        "shipper_id": 1,
        "departed_at": datetime(2024, 5, 1),
        "delayed": 0,
    }
    return base | LOW_RISK_FIELDS | overrides


def make_arrow_table(name, rows):
    """Build an Arrow table from dict rows using the named table's schema. Missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows),
        ", ".join(map(" ".join, TABLE_TYPES[name].items())),
    )


def write_tables(data_dir, **tables):
    """Write every table as Parquet and return the directory path. Tables not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_encoded_df(spark, features, labels=None, first_id=0):
    labels = np.zeros(len(features)) if labels is None else labels
    columns = {
        "shipment_id": np.arange(first_id, first_id + len(features)),
        "delayed": np.asarray(labels, np.int32),
        "features": pa.array(
            np.asarray(features, float).tolist(), pa.list_(pa.float64())
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, left


def auc(labels, scores):
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (
        ranks[is_positive].sum() - is_positive.sum() * (is_positive.sum() + 1) / 2
    ) / (is_positive.sum() * (~is_positive).sum())
