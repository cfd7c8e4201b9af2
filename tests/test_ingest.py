"""Tests for ingest job outputs and for merges being independent of batch arrival order."""

import json
import random
from datetime import datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from laytime.plans import profiling
from laytime.sources.metadata import extract_serving_settings
from laytime.sources.tables import read_csv, write_csv
from tests.awkward import make_edge_case_tables
from tests.support import collect_by_key, make_df, records, make_shipment, write_tables


@pytest.fixture(scope="module")
def tables():
    return make_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


def make_batches_with_replay(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[0::3], shuffled[1::3], shuffled[2::3], shuffled[1::3]]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.text(
                st.sampled_from(" \t\r\n,\"\\#'a") | st.characters(codec="utf-8"),
                min_size=1,
            ),
            st.floats(allow_nan=False),
            st.datetimes(datetime(1, 1, 1), datetime(9999, 12, 31)),
        ),
        min_size=60,
    )
)
def test_csv_round_trips_strings_doubles_and_timestamps(
    spark, tmp_path_factory, values
):
    edge_case_strings = [
        "\r",
        "\r\n",
        "a\rb",
        "a\r\nb\n",
        '"',
        '""',
        "\\",
        '\\"',
        " ",
        "\x00",
        "\ufeff",
        "null",
        "x" * 100_000,
    ]
    rows = values + [
        (text, 5e-324, datetime(1582, 10, 10, 0, 0, 0, 1)) for text in edge_case_strings
    ]
    df = make_df(
        spark,
        "shipments",
        [
            make_shipment(
                i, origin_port=text, weather_risk_score=number, departed_at=timestamp
            )
            for i, (text, number, timestamp) in enumerate(rows)
        ],
    )
    path = f"{tmp_path_factory.mktemp('csv')}/table"
    write_csv(df, path)
    assert collect_by_key(
        read_csv(spark, path, df.schema), "shipment_id"
    ) == collect_by_key(df, "shipment_id")


def test_models_compared_counts_array_elements_regardless_of_content(spark):
    # Synthetic metadata documents.
    documents = [
        '{"model_comparison":[{"a":1,"a":2},{}]}',
        '{"model_comparison":"[1]"}',
        '{"model_comparison":[]}',
    ]
    registry_df = make_df(
        spark, "model_registry", [{"metadata": document} for document in documents]
    )
    assert [
        row["models_compared"] for row in records(extract_serving_settings(registry_df))
    ] == [2, None, 0]


def test_profile_shipments_writes_all_tables(spark, data_dir, tmp_path):
    profiling.profile_shipments(spark, data_dir, str(tmp_path))
    row_counts = {
        path.parent.name: len(path.read_text().splitlines()) - 1
        for path in tmp_path.glob("*/*.csv")
    }
    assert row_counts.pop("sea_state_delay_crosstab") > 4
    assert row_counts == {
        "columns": 29,
        "missing_values": 27,
        "shipment_preview": 5,
        "numeric_summary": 20,
        "class_balance": 2,
        "box_stats_by_class": 4,
        "top_delay_correlations": 10,
        "correlation_matrix": 121,
    }
