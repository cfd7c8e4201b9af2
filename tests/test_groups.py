"""Tests that per-group operations are exact and distribute hot keys across partitions."""

import numpy as np
import pandas as pd
import pytest

from laytime.operators import groups

ROW_COUNT = 6_000


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate a large input."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    key = np.where(rng.random(ROW_COUNT) < 0.8, 0, rng.integers(1, 40, ROW_COUNT))
    return pd.DataFrame(
        {
            "id": np.arange(ROW_COUNT),
            "key": key,
            "place": rng.permutation(ROW_COUNT),
            "amount": rng.integers(0, 9, ROW_COUNT),
        }
    )


def collect_with_partition_id(df):
    return (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .sort_values("id")
        .reset_index(drop=True)
    )


def assert_hot_key_is_distributed(result):
    assert result[result.key == 0].task.value_counts(normalize=True).max() < 0.6


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("max_broadcast_rows", [3, 100])
def test_running_totals_accumulate_across_partitions(
    uncoalesced, rows, monkeypatch, descending, max_broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    result = collect_with_partition_id(
        groups.running_totals(
            uncoalesced.createDataFrame(rows),
            ["key"],
            "place",
            ["amount"],
            descending=descending,
        )
    )
    amounts = rows.sort_values("place", ascending=not descending).groupby("key").amount
    assert result.running_amount.equals(amounts.cumsum().sort_index())
    assert result.total_amount.equals(amounts.transform("sum").sort_index())
    assert result.next_amount.equals(amounts.shift(-1).sort_index())
    assert_hot_key_is_distributed(result)


def test_group_medians_interpolate_even_counts(uncoalesced, rows):
    medians = dict(
        groups.group_medians(
            uncoalesced.createDataFrame(rows), ["key"], "place"
        ).collect()
    )
    assert medians == rows.groupby("key").place.median().to_dict()


def test_group_size_is_added_to_every_row(uncoalesced, rows):
    result = collect_with_partition_id(
        groups.with_group_size(
            uncoalesced.createDataFrame(rows), ["key"], "rows", spread_by="id"
        )
    )
    assert result.rows.equals(rows.groupby("key").id.transform("size"))
    assert_hot_key_is_distributed(result)


@pytest.mark.parametrize("max_broadcast_rows", [3, 100])
def test_join_summary_returns_same_result_with_and_without_broadcast(
    uncoalesced, rows, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    summary_df = uncoalesced.range(20).selectExpr("id AS key", "10 * id AS tenfold")
    joined_df = groups.join_summary(
        uncoalesced.createDataFrame(rows), summary_df, ["key"], spread_by="id"
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == (max_broadcast_rows >= 20)
    result = collect_with_partition_id(joined_df)
    assert result.tenfold.equals((10 * rows.key).where(rows.key < 20))
    assert_hot_key_is_distributed(result)


def test_look_up_keeps_rows_with_null_keys(spark):
    facts_df = spark.createDataFrame(
        [(1, None), (2, 5), (3, 6)], "id bigint, key bigint"
    )
    lookup_df = spark.createDataFrame(
        [(5, "five"), (None, "none")], "key bigint, name string"
    )
    names_df = groups.look_up(facts_df, lookup_df, ["key"], "id").select("id", "name")
    assert dict(names_df.collect()) == {1: None, 2: "five", 3: None}


@pytest.mark.parametrize(
    "keys, kept",
    [
        ([7, 7, None, -2, 99], [-2, 7, 99]),
        ([None], []),
        (range(0, 190, 2), list(range(0, 190, 2))),
        ([1, 400], [1, 16, 193, 208, 385, 400]),
    ],
)
def test_prefilter_by_join_key_uses_fixed_size_bitmap(spark, monkeypatch, keys, kept):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 3)
    batch_df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    assert (
        sorted(
            row.id
            for row in groups.prefilter_by_join_key(
                spark.range(-500, 500), batch_df, "id"
            ).collect()
        )
        == kept
    )
