"""Test the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from laytime.operators.groups import MAX_BROADCAST_ROWS, prefilter_by_join_key
from laytime.operators.splits import fit_split
from laytime.plans import evaluation, profiling
from laytime.session import ensure_min_partitions
from laytime.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "job",
    [
        profiling.what_if_rule_risk,
        profiling.correlation_matrix,
        evaluation.threshold_sweep,
        evaluation.score_histogram,
    ],
    ids=lambda job: job.__name__,
)
def test_grid_jobs_avoid_cross_joins(spark, small_dir, plan, job):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(job(spark, small_dir)))


def test_evaluation_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan):
    plan_text = plan(evaluation.cost_savings(spark, small_dir))
    assert "ReadSchema: struct<shipment_id:bigint,delayed:int>" in plan_text
    assert "EqualTo(holdout,test)" in plan_text and "In(delayed, [0,1])" in plan_text


def test_prefilter_with_large_batch_does_not_shuffle_shipments(spark, small_dir, plan):
    batch_df = spark.range(2 * MAX_BROADCAST_ROWS).selectExpr(
        "5 + 3 * id AS shipment_id"
    )
    shipments_df = read_table(spark, small_dir, "shipments")
    filtered_df = prefilter_by_join_key(shipments_df, batch_df, "shipment_id")
    plan_text = plan(filtered_df)
    assert (
        "GreaterThanOrEqual(shipment_id,5)" in plan_text
        and "hashpartitioning" not in plan_text
    )
    assert filtered_df.count() == shipments_df.join(batch_df, "shipment_id").count() > 0


def test_correlations_aggregate_before_exploding(spark, small_dir, plan):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        plan(profiling.top_delay_correlations(spark, small_dir)),
        re.MULTILINE,
    )
    assert operators.index("HashAggregate") < operators.index("Generate")


def test_repartitions_only_when_input_has_too_few_partitions(spark, plan):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in plan(
        ensure_min_partitions(spark.range(100, numPartitions=parallelism))
    )
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
