"""Test that splits and folds have exact row counts and are assigned in seeded hash order."""

import hashlib

import pytest

from laytime.operators import splits
from laytime.plans.preparation import stratified_split


def labels(spark, on_time, delayed):
    return spark.range(on_time + delayed).selectExpr(
        "id - 7 AS shipment_id", f"int(id < {delayed}) AS delayed"
    )


def sort_class_by_hash(rows, label):
    class_rows = (row for row in rows if row.delayed == label)
    return sorted(
        class_rows,
        key=lambda row: hashlib.md5(f"42:{row.shipment_id}".encode()).hexdigest(),
    )


def test_split_sizes_and_class_weights_for_20k_shipments(spark):
    split = splits.fit_split(labels(spark, 10_428, 9_572))
    assert [split.rows("test", label) for label in (0, 1)] == [2_086, 1_914]
    assert [split.rows("train", label) for label in (0, 1)] == [6_674, 6_126]
    assert split.class_weights() == pytest.approx((0.958945, 1.044727), abs=1e-6)


@pytest.mark.parametrize("max_sorted_bucket", [1, 10_000])
@pytest.mark.parametrize("on_time, delayed", [(9_000, 3), (1, 0)])
def test_each_class_is_split_in_hash_order(
    spark, monkeypatch, max_sorted_bucket, on_time, delayed
):
    monkeypatch.setattr(splits, "_MAX_SORTED_BUCKET", max_sorted_bucket)
    labels_df = labels(spark, on_time, delayed)
    assigned_rows = splits.fit_split(labels_df).assign(labels_df).collect()
    for label, class_size in enumerate((on_time, delayed)):
        test_size = round(class_size / 5)
        val_size = round((class_size - test_size) / 5)
        expected = (
            ["test"] * test_size
            + ["validation"] * val_size
            + ["train"] * (class_size - test_size - val_size)
        )
        assert [
            row.split for row in sort_class_by_hash(assigned_rows, label)
        ] == expected


@pytest.mark.parametrize("row_count", [2_000, 10**12])
def test_row_numbering_is_independent_of_bucket_count(spark, row_count):
    numbered_rows = splits.number_within_class(
        labels(spark, 1_500, 500), row_count
    ).collect()
    assert [row.number for row in sort_class_by_hash(numbered_rows, 1)] == list(
        range(500)
    )


def test_each_split_is_written_with_all_shipment_columns(spark, small_dir, tmp_path):
    sizes = dict(
        stratified_split(spark, small_dir, str(tmp_path))
        .groupBy("split")
        .count()
        .collect()
    )
    for name in splits.SPLITS:
        split_df = spark.read.parquet(f"{tmp_path}/split_shipments/split={name}")
        assert (split_df.count(), len(split_df.columns)) == (sizes[name], 29)
