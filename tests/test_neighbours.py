"""Test nearest neighbour search, SMOTE and PCA against brute-force references."""

import numpy as np
import pytest

from laytime.operators import oversampling
from laytime.operators.components import Components
from laytime.operators.neighbours import NeighbourIndex, SearchSettings
from laytime.plans import modelling, preparation
from tests.support import assert_same_rows, make_encoded_df, records


def collect_features_by_id(df):
    return {row["shipment_id"]: np.array(row["features"]) for row in records(df)}


def fifth_neighbour_distance(query, points):
    return np.sort(np.linalg.norm(points - query, axis=1))[4]


def check_neighbours(neighbours_df, points):
    """Assert each point has five distinct, sorted, non-self neighbours with correct distances, and return the recall."""
    neighbours_df = neighbours_df.toPandas().sort_values(["shipment_id", "rank"])
    assert sorted(set(neighbours_df.shipment_id)) == sorted(points)
    point_matrix = np.array(list(points.values()))
    hits = 0
    for key, group in neighbours_df.groupby("shipment_id"):
        assert (
            list(group["rank"]) == [1, 2, 3, 4, 5]
            and len(set(group.neighbour_id) - {key}) == 5
        )
        assert np.allclose(
            group.distance,
            [
                np.linalg.norm(points[key] - points[other])
                for other in group.neighbour_id
            ],
        )
        assert list(zip(group.distance, group.neighbour_id)) == sorted(
            zip(group.distance, group.neighbour_id)
        )
        hits += (
            group.distance
            <= np.sort(np.linalg.norm(point_matrix - points[key], axis=1))[5] + 1e-9
        ).sum()
    return hits / len(neighbours_df)


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(max_cell_rows=30, max_broadcast_cells=12, max_group_rows=25),
    ],
    ids=["broadcast centres", "indexed centres and cut cells"],
)
def test_search_meets_recall_target_with_duplicates_and_outliers(spark, settings):
    features = np.random.default_rng(0).normal(size=(900, 8))
    features[::3] = features[0]
    features[1] = 1e30
    points_df = make_encoded_df(spark, features)
    neighbours_df = NeighbourIndex.build(points_df, 5, settings).search(
        points_df, exclude_self=True
    )
    assert check_neighbours(neighbours_df, dict(enumerate(features))) >= 0.85


def test_small_minority_class_returns_all_other_points_as_neighbours(spark):
    train_df = make_encoded_df(
        spark, [[0.0], [0.0], [3.0], [9.0], [9.0], [9.0]], [1, 1, 1, 0, 0, 0]
    )
    actual = sorted(
        map(tuple, oversampling.find_minority_neighbours(train_df, 3, 3).collect())
    )
    assert actual == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 3.0),
        (1, 1, 0, 0.0),
        (1, 2, 2, 3.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, 3.0),
    ]


@pytest.mark.parametrize(
    "on_time, delayed, expected", [(3, 40, 37), (40, 1, 0), (5, 5, 0)]
)
def test_oversampling_balances_classes_when_possible(spark, on_time, delayed, expected):
    features = np.random.default_rng(0).normal(size=(on_time + delayed, 3))
    train_df = make_encoded_df(spark, features, [0] * on_time + [1] * delayed)
    synthetic = oversampling.generate_synthetic_rows(
        train_df, on_time, delayed
    ).toArrow()
    assert synthetic["delayed"].to_pylist() == [0] * expected
    assert_same_rows(
        oversampling.generate_synthetic_rows(
            train_df.repartition(3), on_time, delayed
        ).toArrow(),
        synthetic,
    )


def test_smote_interpolates_between_nearest_neighbours(spark, medium_dir, tmp_path):
    train_df = preparation.robust_encoded_matrix(spark, medium_dir).where(
        "split = 'train'"
    )
    minority = collect_features_by_id(train_df.where("delayed = 1"))
    on_time_count = train_df.where("delayed = 0").count()
    neighbours_df = preparation.minority_neighbours(spark, medium_dir)
    assert check_neighbours(neighbours_df, minority) >= 0.8

    synthetic = records(
        preparation.smote_oversampling(spark, medium_dir, str(tmp_path))
    )
    pairs = {
        (row["shipment_id"], row["neighbour_id"]) for row in records(neighbours_df)
    }
    assert len(synthetic) == on_time_count - len(minority)
    for row in synthetic:
        base = minority[row["base_id"]]
        target = minority[row["neighbour_id"]]
        assert (row["base_id"], row["neighbour_id"]) in pairs and 0 <= row[
            "fraction"
        ] < 1
        assert np.allclose(row["features"], base + row["fraction"] * (target - base))
    assert np.mean([row["fraction"] for row in synthetic]) == pytest.approx(
        0.5, abs=0.05
    )
    assert len({row["base_id"] for row in synthetic}) >= len(synthetic) / 2
    balanced_df = spark.read.parquet(f"{tmp_path}/balanced_train")
    assert dict(balanced_df.groupBy("delayed").count().collect()) == {
        0: on_time_count,
        1: on_time_count,
    }


def test_knn_votes_use_nearest_training_shipments(spark, medium_dir):
    encoded_pdf = (
        preparation.standard_encoded_matrix(spark, medium_dir)
        .toPandas()
        .set_index("shipment_id")
    )
    train_pdf = encoded_pdf[encoded_pdf.split == "train"]
    points = np.stack(train_pdf.features)
    votes = records(modelling.nearest_neighbour_votes(spark, medium_dir))
    hits = 0
    assert sorted(row["shipment_id"] for row in votes) == sorted(
        encoded_pdf.index[encoded_pdf.split == "test"]
    )
    for row in votes:
        query = encoded_pdf.features[row["shipment_id"]]
        neighbours_pdf = train_pdf.loc[row["neighbour_ids"]]
        distances = np.linalg.norm(np.stack(neighbours_pdf.features) - query, axis=1)
        assert (
            len(set(row["neighbour_ids"])) == 5 and (np.diff(distances) >= -1e-12).all()
        )
        assert (row["probability"], row["predicted"]) == (
            neighbours_pdf.delayed.mean(),
            neighbours_pdf.delayed.sum() >= 3,
        )
        hits += (distances <= fifth_neighbour_distance(query, points) + 1e-9).sum()
    assert hits / (5 * len(votes)) >= 0.8


def test_pca_matches_numpy_svd(spark, small_dir):
    train_features = collect_features_by_id(
        preparation.standard_encoded_matrix(spark, small_dir).where("split = 'train'")
    )
    centred = np.array(list(train_features.values())) - np.mean(
        list(train_features.values()), axis=0
    )
    _, singular_values, directions = np.linalg.svd(centred, full_matrices=False)
    ratios = singular_values**2 / np.sum(singular_values**2)
    components = records(preparation.pca_explained_variance(spark, small_dir))
    assert [row["variance_share"] for row in components] == pytest.approx(
        ratios[: 1 + np.argmax(ratios.cumsum() > 0.95)]
    )
    assert components[-1]["reduction_pct"] == pytest.approx(
        100 * (1 - len(components) / centred.shape[1])
    )

    signed_directions = [
        direction * np.sign(direction[np.abs(direction).argmax()])
        for direction in directions[:2]
    ]
    projected_pdf = (
        preparation.pca_projection_2d(spark, small_dir)
        .toPandas()
        .set_index("shipment_id")
    )
    assert np.allclose(
        projected_pdf.loc[list(train_features), ["pc1", "pc2"]],
        centred @ np.array(signed_directions).T,
    )


def test_pca_needs_no_components_for_identical_rows(spark):
    assert Components.fit(make_encoded_df(spark, [[0.1, 2.0]] * 30)).needed_for() == 0
