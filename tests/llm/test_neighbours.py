"""Tests comparing the nearest-neighbour graph index with brute-force search."""

import math

import numpy as np
import pytest

from laytime.llm import graph, jobs, neighbours
from laytime.llm.neighbours import GraphIndex
from tests.llm.support import table, with_conflicting_columns
from tests.support import records, read_stored_rows


def make_clustered_points(count, rng):
    """Generate points with half in random directions, a third in one tight cluster and the rest in small clusters."""
    points = rng.normal(size=(count, 48))
    points[: count // 3] = points[0]
    points[count // 3 : count // 2] = points[-10:][
        rng.integers(10, size=count // 2 - count // 3)
    ]
    return rng.permutation(points + 0.05 * rng.normal(size=points.shape))


def test_single_graph_meets_recall_target_with_few_node_expansions():
    points, queries = np.split(
        make_clustered_points(4_200, np.random.default_rng(0)), [4_000]
    )
    indexer = GraphIndex()
    edges = graph.build(points, indexer.degree, indexer.build_beam, indexer.relaxation)
    approx_ids, expanded = graph.search(points, edges, queries, indexer.search_beam)
    exact_ids = [
        np.argsort(((points - query) ** 2).sum(axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                np.isin(exact, approx[:10]).mean()
                for exact, approx in zip(exact_ids, approx_ids, strict=True)
            ]
        )
        >= 0.9
    )
    assert (expanded >= 0).sum(axis=1).mean() < 200


def test_pruning_drops_occluded_candidates_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [-3, 0], [0.7, 2]], float)
    candidates = np.array([[2, 1, 1, 3, 4, 0, -1]])
    assert graph.prune_neighbours(
        points, np.array([0]), candidates, 4, 1.0
    ).tolist() == [[1, 3, 0, 0]]
    assert graph.prune_neighbours(
        points, np.array([0]), candidates, 4, 1.2
    ).tolist() == [[1, 3, 4, 0]]


def test_all_nodes_are_reachable_in_low_degree_graph():
    points = make_clustered_points(300, np.random.default_rng(1))
    neighbour_ids, _ = graph.search(
        points, graph.build(points, 2, 4, 1.2), points[:1], 300
    )
    assert sorted(neighbour_ids[0]) == list(range(300))


def test_meets_recall_target_across_shards_and_query_blocks(spark):
    points = make_clustered_points(1_500, np.random.default_rng(2))
    vectors_df = table(spark, "embeddings", enumerate(points.tolist()))
    indexer = GraphIndex(shard_values=64 * 200)
    (metrics,) = records(
        indexer.recall(indexer.build(vectors_df), vectors_df.where("vec_id % 3 = 0"))
    )
    assert metrics["neighbours"] == 5_000 and metrics["recall"] >= 0.95


def test_full_shard_meets_recall_target(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MIN_SHARDS", 1)
    indexer, dimensions = GraphIndex(), 768
    points = np.random.default_rng(3).normal(
        size=(100 + indexer.shard_values // dimensions, dimensions)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = table(spark, "embeddings", enumerate(points.tolist()))
    index = indexer.build(vectors_df.where("vec_id >= 100"))
    (metrics,) = records(indexer.recall(index, vectors_df.where("vec_id < 100")))
    assert metrics["neighbours"] == 1_000 and metrics["recall"] >= 0.9


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [(vec_id, [1.0, 1.0]) for vec_id in range(100, 700)] + [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3e38, 0.0]),
    ]
    rows += [
        (3, None),
        (4, [0.0, -0.0]),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (8, []),
    ]
    rows += [
        (None, [1.0, 2.0]),
        (10, [1.0, 0.0, 0.0]),
        (11, [1.0, 3.0, 4.0]),
        (12, [1.0]),
    ]
    vectors_df = with_conflicting_columns(table(spark, "embeddings", rows))
    indexer = GraphIndex()
    results_by_query = {}
    for row in records(
        indexer.search(
            indexer.build(vectors_df), vectors_df.where("vec_id <= 101"), 3
        ).orderBy("rank")
    ):
        results_by_query.setdefault(row["query_id"], []).append(
            (row["vec_id"], row["score"])
        )
    assert [vec_id for vec_id, _ in results_by_query.pop(2)] == [1, 100, 101]
    assert results_by_query == {
        1: [(100, 1.0), (101, 1.0), (102, 1.0)],
        10: [(11, 5.0)],
        11: [(10, 5.0)],
        100: [(101, 0.0), (102, 0.0), (103, 0.0)],
        101: [(100, 0.0), (102, 0.0), (103, 0.0)],
    }


def test_empty_input_returns_no_rows(spark):
    vectors_df = table(spark, "embeddings", [])
    assert not records(GraphIndex().search(GraphIndex().build(vectors_df), vectors_df))


def test_job_scores_and_recall_against_brute_force(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(medium_dir, "embeddings")
    }
    results = records(jobs.nearest_embeddings(spark, medium_dir))
    hits = 0
    assert len(results) == 10 * sum(vec_id % 100 == 0 for vec_id in vectors)
    for row in results:
        distances = {
            vec_id: math.dist(vectors[row["query_id"]], vector)
            for vec_id, vector in vectors.items()
        }
        assert row["score"] == pytest.approx(distances[row["vec_id"]], rel=1e-12)
        hits += row["vec_id"] in sorted(distances, key=distances.get)[1:11]
    assert hits / len(results) >= 0.9
    assert jobs.nearest_embeddings_recall(
        spark, medium_dir
    ).first().recall == pytest.approx(hits / len(results))
