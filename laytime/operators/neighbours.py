"""Approximate nearest neighbour search by Euclidean distance, using an inverted file (IVF) index.

Points are clustered into cells, and each query probes only its nearest cells. The probe count is
calibrated against an exact search on a sample, so the search reaches its target recall on any
dataset. Reported distances are always exact.

The probe count grows with the data. Adjacent cells are therefore grouped into regions, so that a
query is shuffled to a few regions rather than to every cell it probes.

Queries and points are DataFrames with ``shipment_id`` and ``features`` columns.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from laytime.operators import regions
from laytime.operators.blocks import expand, to_list_array, matrix, map_feature_batches
from laytime.operators.groups import limit_duplicates, build_summary_joiner
from laytime.session import materialize, run_concurrently

_MATCH_SCHEMA = "shipment_id bigint, neighbour_id bigint, distance double"
_CELL_MEAN_SCHEMA = "cell bigint, points double, features array<double>"
_GROUP_KEYS = ("region", "part", "copy")
_CALIBRATION_QUERIES = 300
_DISTANCES_AT_ONCE = 1_000_000
_MEANS_AT_ONCE = 32_768
_ROWS_AT_ONCE, _MAX_LISTED_PAIRS = 384, 1_000_000
_LANES, _ROUNDING = 64, 1e-4
_REGION_MODULUS = 2**31 - 1
_MIN_REGIONS = 16
_REGION_REFINEMENTS = 2
_MIN_COPY_QUERIES = 2_048
_PARCELS_PER_GROUP = 16
_TASKS_PER_GROUP = 8

# Takes a DataFrame and a count n, and adds a ``cells`` array of each row's n nearest cells, nearest first.
Router = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class SearchSettings:
    """Target recall, centroid refinement count, and size limits for cells, broadcasts, groups and regions."""

    target_recall: float = 0.9
    refinements: int = 1
    max_cell_rows: int = 2_048
    max_broadcast_cells: int = 16_384
    max_group_rows: int = 262_144
    min_region_rows: int = 16_384


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index holding the points with their ``cell``, a nearest-cell router and the probe count.

    A cell's region is its id modulo ``modulus``.
    """

    members: DataFrame
    route: Router
    probes: int
    k: int
    settings: SearchSettings
    modulus: int

    @classmethod
    def build(
        cls, points: DataFrame, k: int, settings: SearchSettings = SearchSettings()
    ) -> "NeighbourIndex":
        """Build an index for ``k``-nearest-neighbour search. ``points`` must not be empty."""
        points = points.select("shipment_id", "features")
        # Ties are broken by lowest id, so only the first k + 1 duplicates of a point can ever be returned.
        points = materialize(limit_duplicates(points, "features", "shipment_id", k + 1))
        count, min_id = points.selectExpr("count(*)", "min(shipment_id)").first()
        if not count:
            raise ValueError("There are no points to search.")

        # Include the count in the sampling hash so that a nested index of these centroids does not select them all again.
        cell_rows = max(2, min(settings.max_cell_rows, 3 * math.isqrt(count)))
        centroids = points.where(
            f"pmod(xxhash64(shipment_id, {count}), {cell_rows}) = 0 OR shipment_id = {min_id}"
        )
        for _ in range(settings.refinements):
            centroids = _compute_centroids(
                _assign_cells(points, _build_router(centroids, settings))
            )
        members = materialize(_assign_cells(points, _build_router(centroids, settings)))

        region_rows = min(
            settings.max_group_rows // 2,
            max(settings.min_region_rows, count // _MIN_REGIONS),
        )
        centroids = _compute_centroids(members)
        modulus = _REGION_MODULUS if count > 2 * region_rows else 1
        if modulus > 1 and region_rows >= 2 * cell_rows:
            members, centroids = _assign_regions(
                members, materialize(centroids), region_rows // cell_rows, settings
            )

        route = _build_router(centroids, settings)
        sample = points.where(
            f"pmod(xxhash64(shipment_id, 'sample'), {max(1, count // _CALIBRATION_QUERIES)}) = 0"
        )
        # No cell is empty, so probing k + 1 cells always yields enough points.
        probes = max(
            k + 1,
            _estimate_probe_count(members, route, sample, k, settings.target_recall),
        )
        return cls(members, route, probes, k, settings, modulus)

    def search(self, queries: DataFrame, *, exclude_self: bool = False) -> DataFrame:
        """Return each query's neighbours as ``rank``, ``neighbour_id`` and ``distance``, breaking ties by lowest id."""
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        k = self.k
        routed = materialize(
            self.route(queries.select("shipment_id", "features"), self.probes)
        )
        region_loads = materialize(self._loads(routed))
        total_visits = region_loads.selectExpr("sum(visits)").first()[0]
        queries_per_replica = min(
            self.settings.max_group_rows,
            max(_MIN_COPY_QUERIES, total_visits // (2 * parallelism)),
        )
        # Extra partitions are cheap and help keep two large groups from hashing to the same task.
        num_partitions = max(
            parallelism, _TASKS_PER_GROUP * total_visits // queries_per_replica
        )

        def search_group(
            query_payloads: pa.Table, point_payloads: pa.Table
        ) -> pa.Table:
            return _search_region(query_payloads, point_payloads, k, exclude_self)

        sides = self._grouped(routed, region_loads, queries_per_replica)
        left, right = (
            side.repartition(num_partitions, *_GROUP_KEYS).groupBy(*_GROUP_KEYS)
            for side in sides
        )
        return _keep_top_k(
            left.cogroup(right).applyInArrow(search_group, _MATCH_SCHEMA), k
        )

    def _loads(self, routed: DataFrame) -> DataFrame:
        """Count the routed queries (``visits``) and indexed ``points`` in each region."""
        region_expr = f"explode(array_distinct(transform(cells, cell -> pmod(cell, {self.modulus})))) AS region"
        point_regions = self.members.selectExpr(f"pmod(cell, {self.modulus})", "false")
        by_region = (
            routed.selectExpr(region_expr, "true AS visit")
            .union(point_regions)
            .groupBy("region")
        )
        return by_region.agg(
            expr("count_if(visit) AS visits"), expr("count_if(NOT visit) AS points")
        )

    def _grouped(
        self, routed: DataFrame, region_loads: DataFrame, queries_per_replica: int
    ) -> tuple[DataFrame, DataFrame]:
        """Assign queries and points to bounded groups, splitting large regions and replicating heavily queried ones."""
        max_rows = self.settings.max_group_rows
        layout_exprs = (
            f"ceil(points / {max_rows}) AS parts",
            f"ceil(visits / {queries_per_replica}) AS copies",
        )
        with_layout = build_summary_joiner(
            region_loads.selectExpr("region", *layout_exprs),
            ["region"],
            spread_by="first_id",
        )

        def build_payloads(df: DataFrame, group_rows: int) -> DataFrame:
            encode = partial(
                regions.wrap, self.modulus, max(1, group_rows // _PARCELS_PER_GROUP)
            )
            return with_layout(df.mapInArrow(encode, regions.PAYLOAD_SCHEMA))

        query_payloads = build_payloads(routed, queries_per_replica).selectExpr(
            "region",
            "explode(sequence(0, parts - 1)) AS part",
            "pmod(xxhash64(first_id), copies) AS copy",
            "parcel",
        )
        point_payloads = build_payloads(
            self.members.selectExpr("shipment_id", "features", "array(cell) AS cells"),
            max_rows,
        )
        return query_payloads, point_payloads.where("copies > 0").selectExpr(
            "region",
            "pmod(xxhash64(first_id), parts) AS part",
            "explode(sequence(0, copies - 1)) AS copy",
            "parcel",
        )


def _assign_regions(
    members: DataFrame,
    centroids: DataFrame,
    cells_per_region: int,
    settings: SearchSettings,
) -> tuple[DataFrame, DataFrame]:
    """Cluster cells into regions and renumber members and centroids so ``cell % _REGION_MODULUS`` is the region."""
    count, min_id = centroids.selectExpr("count(*)", "min(shipment_id)").first()
    region_centroids = centroids.where(
        f"pmod(xxhash64(shipment_id, {count}), {cells_per_region}) = 0 OR shipment_id = {min_id}"
    )
    for _ in range(_REGION_REFINEMENTS):
        region_centroids = _compute_centroids(
            _assign_cells(centroids, _build_router(region_centroids, settings))
        )
    cell_regions = _assign_cells(
        centroids, _build_router(region_centroids, settings)
    ).selectExpr(
        "shipment_id AS former",
        "features",
        f"pmod(xxhash64(cell), {_REGION_MODULUS}) AS region",
    )
    cell_id_expr = f"region + {_REGION_MODULUS}L * row_number() OVER (PARTITION BY region ORDER BY former) AS number"
    cell_mapping = materialize(
        cell_regions.selectExpr("former AS cell", "features", cell_id_expr)
    )
    renumbered = build_summary_joiner(
        cell_mapping.drop("features"), ["cell"], spread_by="shipment_id"
    )(members)
    return (
        renumbered.selectExpr("shipment_id", "features", "number AS cell"),
        cell_mapping.selectExpr("number AS shipment_id", "features"),
    )


def _search_region(
    query_payloads: pa.Table, point_payloads: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Find each query's ``k`` nearest neighbours among the given points in the cells it probes."""
    columns = ["shipment_id", "neighbour_id", "distance"]
    if not (query_payloads.num_rows and point_payloads.num_rows):
        return pa.table(
            [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)], columns
        )
    (queries, queries_by_cell), (points, points_by_cell) = regions.decode_payloads(
        query_payloads
    ), regions.decode_payloads(point_payloads)
    upper_bounds, candidates = np.full(len(queries["ids"]), np.inf), []
    top_k = np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0)

    def merge_candidates() -> tuple[np.ndarray, ...]:
        query, point, lower_bounds = map(np.concatenate, zip(*candidates))
        mask = ~(lower_bounds > upper_bounds[query]) & ~(
            exclude_self & (queries["ids"][query] == points["ids"][point])
        )
        query, point = query[mask], point[mask]
        distance = _distances(
            partial(expand, queries), partial(expand, points), query, point
        )
        merged = [
            np.concatenate(arrays)
            for arrays in zip(top_k, (query, points["ids"][point], distance))
        ]
        top_indices = _get_top_k_indices(*merged, k)
        return tuple(values[top_indices] for values in merged)

    # Defer exact distance computation until bounds from the query's other cells have pruned most candidates.
    num_pending = 0
    for cell in queries_by_cell.keys() & points_by_cell.keys():
        query_indices = queries_by_cell[cell]
        point_indices = points_by_cell[cell]
        filter_candidates = _build_candidate_filter(
            expand(points, point_indices), k + exclude_self
        )
        for batch in _runs(query_indices, len(point_indices)):
            query, point, lower_bounds, upper_bounds[batch] = filter_candidates(
                expand(queries, batch), upper_bounds[batch]
            )
            candidates.append((batch[query], point_indices[point], lower_bounds))
            if (num_pending := num_pending + len(query)) > _MAX_LISTED_PAIRS:
                top_k, candidates, num_pending = merge_candidates(), [], 0
    query, ids, distances = merge_candidates() if candidates else top_k
    return pa.table([queries["ids"][query], ids, distances], columns)


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY shipment_id ORDER BY distance, neighbour_id) AS rank"
    return matches.selectExpr(
        "shipment_id", rank_expr, "neighbour_id", "distance"
    ).where(f"rank <= {k}")


def _runs(queries: np.ndarray, points: int) -> list[np.ndarray]:
    """Split queries into batches that keep the distance matrix small for the given number of points."""
    batch_size = min(_ROWS_AT_ONCE, max(1, _DISTANCES_AT_ONCE // points))
    return [
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ]


def _build_candidate_filter(
    points: np.ndarray, k: int
) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]:
    """Return a function that selects a small superset of each query's ``k`` nearest points.

    The function takes queries and the ``upper_bounds`` beyond which points can be pruned. It returns the query
    and point indices of the candidate pairs, a lower bound for each pair, and the tightened upper bounds.

    Bounds are expressed as half the squared distance. They come from a single-precision matrix product and
    include a tolerance for rounding error. Pairs for which the product overflows are kept.
    """
    origin = np.median(points[:64], axis=0)
    num_lanes = min(len(points), max(_LANES, 8 * k))
    # Pad to a multiple of the lane count with points at infinity.
    point_terms = np.zeros(
        (-(-len(points) // num_lanes) * num_lanes, points.shape[1] + 1), np.float32
    )
    with np.errstate(over="ignore", invalid="ignore"):
        np.subtract(origin, points, out=point_terms[: len(points), :-1])
        point_terms[:, -1] = np.einsum("ij,ij->i", point_terms, point_terms) / 2
    point_terms[len(points) :, -1] = np.inf

    def filter_candidates(
        queries: np.ndarray, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        with np.errstate(over="ignore", invalid="ignore"):
            query_terms = np.ones((len(queries), point_terms.shape[1]), np.float32)
            centred = np.subtract(queries, origin, out=query_terms[:, :-1])
            sq_norms = np.einsum("ij,ij->i", centred, centred).astype(float)
            approx_scores = (point_terms @ query_terms.T).reshape(
                -1, num_lanes * len(queries)
            )
            # The k-th smallest lane minimum is a cheap upper bound on the k-th smallest score overall.
            lane_minima = approx_scores.min(axis=0).reshape(num_lanes, -1)
            if k <= num_lanes:
                cutoffs = np.sort(lane_minima.T)[:, k - 1]
                upper_bounds = np.fmin(
                    upper_bounds,
                    cutoffs + sq_norms / 2 + _ROUNDING * (np.abs(cutoffs) + sq_norms),
                )
            offsets = sq_norms / 2 - _ROUNDING * (upper_bounds + sq_norms)
            cutoffs = upper_bounds - offsets
            hits = np.flatnonzero(~(lane_minima > cutoffs))
            hit_scores = approx_scores.take(hits, axis=1)
            row, hit = np.divmod(
                np.flatnonzero(~(hit_scores > cutoffs[hits % len(queries)])), len(hits)
            )
            lane, query = np.divmod(hits[hit], len(queries))
            point = row * num_lanes + lane
            lower_bounds = hit_scores[row, hit] + offsets[query]
        is_valid = point < len(points)
        return query[is_valid], point[is_valid], lower_bounds[is_valid], upper_bounds

    return filter_candidates


def _distances(
    queries_at: Callable, points_at: Callable, query: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute the exact distance for each pair. ``queries_at`` and ``points_at`` return features by row index."""
    distances = np.empty(len(query))
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(query), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            diffs = queries_at(query[batch])
            diffs -= points_at(point[batch])
            distances[batch] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    return distances


def _get_top_k_indices(
    query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest pairs, sorted by query, then distance, then id."""
    order = np.lexsort((ids, distance, query))
    counts = np.bincount(query)
    return order[
        np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts) < k
    ]


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact distances of each query's ``k`` nearest points."""
    k = min(k, len(points))
    neighbour_ids = []
    neighbour_distances = []
    filter_candidates = _build_candidate_filter(points, k)
    for batch in _runs(queries, len(points)):
        query, point, _, _ = filter_candidates(batch, np.full(len(batch), np.inf))
        distance = _distances(
            partial(batch.take, axis=0), partial(points.take, axis=0), query, point
        )
        top_indices = _get_top_k_indices(query, ids[point], distance, k).reshape(-1, k)
        neighbour_ids.append(ids[point[top_indices]])
        neighbour_distances.append(distance[top_indices])
    return np.concatenate(neighbour_ids), np.concatenate(neighbour_distances)


def _find_matches(
    queries: pa.Table, points: pa.Table | pa.RecordBatch, k: int
) -> dict[str, np.ndarray]:
    query_ids = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    distances = np.empty(0)
    if queries.num_rows and points.num_rows:
        point_ids = points["shipment_id"].to_numpy()
        ids, distances = _find_k_nearest(
            matrix(queries["features"]), matrix(points["features"]), point_ids, k
        )
        query_ids = np.repeat(queries["shipment_id"].to_numpy(), ids.shape[1])
    return {
        "shipment_id": query_ids,
        "neighbour_id": ids.ravel(),
        "distance": distances.ravel(),
    }


def _build_router(centroids: DataFrame, settings: SearchSettings) -> Router:
    """Build a router that broadcasts the centroids, or uses a nested index if they exceed the broadcast limit."""
    head = centroids.limit(settings.max_broadcast_cells + 1).toArrow()
    if head.num_rows > settings.max_broadcast_cells:
        get_index = cache(
            partial(NeighbourIndex.build, materialize(centroids), settings=settings)
        )

        def route_by_index(df: DataFrame, num_cells: int) -> DataFrame:
            matches = get_index(num_cells).search(df)
            cells = expr(
                "sort_array(collect_list(struct(rank, neighbour_id))).neighbour_id AS cells"
            )
            return df.join(matches.groupBy("shipment_id").agg(cells), "shipment_id")

        return route_by_index

    centroids_bc = centroids.sparkSession.sparkContext.broadcast(
        (matrix(head["features"]), head["shipment_id"].to_numpy())
    )

    def route_by_broadcast(df: DataFrame, num_cells: int) -> DataFrame:
        cells = map_feature_batches(
            lambda features: _find_k_nearest(features, *centroids_bc.value, num_cells)[
                0
            ],
            "array<bigint>",
        )
        return df.withColumn("cells", cells)

    return route_by_broadcast


def _assign_cells(points: DataFrame, route: Router) -> DataFrame:
    return route(points, 1).selectExpr("shipment_id", "features", "cells[0] AS cell")


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return each cell's centroid as a point with the cell's id. Rounding to float32 masks summation-order effects."""
    partial_means = members.select("cell", "features").mapInArrow(
        _compute_partition_means, _CELL_MEAN_SCHEMA
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("features"), col("points")), "float32"
    )
    return partial_means.groupBy(expr("cell AS shipment_id")).agg(
        mean.cast("array<double>").alias("features")
    )


def _compute_partition_means(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-cell point counts and means for a partition, avoiding Spark's sort-based vector aggregation."""
    sums: dict[int, np.ndarray] = {}

    def build_means_batch() -> pa.RecordBatch:
        counts, totals = np.hsplit(np.array(list(sums.values())), [1])
        return pa.record_batch(
            {
                "cell": list(sums),
                "points": counts.ravel(),
                "features": to_list_array(totals / counts),
            }
        )

    for batch in batches:
        features_with_count = np.column_stack(
            [np.ones(len(batch)), matrix(batch["features"])]
        )
        for cell, indices in regions.group_indices_by_value(
            batch["cell"].to_numpy()
        ).items():
            sums[cell] = np.add.reduce(
                features_with_count.take(indices, axis=0)
            ) + sums.get(cell, 0)
        if len(sums) > _MEANS_AT_ONCE:
            yield build_means_batch()
            sums.clear()
    if sums:
        yield build_means_batch()


def _estimate_probe_count(
    members: DataFrame, route: Router, sample: DataFrame, k: int, target_recall: float
) -> int:
    """Estimate how many cells to probe to reach ``target_recall``, using a sample of a few hundred points."""
    spark = members.sparkSession
    queries = sample.toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(_find_matches(queries, batch, k + 1))

    def collect_cell_ranks(max_probes: int) -> dict[tuple[int, int], int]:
        routed = (
            route(spark.createDataFrame(queries), max_probes)
            .select("shipment_id", "cells")
            .collect()
        )
        return {
            (query, cell): rank
            for query, cells in routed
            for rank, cell in enumerate(cells, start=1)
        }

    # Use cell ids as point ids to get each neighbour's cell. Skip rank 1, where a sampled point matches itself.
    cell_points = members.selectExpr("cell AS shipment_id", "features")
    exact_matches, max_probes = (
        _keep_top_k(
            cell_points.mapInArrow(search_partition, _MATCH_SCHEMA), k + 1
        ).where("rank > 1"),
        256,
    )
    ground_truth, cell_ranks = run_concurrently(
        spark, exact_matches.collect, lambda: collect_cell_ranks(max_probes)
    )
    while ground_truth:
        required_probes = sorted(
            cell_ranks.get((row.shipment_id, row.neighbour_id), math.inf)
            for row in ground_truth
        )
        probes = required_probes[math.ceil(target_recall * len(required_probes)) - 1]
        if probes <= max_probes:
            return probes
        max_probes *= 4
        cell_ranks = collect_cell_ranks(max_probes)
    return 1
