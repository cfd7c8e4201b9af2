"""Approximate nearest neighbour search by Euclidean distance, using a sharded graph index.

Vectors are hash-partitioned into shards by id, so duplicates and clusters are evenly distributed. Each shard
gets its own ``graph``, and the index is a table of nodes and edges. Queries are sent to every shard in blocks
of bounded size, and the per-shard results are merged by exact distance.

Vectors that are null, empty or zero, or contain a null or non-finite component, are ignored, as are rows with
a null id. Duplicate ids resolve to their smallest vector. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from laytime.llm import graph
from laytime.llm.frames import broadcast_if_small
from laytime.llm.text import Ragged
from laytime.operators.blocks import to_list_array, matrix
from laytime.session import materialize

_INDEX_SCHEMA = "dimensions int, shard int, node int, vec_ids array<bigint>, vector array<double>, edges array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Small tables are still split into _MIN_SHARDS shards, provided each gets about _MIN_SHARD_VECTORS vectors.
_MIN_SHARDS, _MIN_SHARD_VECTORS = 18, 250
# The beam width grows for shards with more than this many vector components.
_SMALL_SHARD_VALUES = 1 << 17

SearchFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """Graph index configuration. Each shard or query block holds up to about ``shard_values`` vector components.

    ``search_beam`` is the beam width for small shards. Larger ones need more for the same recall: see ``beam_for``.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2
    search_beam: int = 96
    shard_values: int = 1 << 21

    def build(self, vectors: DataFrame) -> DataFrame:
        """Build an index of ``vectors`` (``vec_id``, ``embedding``) as a table that can be saved and searched later.

        Identical vectors within a shard are deduplicated into one node that lists all their ids.
        """
        valid_vectors = _prepare_vectors(vectors)
        min_shards = least(lit(_MIN_SHARDS), ceil(count("*") / _MIN_SHARD_VECTORS))
        sharded = self._deal(valid_vectors, "shard", min_shards)
        # Fix the partition count, or AQE would coalesce shards that are small but expensive to build.
        num_partitions = max(
            1, sharded.select("dimensions", "shard").distinct().count()
        )
        by_shard = sharded.repartitionById(num_partitions, "shard").groupBy(
            "dimensions", "shard"
        )
        return materialize(
            by_shard.applyInArrow(lambda shard: self._build_shard(shard), _INDEX_SCHEMA)
        )

    def search(self, index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The query's own id is excluded. The score is the exact distance in double precision, and ties go to
        the smaller id. If a query has fewer than ``k`` candidates, all are returned.
        """
        num_candidates = max(self.search_beam, 2 * (k + 1))

        def find_nearest(
            points: np.ndarray, edges: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            return graph.search(
                points, edges, targets, max(num_candidates, self.beam_for(points))
            )[0][:, :num_candidates]

        return self._answer(index, queries, k, find_nearest)

    def beam_for(self, points: np.ndarray) -> int:
        """Return the beam width for a shard of ``points``, scaled by the square root of count times dimension."""
        return round(
            self.search_beam * max(1, points.size / _SMALL_SHARD_VALUES) ** 0.5
        )

    def search_exactly(
        self, index: DataFrame, queries: DataFrame, k: int = 10
    ) -> DataFrame:
        """Run a brute-force version of ``search``. Intended for measuring recall."""

        def find_nearest(
            points: np.ndarray, _: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            distances = (((points - target) ** 2).sum(axis=1) for target in targets)
            return np.array(
                [
                    np.argsort(row)[: max(self.search_beam, 2 * (k + 1))]
                    for row in distances
                ]
            )

        return self._answer(index, queries, k, find_nearest)

    def recall(self, index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return one row with the number of true ``neighbours`` and the fraction of them that ``search`` finds."""
        approximate = self.search(index, queries, k).select(
            "query_id", "vec_id", lit(1.0).alias("found")
        )
        joined = self.search_exactly(index, queries, k).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            count("*").alias("neighbours"),
            avg(coalesce("found", lit(0.0))).alias("recall"),
        )

    def _deal(self, vectors: DataFrame, name: str, min_buckets: Column) -> DataFrame:
        """Hash vectors of each dimension into balanced buckets of bounded size, adding the bucket id as ``name``."""
        required_buckets = ceil(
            count("*") * greatest("dimensions", lit(64)) / self.shard_values
        )
        counts = materialize(
            vectors.groupBy("dimensions").agg(
                greatest(required_buckets, min_buckets).alias("groups")
            )
        )
        joined = vectors.join(broadcast_if_small(counts, 16), "dimensions")
        return joined.withColumn(
            name, pmod(xxhash64("vec_id"), "groups").cast("int")
        ).drop("groups")

    def _build_shard(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points, inverse, counts = np.unique(
            matrix(shard["vector"]), axis=0, return_inverse=True, return_counts=True
        )
        if len(points) > graph.MAX_POINTS:
            raise ValueError(
                f"A shard holds more than {graph.MAX_POINTS} vectors; lower shard_values."
            )
        scaled = points / _scale_factor(points)
        order = np.random.default_rng(0).permutation(len(points))
        medoid = ((scaled - scaled.mean(axis=0)) ** 2).sum(axis=1).argmin()
        order = np.concatenate([[medoid], order[order != medoid]])
        ids = Ragged.of_sizes(
            shard["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")], counts
        )
        return pa.table(
            {
                "dimensions": shard["dimensions"][: len(points)],
                "shard": shard["shard"][: len(points)],
                "node": np.arange(len(points), dtype=np.int32),
                "vec_ids": ids.take(order).to_arrow(),
                "vector": to_list_array(points[order]),
                "edges": to_list_array(
                    graph.build(
                        scaled[order], self.degree, self.build_beam, self.relaxation
                    )
                ),
            }
        )

    def _answer(
        self, index: DataFrame, queries: DataFrame, k: int, search_fn: SearchFn
    ) -> DataFrame:
        bucketed = self._deal(_prepare_vectors(queries), "block", lit(1)).toDF(
            "dimensions", "query_id", "target", "block"
        )
        shards = materialize(index.select("dimensions", "shard").distinct())
        blocks = materialize(bucketed.select("dimensions", "block").distinct())
        keys = ["dimensions", "shard", "block"]
        nodes = index.join(broadcast_if_small(blocks, 16), "dimensions")
        shard_queries = bucketed.join(broadcast_if_small(shards, 16), "dimensions")
        # Alias the cogroup keys to avoid ambiguous column references, since both sides share lineage.
        shard_queries = shard_queries.select(
            *(col(name).alias(f"asked_{name}") for name in keys), "query_id", "target"
        )
        cogrouped = nodes.groupBy(*keys).cogroup(
            shard_queries.groupBy(*shard_queries.columns[: len(keys)])
        )
        results = cogrouped.applyInArrow(
            lambda shard, block: _search_query_block(shard, block, k, search_fn),
            "query_id bigint, vec_id bigint, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid = typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated.withColumn("dimensions", size("vector")))


def _scale_factor(*arrays: np.ndarray) -> float:
    """Return a power of two near the largest magnitude. Dividing by it is exact and prevents overflow in squares."""
    return float(
        np.ldexp(0.5, np.frexp(max(np.abs(values).max() for values in arrays))[1])
    )


def _search_query_block(
    shard: pa.Table, block: pa.Table, k: int, search_fn: SearchFn
) -> pa.Table:
    """Return a shard's top ``k`` ids for each query in a block, among the candidate nodes from ``search_fn``."""
    if not shard.num_rows or not block.num_rows:
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    points = matrix(shard["vector"])
    targets = matrix(block["target"])
    edges = matrix(shard["edges"])
    scale = _scale_factor(points, targets)
    points = points / scale
    targets = targets / scale
    query_ids = block["query_id"].to_numpy()
    # Identical vectors tie, so keep only each node's first k ids, plus one in case the query's own is among them.
    ids = Ragged.of_arrow(shard["vec_ids"])
    ids = ids.where(np.arange(len(ids.values)) - ids.offsets[ids.owners()] <= k)

    results, batch_size = [], graph.batch_size(points)
    for start in range(0, len(targets), batch_size):
        candidates = search_fn(points, edges, targets[start : start + batch_size])
        rows, cols = np.nonzero(candidates >= 0)
        nodes = candidates[rows, cols]
        query_rows = start + rows
        vec_ids = ids.take(nodes)
        scores = np.repeat(
            np.sqrt(((points[nodes] - targets[query_rows]) ** 2).sum(axis=1)) * scale,
            vec_ids.sizes,
        )
        query_rows = np.repeat(query_rows, vec_ids.sizes)
        order = np.lexsort((vec_ids.values, scores, query_rows))
        order = order[vec_ids.values[order] != query_ids[query_rows[order]]]
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_rows[order], query_rows[order])
            < k
        ]
        results.append(
            pa.table(
                [query_ids[query_rows[top_k]], vec_ids.values[top_k], scores[top_k]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)
