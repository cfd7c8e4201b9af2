"""Resolve most pairs in large candidate groups in linear time, using two exact similarity bounds.

A large group of documents that share buckets (a "crowd") usually consists of near duplicates of one text,
or of different texts with a common passage. In both cases, pairwise comparison is too expensive:

* *Core* documents are so similar to the group's centroid that any two of them must match. If only the
  clusters are needed rather than the matching pairs, it is enough that they match a single hub document.
* A *loner* has so many shingles found in no other document of these groups that it cannot match any of them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    max_by,
    pmod,
    struct,
    when,
)

from laytime.llm.frames import salted_join
from laytime.llm.text import Ragged
from laytime.session import materialize

CORE = "core"
LONER = "loner"
UNSETTLED = "unsettled"

_CENTROID_SAMPLE_SIZE = 64
_SHINGLES_PER_RANGE = 1 << 20
_ROUNDING_TOLERANCE = 1e-6


def assign_roles(
    members: DataFrame, threshold: float, *, around_hub: bool
) -> DataFrame:
    """Assign a ``role`` to each ``node`` in ``members``.

    ``members`` should be materialized and have ``leader`` (group id), ``crowd`` (group size) and ``shingles``.

    If A and B share ``a`` and ``b`` shingles with any set P, they share at least ``a + b - |P|``. This meets the
    threshold ``t`` if both satisfy ``(1 + t) * (a - |P| / 2) >= t * |A|``. The sample used to compute the centroid
    P therefore affects only the size of the core, never correctness. The hub is the member most similar to P.
    """
    size = F.size("shingles")
    overlap = col("shared")
    centroid_size = F.size("centre")
    similarity = overlap / (size + centroid_size - overlap)

    def compute_overlap(centroids: DataFrame) -> DataFrame:
        shingles_df = members.drop("crowd")
        centroids_df = materialize(centroids)
        row_bytes = 8 * centroid_size + 32
        joined_df = salted_join(
            shingles_df,
            centroids_df,
            ["leader"],
            members="crowd",
            spread_by="node",
            row_bytes=row_bytes,
            how="left",
        )
        return joined_df.withColumn(
            "shared", F.size(array_intersect("shingles", "centre"))
        )

    sample_df = members.where(
        pmod("node", ceil(col("crowd") / _CENTROID_SAMPLE_SIZE)) == 0
    )
    grouped = sample_df.select("leader", "crowd", "shingles").groupBy("leader")
    overlap_df = compute_overlap(
        grouped.applyInArrow(
            _majority_centroid, "leader bigint, crowd bigint, centre array<bigint>"
        )
    )
    in_core = (1 + threshold) * (
        overlap - centroid_size / 2
    ) > threshold * size + _ROUNDING_TOLERANCE
    if around_hub:
        hub = max_by("shingles", struct(similarity, "node")).alias("centre")
        hubs_df = overlap_df.groupBy("leader").agg(count("*").alias("crowd"), hub)
        overlap_df = compute_overlap(hubs_df)
        in_core = similarity >= threshold

    flagged_df = overlap_df.select("node", size.alias("size"), in_core.alias("in_core"))
    is_isolated = (col("size") - col("private")) / col("size") < threshold
    role = when(col("in_core"), CORE).when(is_isolated, LONER).otherwise(UNSETTLED)
    return flagged_df.join(_count_exclusive_shingles(members), "node", "left").select(
        "node", role.alias("role")
    )


def _majority_centroid(voters: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        Ragged.of_arrow(voters["shingles"]).values, return_counts=True
    )
    centroid = pa.array([shingles[2 * counts > voters.num_rows]], pa.list_(pa.int64()))
    return pa.table(
        {
            "leader": voters["leader"][:1],
            "crowd": voters["crowd"][:1],
            "centre": centroid,
        }
    )


def _count_exclusive_shingles(members: DataFrame) -> DataFrame:
    """Count each node's shingles that occur in no other member.

    Each batch pre-aggregates its shingles and emits one row per hash range, so common shingles do not become hot keys.
    """
    spark = members.sparkSession
    total_shingles = members.agg(F.sum(F.size("shingles"))).first()[0]
    num_ranges = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_shingles / _SHINGLES_PER_RANGE),
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = Ragged.of_arrow(batch["shingles"])
            hashes, first_idx, counts = np.unique(
                sets.values, return_index=True, return_counts=True
            )
            order = np.lexsort((first_idx, hashes % num_ranges))
            range_ids, sizes = np.unique(hashes % num_ranges, return_counts=True)
            columns = {
                "shingles": hashes,
                "nodes": batch["node"].to_numpy()[sets.owners()[first_idx]],
                "counts": counts,
            }
            list_arrays = {
                name: Ragged.of_sizes(values[order], sizes).to_arrow()
                for name, values in columns.items()
            }
            yield pa.record_batch({"range": range_ids, **list_arrays})

    def count_exclusive(table: pa.Table) -> pa.Table:
        hashes, nodes, counts = (
            Ragged.of_arrow(table[name]).values
            for name in ("shingles", "nodes", "counts")
        )
        inverse = np.unique(hashes, return_inverse=True)[1]
        node_ids, exclusive_counts = np.unique(
            nodes[np.bincount(inverse, counts)[inverse] == 1], return_counts=True
        )
        return pa.table({"node": node_ids, "private": exclusive_counts})

    partitioned_df = members.select("node", "shingles").mapInArrow(
        partition_shingles,
        "range bigint, shingles array<bigint>, nodes array<bigint>, counts array<bigint>",
    )
    partial_counts_df = partitioned_df.groupBy("range").applyInArrow(
        count_exclusive, "node bigint, private bigint"
    )
    return partial_counts_df.groupBy("node").agg(F.sum("private").alias("private"))
