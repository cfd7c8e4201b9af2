"""A trained forest, scored by broadcasting its trees in batches of bounded size.

Rows are shuffled only when a wave (a group of trees trained together) is too large to broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from laytime.models.base import SplitTotals
from laytime.models.binning import to_bins, uniform_draws
from laytime.models.gini import NODE_DTYPE, UNLIMITED_DEPTH, walk
from laytime.models.parcels import (
    TOP_SUBTREE_ID,
    PAYLOAD_SCHEMA,
    TREE_PART_SCHEMA,
    get_bit_planes,
    estimate_shuffle_partitions,
    pack_bins,
    get_packed_row_bytes,
    plan_shuffle_batches,
    decode_payloads,
    wrap,
)
from laytime.models.routes import Routes, find_pruned_leaves
from laytime.operators.blocks import (
    Block,
    to_block_rdd,
    iter_blocks,
    to_list_array,
    matrix,
    map_feature_batches,
    pack_batches,
    total,
)
from laytime.session import materialize, materialize_and_release
from laytime.sources.documents import read_arrays, write_arrays
from laytime.sources.tables import write_table

# Leaf probabilities are summed in fixed point (units of 1 / _VOTE_SCALE), so their mean is order-independent.
_VOTE_SCALE = 2**32
# Each ``ballot`` holds one tree's leaf probabilities for some rows of a ``page``, a contiguous range of row IDs.
_VOTE_SCHEMA = "page bigint, tree int, ballot binary"
_PAGE_ROWS = 2**13

Batches = Iterator[pa.RecordBatch]
# The distinct (max_depth, min_split) pairs of a set of pruning specs, shallowest first.
Limits = list[tuple[int, int]]


class PruningSpec(NamedTuple):
    """A sub-forest of a trained model: its first ``trees`` trees, pruned to stricter limits."""

    trees: int
    max_depth: int = UNLIMITED_DEPTH
    min_split: int = 0


@dataclass(frozen=True)
class ForestModel:
    """A forest's cut points and its ``parts`` table, which holds the crowns (top levels of the trees) and subtrees."""

    cuts: np.ndarray
    trees: int
    wave_trees: int
    parts: DataFrame
    max_broadcast_bytes: int = 64 * 2**20
    max_group_rows: int = 500_000

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the mean delay probability of the leaves that each row reaches."""
        scored_df = self.score_pruned(rows, [PruningSpec(self.trees)])
        return scored_df.selectExpr(*rows.columns, "probabilities[0] AS probability")

    def score_pruned(self, rows: DataFrame, specs: Sequence[PruningSpec]) -> DataFrame:
        """Add a ``probabilities`` array column with one element per pruning spec."""
        limits = sorted({(spec.max_depth, spec.min_split) for spec in specs})
        indexed_specs = [
            (spec.trees, limits.index((spec.max_depth, spec.min_split)))
            for spec in specs
        ]
        if self._largest_wave_bytes <= self.max_broadcast_bytes:
            return self._score_by_broadcast(rows, limits, indexed_specs)
        return self._score_by_shuffle(rows, limits, indexed_specs)

    def split_totals(self) -> SplitTotals:
        """Return the split count and total impurity decrease for each feature."""
        num_features = len(self.cuts)

        def sum_splits(batches: Batches) -> Batches:
            for batch in batches:
                nodes = np.frombuffer(b"".join(batch["nodes"].to_pylist()), NODE_DTYPE)
                internal_nodes = nodes[nodes["position"] >= 0]
                totals = SplitTotals.of(
                    internal_nodes["position"], internal_nodes["gain"], num_features
                )
                yield pa.record_batch(
                    {"position": np.arange(num_features), **totals._asdict()}
                )

        grouped = self.parts.mapInArrow(
            sum_splits, "position bigint, splits bigint, gains double"
        ).groupBy("position")
        _, splits, gains = zip(*sorted(grouped.sum("splits", "gains").collect()))
        return SplitTotals(np.array(splits), np.array(gains))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``folder``."""
        write_table(self.parts, f"{folder}/parts")
        arrays = {
            "cuts": self.cuts,
            "trees": np.array(self.trees),
            "wave_trees": np.array(self.wave_trees),
        }
        write_arrays(spark, f"{folder}/trees.npz", arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestModel":
        """Load a model written by ``save``."""
        arrays = read_arrays(spark, f"{folder}/trees.npz")
        parts = spark.read.schema(TREE_PART_SCHEMA).parquet(f"{folder}/parts")
        return cls(
            arrays["cuts"], int(arrays["trees"]), int(arrays["wave_trees"]), parts
        )

    @cached_property
    def _largest_wave_bytes(self) -> int:
        sizes_df = self.parts.groupBy("wave").agg(expr("sum(length(nodes)) AS bytes"))
        return sizes_df.selectExpr("max(bytes)").first()[0]

    @cached_property
    def _batches(self) -> list[tuple[range, ...]]:
        """The waves, grouped into batches that fit within the broadcast size limit."""
        return list(
            batched(
                split_tree_groups(self.trees, self.wave_trees),
                self.max_broadcast_bytes // self._largest_wave_bytes,
            )
        )

    @cached_property
    def _kept_batch(self) -> Broadcast:
        """The broadcast of the last batch (usually the only one), cached for reuse across scoring calls."""
        return self._broadcast(self._batches[-1])

    def _broadcast(self, batch: tuple[range, ...]) -> Broadcast:
        parts = self.parts.where(
            col("wave").between(batch[0].start, batch[-1].start)
        ).collect()
        parts.sort(key=lambda part: part.root)
        return self.parts.sparkSession.sparkContext.broadcast(
            {
                wave: _merge_subtrees(
                    [
                        (part.root, part.nodes)
                        for part in parts
                        if part.wave == wave.start
                    ]
                )
                for wave in batch
            }
        )

    def _score_by_broadcast(
        self, rows: DataFrame, limits: Limits, wanted: list[tuple[int, int]]
    ) -> DataFrame:
        def add_votes(votes_df: DataFrame, shared: Broadcast) -> DataFrame:
            votes = map_feature_batches(
                partial(_sum_batch_votes, shared, self.cuts, limits, wanted),
                "array<bigint>",
            )
            sum_expr = (
                "zip_with(_votes, _more, (earlier, later) -> earlier + later) AS _votes"
            )
            return votes_df.withColumn("_more", votes).selectExpr(
                *rows.columns, sum_expr
            )

        votes_df = rows.selectExpr("*", f"array_repeat(0L, {len(wanted)}) AS _votes")
        for batch_bc in map(self._broadcast, self._batches[:-1]):
            votes_df = materialize(add_votes(votes_df, batch_bc))
            batch_bc.destroy()
        means = ", ".join(
            f"_votes[{i}] / {_VOTE_SCALE * num_trees}"
            for i, (num_trees, _) in enumerate(wanted)
        )
        return add_votes(votes_df, self._kept_batch).selectExpr(
            *rows.columns, f"array({means}) AS probabilities"
        )

    def _score_by_shuffle(
        self, rows: DataFrame, limits: Limits, wanted: list[tuple[int, int]]
    ) -> DataFrame:
        indexed_df = materialize(
            rows.selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        num_rows = indexed_df.count()
        if not num_rows:
            return indexed_df.selectExpr(
                *rows.columns, "CAST(NULL AS array<double>) AS probabilities"
            )
        spark, totals = rows.sparkSession, []
        binned_df = materialize(
            pack_batches(
                indexed_df.select("_row", "features"),
                partial(_bin_with_row_ids, self.cuts),
            )
        )
        # Each row is shuffled to its subtree with its 8-byte ID; its page offset is returned with the probabilities.
        row_bytes = get_packed_row_bytes(get_bit_planes(self.cuts)) + 8
        vote_bytes = _vote_dtype(limits).itemsize

        def sum_votes(page_votes: pa.Table) -> pa.Table:
            return _sum_page_votes(limits, wanted, page_votes)

        for wave in split_tree_groups(self.trees, self.wave_trees):
            for trees in plan_shuffle_batches(
                spark, wave, num_rows, row_bytes + vote_bytes
            ):
                num_partitions = estimate_shuffle_partitions(
                    spark, num_rows * len(trees) * vote_bytes
                )
                pages = (
                    self._run_votes(binned_df, wave, trees, limits)
                    .repartition(num_partitions, "page")
                    .groupBy("page")
                )
                totals.append(
                    materialize_and_release(
                        pages.applyInArrow(sum_votes, "_row long, votes array<long>")
                    )
                )
        means = ", ".join(
            f"sum(votes[{i}]) / {_VOTE_SCALE * num_trees}"
            for i, (num_trees, _) in enumerate(wanted)
        )
        scores_df = (
            reduce(DataFrame.union, totals)
            .groupBy("_row")
            .agg(expr(f"array({means}) AS probabilities"))
        )
        return indexed_df.join(scores_df, "_row").drop("_row")

    def _run_votes(
        self, binned_df: DataFrame, wave: range, trees: range, limits: Limits
    ) -> DataFrame:
        """Compute each row's votes for the given trees of a wave by cogrouping rows with their subtrees.

        An initial scan counts the rows routed to each subtree. To limit skew, hot subtrees are replicated
        and their rows are salted across the replicas.
        """
        spark = binned_df.sparkSession
        parts = self.parts.where(f"wave = {wave.start}")
        crown = spark.sparkContext.broadcast(
            np.frombuffer(
                parts.where(f"root = {TOP_SUBTREE_ID}").first().nodes, NODE_DTYPE
            )
        )
        row_counts = total(
            to_block_rdd(binned_df).mapPartitions(
                partial(_count_routed_rows, crown, wave, trees)
            )
        )
        copies = -(-row_counts // self.max_group_rows)
        planes = get_bit_planes(self.cuts)

        routed_df = binned_df.mapInArrow(
            partial(_route_to_subtrees, crown, wave, trees, copies),
            f"{PAYLOAD_SCHEMA}, copy int",
        )
        roots_df = broadcast(
            spark.createDataFrame(
                pa.table({"root": np.flatnonzero(row_counts).astype(np.int32)})
            )
        )
        subtrees_df = parts.join(roots_df, "root", "left_semi").select(parts.columns)
        subtrees_df = subtrees_df.mapInArrow(
            partial(_replicate_subtrees, copies), f"{TREE_PART_SCHEMA}, copy int"
        )
        num_partitions = estimate_shuffle_partitions(
            spark, int(row_counts.sum()) * len(self.cuts)
        )
        left, right = (
            df.repartition(num_partitions, "root", "copy").groupBy("root", "copy")
            for df in (routed_df, subtrees_df)
        )

        def predict(payloads: pa.Table, subtree: pa.Table) -> pa.Table:
            return _predict_subtree(
                crown.value, wave, planes, limits, payloads, subtree
            )

        return left.cogroup(right).applyInArrow(predict, _VOTE_SCHEMA)


def split_tree_groups(trees: int, wave_trees: int) -> list[range]:
    """Split the tree indices into consecutive ranges of at most ``wave_trees``, one per wave."""
    return [
        range(start, min(trees, start + wave_trees))
        for start in range(0, trees, wave_trees)
    ]


def _sum_batch_votes(
    shared: Broadcast,
    cuts: np.ndarray,
    limits: Limits,
    wanted: list[tuple[int, int]],
    features: np.ndarray,
) -> np.ndarray:
    """Sum each row's votes over a broadcast batch of waves, for each (tree count, limits index) in ``wanted``."""
    bins = to_bins(features, cuts)
    result = np.zeros((len(wanted), len(features)), np.int64)
    for wave, nodes in shared.value.items():
        routes = Routes.of(nodes) if limits == [(UNLIMITED_DEPTH, 0)] else None
        for root, tree in enumerate(wave):
            leaves = (
                routes.ends(bins, root)[None]
                if routes
                else _find_terminal_nodes(nodes, bins, root, limits)
            )
            votes = _to_fixed_point(nodes["share"][leaves])
            for i, (num_trees, limit_index) in enumerate(wanted):
                if tree < num_trees:
                    result[i] += votes[limit_index]
    return result.T


def _bin_with_row_ids(cuts: np.ndarray, batch: pa.RecordBatch) -> Block:
    """Build a block of binned rows and their records. Each record is a row's packed bins followed by its 8-byte ID."""
    bins = to_bins(matrix(batch["features"]), cuts)
    row_ids = batch["_row"].to_numpy().view(np.uint64)
    records = np.hstack(
        [pack_bins(bins, get_bit_planes(cuts)), row_ids.view(np.uint8).reshape(-1, 8)]
    )
    return {"bins": bins, "records": np.ascontiguousarray(records), "key": row_ids[:1]}


def _count_routed_rows(
    crown: Broadcast, wave: range, trees: range, blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    routes = Routes.of(crown.value)
    counts = np.zeros(len(crown.value), np.int64)
    for block in blocks:
        for tree in trees:
            np.add.at(counts, routes.ends(block["bins"], tree - wave.start), 1)
    yield counts


def _route_to_subtrees(
    crown: Broadcast, wave: range, trees: range, copies: np.ndarray, batches: Batches
) -> Batches:
    routes = Routes.of(crown.value)
    for block in iter_blocks(batches):
        for tree in trees:
            payloads = wrap(
                tree, routes.ends(block["bins"], tree - wave.start), block["records"]
            )
            salt = (
                uniform_draws(block["key"], tree) * copies[payloads["root"].to_numpy()]
            )
            yield payloads.append_column("copy", pa.array(salt.astype(np.int32)))


def _replicate_subtrees(copies: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        replica_counts = copies[batch["root"].to_numpy()]
        for salt in range(replica_counts.max()):
            replicas = batch.filter(replica_counts > salt)
            yield replicas.append_column(
                "copy", pa.array(np.full(len(replicas), salt, np.int32))
            )


def _vote_dtype(limits: Limits) -> np.dtype:
    return np.dtype(
        [("place", np.uint32), ("shares", NODE_DTYPE["share"], (len(limits),))]
    )


def _predict_subtree(
    crown: np.ndarray,
    wave: range,
    planes: list[np.ndarray],
    limits: Limits,
    payloads: pa.Table,
    subtree: pa.Table,
) -> pa.Table:
    names = ["page", "tree", "ballot"]
    if not payloads.num_rows:
        return pa.table(
            [np.empty(0, np.int64), np.empty(0, np.int32), pa.array([], pa.binary())],
            names,
        )
    tree, root, bins, row_ids = decode_payloads(payloads, planes, 8)
    # All rows in the group take the same path through the crown, so traverse it for the first row only.
    crown_leaves = _find_terminal_nodes(crown, bins[:1], tree - wave.start, limits)
    probs = np.repeat(crown["share"][crown_leaves], len(bins), axis=1)
    if subtree.num_rows:
        nodes = np.frombuffer(subtree["nodes"][0].as_py(), NODE_DTYPE)
        in_subtree = crown_leaves[:, 0] == root
        probs[in_subtree] = nodes["share"].take(
            find_pruned_leaves(nodes, Routes.of(nodes).ends(bins), limits)[in_subtree]
        )
    row_ids = row_ids.view(np.int64).ravel()
    records = np.empty(len(bins), _vote_dtype(limits))
    pages, records["place"], records["shares"] = (
        row_ids // _PAGE_ROWS,
        row_ids & (_PAGE_ROWS - 1),
        probs.T,
    )
    starts = np.flatnonzero(np.diff(pages, prepend=-1))
    serialized_votes = [chunk.tobytes() for chunk in np.split(records, starts[1:])]
    return pa.table(
        [pages[starts], np.full(len(starts), tree, np.int32), serialized_votes], names
    )


def _sum_page_votes(
    limits: Limits, wanted: list[tuple[int, int]], page_votes: pa.Table
) -> pa.Table:
    """Sum the votes of each row in a page, for each (tree count, limits index) in ``wanted``."""
    stages = np.unique([num_trees for num_trees, _ in wanted])
    sums, present = np.zeros(
        (len(stages) + 1, len(limits), _PAGE_ROWS), np.int64
    ), np.zeros(_PAGE_ROWS, bool)
    for stage, payload in zip(
        stages.searchsorted(page_votes["tree"].to_numpy(), side="right"),
        page_votes["ballot"],
    ):
        records = np.frombuffer(payload.as_py(), _vote_dtype(limits))
        offsets = records["place"].astype(np.intp)
        present[offsets] = True
        for limit_sums, probs in zip(sums[stage], records["shares"].T):
            np.add.at(limit_sums, offsets, _to_fixed_point(probs))
    sums, offsets = sums.cumsum(axis=0), np.flatnonzero(present)
    votes = np.column_stack(
        [sums[stages.searchsorted(num_trees), i, offsets] for num_trees, i in wanted]
    )
    return pa.table(
        {
            "_row": page_votes["page"][0].as_py() * _PAGE_ROWS + offsets,
            "votes": to_list_array(votes),
        }
    )


def _merge_subtrees(parts: list[tuple[int, bytes]]) -> np.ndarray:
    """Merge a crown and its subtrees into one node array. The crown must come first in ``parts``."""
    nodes = np.frombuffer(
        bytearray().join(node_bytes for _, node_bytes in parts), NODE_DTYPE
    )
    start = len(parts[0][1]) // NODE_DTYPE.itemsize
    for root, node_bytes in parts[1:]:
        stop = start + len(node_bytes) // NODE_DTYPE.itemsize
        nodes["left"][start:stop] += start
        nodes[root] = nodes[start]
        start = stop
    return nodes


def _find_terminal_nodes(
    nodes: np.ndarray, bins: np.ndarray, root: int, limits: Limits
) -> np.ndarray:
    """Find each row's terminal node for each pair of limits. Deeper traversals resume where shallower ones ended."""
    last_nodes, terminal_nodes = {}, []
    for max_depth, min_split in limits:
        last_nodes[min_split] = walk(
            nodes, bins, last_nodes.get(min_split, root), max_depth, min_split
        )
        terminal_nodes.append(last_nodes[min_split])
    return np.array(terminal_nodes)


def _to_fixed_point(probs: np.ndarray) -> np.ndarray:
    return (probs * np.float64(_VOTE_SCALE)).astype(np.int64)
