"""Random forests, extremely randomized trees and single decision trees of any depth.

An unpruned forest grows with its training data, so it cannot be held in a single process as Spark ML's forests are.
Training follows PLANET (Panda et al., 2009), and the model is stored as a table:

1. The large nodes at the top of each tree (its *crown*) are split level by level, using histograms aggregated
   across the cluster.
2. Rows are shuffled to the small nodes at the bottom of the crowns, and each is grown into a *subtree* in one task.

No shuffle group has more rows than a small node. A large set of identical rows cannot be split, so it becomes
a leaf of the crown and is never shuffled. Trees are trained in groups (*waves*) whose crowns fit in memory.
If the depth limit lets a whole tree fit, it is built entirely in step 1 and no rows are shuffled for it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from laytime.models import gini
from laytime.models.base import take_unchecked, compute_train_stats
from laytime.models.binning import (
    NUM_BINS,
    build_binned_table,
    fit_cut_points,
    uniform_draws,
)
from laytime.models.crowns import Paths, build_block_histograms
from laytime.models.fields import Fields
from laytime.models.forest_model import ForestModel, split_tree_groups
from laytime.models.gini import HANDED_OVER, UNLIMITED_DEPTH, SplitParams
from laytime.models.parcels import (
    TOP_SUBTREE_ID,
    PAYLOAD_SCHEMA,
    TREE_PART_SCHEMA,
    estimate_shuffle_partitions,
    read_records,
    plan_shuffle_batches,
    wrap,
)
from laytime.models.routes import Routes
from laytime.operators.blocks import (
    Block,
    iter_blocks,
    cached_blocks,
    finish_totals,
    total,
)
from laytime.operators.splits import SEED
from laytime.session import materialize, materialize_and_release
from laytime.sources.tables import create_small_table

# Maximum histogram cells built per pass over the data, and evaluated per split-finding task.
_CELLS_PER_PASS, _CELLS_PER_CHOICE = 2**25, 2**21
_MIN_SUBTREES = 16
# Conservative estimate of crown size: a base node count, plus a fixed number of nodes per full subtree.
_MIN_CROWN_NODES, _NODES_PER_SUBTREE = 3, 8
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])


@dataclass(frozen=True)
class Forest:
    """A forest estimator and its hyperparameters.

    ``subset`` sets how many candidate features each split considers. The last two parameters bound memory:
    ``max_subtree_cells`` limits a subtree's rows times candidate features, and ``max_wave_nodes`` limits the crown
    nodes in one wave. If a single crown would exceed ``max_wave_nodes``, subtrees are enlarged instead, so that
    broadcast size does not grow with the data.
    """

    trees: int = 100
    max_depth: int = UNLIMITED_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    subset: Literal["sqrt", "log2", "all"] = "sqrt"
    bootstrap: bool = True
    random_cuts: bool = False
    seed: int = SEED
    max_subtree_cells: int = 2_000_000
    max_wave_nodes: int = 1_000_000

    def fit(self, train_df: DataFrame, cuts: np.ndarray | None = None) -> ForestModel:
        """Train the forest on all rows. Cut points are fitted first unless ``cuts`` is provided."""
        spark = train_df.sparkSession
        stats = compute_train_stats(train_df)
        cuts = fit_cut_points(train_df, stats) if cuts is None else cuts
        params = self._rules(stats.width)
        max_subtree_rows, trees_per_wave = self.division(stats.rows, params.candidates)
        binned_df = build_binned_table(train_df, stats.rows, cuts, self.seed)
        parts = []
        with cached_blocks(binned_df) as blocks:
            for wave in split_tree_groups(self.trees, trees_per_wave):
                crown = self._grow_crown(
                    blocks,
                    cuts,
                    params,
                    wave,
                    max_subtree_rows,
                    stats.delayed / stats.rows,
                )
                parts.append(
                    materialize(
                        create_small_table(
                            spark,
                            [(wave.start, TOP_SUBTREE_ID, crown.tobytes())],
                            TREE_PART_SCHEMA,
                        )
                    )
                )
                if max_subtree_rows:
                    parts += self._grow_subtrees(
                        binned_df, stats.rows, cuts, params, wave, crown
                    )
        return ForestModel(
            cuts, self.trees, trees_per_wave, reduce(DataFrame.union, parts)
        )

    def division(self, rows: int, num_candidates: int) -> tuple[int, int]:
        """Return the maximum rows per subtree (0 if no subtrees are needed) and the number of trees per wave."""
        if 2 ** (self.max_depth + 1) <= self.max_wave_nodes:
            return 0, self.max_wave_nodes // min(
                2 ** (self.max_depth + 1), 1 + 2 * rows // self.min_leaf
            )
        # Split even a single tree into many subtrees, for parallelism.
        target_rows = min(
            self.max_subtree_cells // num_candidates, rows * self.trees // _MIN_SUBTREES
        )
        min_rows = math.ceil(
            _NODES_PER_SUBTREE * rows / (self.max_wave_nodes - _MIN_CROWN_NODES)
        )
        subtree_rows = max(1, target_rows, min_rows)
        return subtree_rows, self.max_wave_nodes // (
            _MIN_CROWN_NODES + _NODES_PER_SUBTREE * rows // subtree_rows
        )

    def _rules(self, width: int) -> SplitParams:
        num_candidates = {
            "sqrt": math.isqrt(width),
            "log2": max(1, int(math.log2(width))),
            "all": width,
        }[self.subset]
        return SplitParams(
            width,
            num_candidates,
            self.max_depth,
            self.min_split,
            self.min_leaf,
            self.random_cuts,
        )

    def _grow_crown(
        self,
        blocks: RDD,
        cuts: np.ndarray,
        params: SplitParams,
        wave: range,
        hand_over: int,
        delay_rate: float,
    ) -> np.ndarray:
        bootstrap = self.bootstrap
        rng = np.random.default_rng([self.seed, wave.start])
        # Send only the bins that each feature uses, e.g. two for a binary feature.
        num_bins = 1 + (cuts < np.inf).sum(axis=1)
        valid_bins = np.arange(NUM_BINS) < num_bins[:, None]

        def get_weights(block: Block, root: int) -> np.ndarray:
            return _weights(block, wave[root], bootstrap)

        def count_classes(block: Block) -> np.ndarray:
            return np.array(
                [
                    np.bincount(block["labels"], _weights(block, tree, bootstrap), 2)
                    for tree in wave
                ]
            )

        def find_splits(
            nodes: np.ndarray, frontier: np.ndarray, candidates: np.ndarray
        ) -> np.ndarray:
            chunk_size = max(
                1, _CELLS_PER_CHOICE // (candidates.shape[1] * 2 * NUM_BINS)
            )
            chunks = [
                slice(start, start + chunk_size)
                for start in range(0, len(frontier), chunk_size)
            ]
            seeds = rng.integers(2**63, size=len(chunks))
            paths = Paths.to(nodes, frontier)

            def build_histograms(
                partition: Iterator[Block],
            ) -> Iterator[tuple[int, np.ndarray]]:
                histograms = build_block_histograms(
                    partition, paths, candidates, num_bins, get_weights
                )
                ends = np.cumsum(
                    [num_bins[candidates[chunk]].sum() for chunk in chunks]
                )
                for chunk_id, sums in enumerate(np.split(histograms, ends[:-1])):
                    yield chunk_id, sums.astype(np.min_scalar_type(int(sums.max())))

            def find_chunk_splits(chunk_id: int, sums: np.ndarray) -> np.ndarray:
                chunk_candidates = candidates[chunks[chunk_id]]
                histograms = np.zeros((*chunk_candidates.shape, NUM_BINS, 2))
                histograms[valid_bins[chunk_candidates]] = sums
                return gini.find_best_cuts(
                    params,
                    histograms,
                    chunk_candidates,
                    np.random.default_rng(seeds[chunk_id]),
                )

            splits = finish_totals(
                blocks.mapPartitions(build_histograms), len(chunks), find_chunk_splits
            )
            return np.concatenate([splits[chunk_id] for chunk_id in range(len(chunks))])

        crown = gini.grow_trees(
            params,
            total(blocks.map(count_classes)),
            0,
            rng,
            find_splits,
            _CELLS_PER_PASS,
            hand_over,
        )
        # With very few rows, a tree's bootstrap sample can be empty.
        crown["share"][crown["rows"] == 0] = delay_rate
        return crown

    def _grow_subtrees(
        self,
        binned_df: DataFrame,
        num_rows: int,
        cuts: np.ndarray,
        params: SplitParams,
        wave: range,
        crown: np.ndarray,
    ) -> list[DataFrame]:
        """Shuffle rows to their subtree roots and grow each subtree within a task.

        A record holds a row's bins, then a byte with its sample weight in the tree and its label in the lowest bit.
        """
        spark = binned_df.sparkSession
        fields = Fields.of(cuts)
        crown_bc = spark.sparkContext.broadcast(crown)
        bootstrap = self.bootstrap
        seed = self.seed

        def route_rows(
            trees: range, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            routes = Routes.of(crown_bc.value)
            is_subtree_root = crown_bc.value["position"] == HANDED_OVER
            for block in iter_blocks(batches):
                records = fields.pack(block["bins"])
                for tree in trees:
                    weights = _weights(block, tree, bootstrap)
                    records[:, -1] = weights << 1 | block["labels"]
                    leaves = routes.ends(block["bins"], tree - wave.start)
                    selected = np.flatnonzero(
                        (weights > 0) & take_unchecked(is_subtree_root, leaves)
                    )
                    yield wrap(
                        tree,
                        take_unchecked(leaves, selected),
                        records.take(selected, axis=0),
                    )

        def fit_subtree(payloads: pa.Table) -> pa.Table:
            root = payloads["root"][0].as_py()
            records = read_records(payloads, fields.length)
            rng = np.random.default_rng([seed, wave.start, root])
            nodes = gini.grow_subtree(
                params, fields, records, int(crown_bc.value["depth"][root]), rng
            )
            return pa.table(
                {
                    "wave": np.int32([wave.start]),
                    "root": np.int32([root]),
                    "nodes": [nodes.tobytes()],
                }
            )

        subtrees = []
        for trees in plan_shuffle_batches(spark, wave, num_rows, fields.length):
            num_partitions = estimate_shuffle_partitions(
                spark, num_rows * len(trees) * params.width
            )
            routed_df = binned_df.mapInArrow(
                partial(route_rows, trees), PAYLOAD_SCHEMA
            ).repartition(num_partitions, "root")
            subtrees.append(
                materialize_and_release(
                    routed_df.groupBy("root").applyInArrow(
                        fit_subtree, TREE_PART_SCHEMA
                    )
                )
            )
        crown_bc.unpersist()
        return subtrees


def _weights(block: Block, tree: int, bootstrap: bool) -> np.ndarray:
    """Return each row's count in a tree's sample. The Poisson bootstrap samples each row independently of the rest."""
    if not bootstrap:
        return np.ones(len(block["keys"]), np.uint8)
    return np.sum(
        uniform_draws(block["keys"], tree) >= _POISSON_CDF[:, None],
        axis=0,
        dtype=np.uint8,
    )
