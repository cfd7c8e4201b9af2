"""Gradient-boosted trees for log loss, trained on histograms aggregated across the cluster.

Growing trees sequentially, as Spark ML does, costs one job per level of every tree. Here training is
pipelined: each pass starts one tree, adds a level to each unfinished tree, and finalizes the oldest.
200 trees of depth 6 therefore take 206 passes instead of 1,200. Each split uses the predictions of the
earlier trees at their current depth, which is always greater than its own. A tree's leaf values are set
last, by a Newton step over all rows, once every earlier tree is final.
"""

import math
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from laytime.models import bundles, shapley
from laytime.models.base import (
    SplitTotals,
    TrainStats,
    take_unchecked,
    to_task_params,
    sigmoid,
    compute_train_stats,
)
from laytime.models.binning import (
    NUM_BINS,
    build_binned_table,
    fit_cut_points,
    to_bins,
    uniform_draws,
)
from laytime.models.gradients import (
    GRADIENT_SCALE,
    Cells,
    LevelState,
    Trees,
    add_tree_margins,
    route_to_depth,
    level_histograms,
    get_splittable_nodes,
    sum_right_of_cuts,
    build_cell_indices,
    compute_gradients_and_hessians,
    slice_trees,
    split_level,
    unpack_gradient_sums,
    init_trees,
)
from laytime.operators.blocks import (
    Block,
    cached_blocks,
    finish_totals,
    map_feature_batches,
    reserialize_for_zip,
)
from laytime.operators.splits import SEED
from laytime.sources.documents import read_arrays, write_arrays

_PASSES_PER_MARGIN_UPDATE = 10
# Target rows per coalesced block, then the minimum rows per block and per leaf for feature bundling to pay off.
_JOINED_ROWS = 30_000
_MIN_BUNDLED_ROWS = 4_096
_MIN_BUNDLED_LEAF_ROWS = 128

# One entry per fit: the margins of a block's rows, or initially a single scalar shared by all rows.
Margins = list[np.ndarray] | list[float]


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a gradient-boosted model.

    ``class_weights`` is ordered (on-time, delayed), and ``leaf_penalty`` is an L2 penalty.
    """

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_split: int = 2
    min_leaf: int = 1
    subsample: float = 1.0
    leaf_penalty: float = 0.0
    class_weights: tuple[float, float] = (1.0, 1.0)
    seed: int = SEED

    def fit(
        self, train_df: DataFrame, cuts: np.ndarray | None = None
    ) -> "BoostedModel":
        """Fit on all rows, keeping the data distributed across the executors."""
        return fit_boosted_models([self], train_df, cuts)[0]


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble. Its size depends only on the hyperparameters, so it is shipped in the task closure."""

    cuts: np.ndarray
    start: float
    trees: Trees

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` column without a shuffle."""
        cuts = self.cuts
        base_margin = self.start
        trees = self.trees
        return rows.withColumn(
            "probability",
            map_feature_batches(
                lambda features: sigmoid(
                    add_tree_margins(base_margin, trees, to_bins(features, cuts))
                )
            ),
        )

    def explain(
        self, rows: DataFrame, feature_to_input: Sequence[int], num_inputs: int
    ) -> DataFrame:
        """Add ``base_value`` and the per-input Shapley ``contributions``, which together sum to the log odds.

        ``feature_to_input`` maps each encoded feature to the index of its source input. No shuffle is needed.
        """
        cuts = self.cuts
        explainer = shapley.build_explainer(
            self.trees, np.array(feature_to_input), num_inputs
        )

        def compute_contributions(features: np.ndarray) -> np.ndarray:
            return explainer(to_bins(features, cuts))

        base_value_df = rows.withColumn(
            "base_value", lit(self.start + shapley.compute_expected_margin(self.trees))
        )
        return base_value_df.withColumn(
            "contributions", map_feature_batches(compute_contributions, "array<double>")
        )

    def split_totals(self) -> SplitTotals:
        """Return the split count and the reduction in weighted log loss for each feature."""
        is_split = self.trees["cut"] < NUM_BINS
        return SplitTotals.of(
            self.trees["position"][is_split],
            self.trees["gain"][is_split],
            len(self.cuts),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``folder``."""
        write_arrays(
            spark,
            f"{folder}/trees.npz",
            {"cuts": self.cuts, "start": np.array(self.start), **self.trees},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        """Load a model written by ``save``."""
        arrays = read_arrays(spark, f"{folder}/trees.npz")
        return cls(arrays.pop("cuts"), float(arrays.pop("start")), arrays)


class _PassState(NamedTuple):
    """One fit's state during a pass: the trees still growing, and their current depths keyed by tree index."""

    settings: SimpleNamespace
    growing: Trees
    depths: dict[int, int]


def fit_boosted_models(
    learners: Sequence[Boosting], train_df: DataFrame, cuts: np.ndarray | None = None
) -> list[BoostedModel]:
    """Fit several models with the same seed on one cached copy of the data, sharing every pass.

    Each model is identical to one fitted on its own, regardless of the number of partitions.
    If ``cuts`` is not provided, the cut points are fitted first.
    """
    (seed,) = {settings.seed for settings in learners}
    stats = compute_train_stats(train_df)
    cuts = fit_cut_points(train_df, stats) if cuts is None else cuts
    base_margins = [initial_margin(settings, stats) for settings in learners]
    cells = Cells.of(cuts)
    max_depth = max(settings.max_depth for settings in learners)
    uses_subsampling = any(settings.subsample < 1 for settings in learners)
    coalesce_fn = partial(
        _coalesce_blocks, cells=cells, depth=max_depth, with_keys=uses_subsampling
    )
    with cached_blocks(
        build_binned_table(train_df, stats.rows, cuts, seed, coalesce_fn)
    ) as blocks:
        ensembles = _grow_trees(learners, base_margins, blocks, cells)
    return [
        BoostedModel(cuts, base_margin, trees)
        for base_margin, trees in zip(base_margins, ensembles)
    ]


def initial_margin(settings: Boosting, size: TrainStats) -> float:
    """Return the base margin that boosting starts from: the class-weighted log odds of a delay."""
    on_time_weight, delayed_weight = settings.class_weights
    return math.log(
        (delayed_weight * size.delayed + 0.5) / (on_time_weight * size.on_time + 0.5)
    )


def _grow_trees(
    learners: Sequence[Boosting], base_margins: list[float], blocks: RDD, cells: Cells
) -> list[Trees]:
    """Grow each fit's trees in a pipeline, with one Spark job per pass shared by all fits.

    Row margins from each fit's first ``num_cached`` trees are cached alongside each block, so a pass traverses
    only the later trees. Every few passes the margins, but not the blocks, are updated and checkpointed.

    Fits that differ only in ``min_split`` and ``min_leaf`` grow identical trees until one of those limits takes
    effect, which is rare on large datasets. Until then, statistics are computed only for the first fit in the
    group, its *leader*.
    """
    leaders = _first_equals(
        replace(settings, min_split=0, min_leaf=0) for settings in learners
    )
    ensembles = [
        init_trees(settings.trees, settings.max_depth) for settings in learners
    ]
    num_cached = [0] * len(learners)
    margin_rdds = [
        reserialize_for_zip(blocks.map(lambda _: base_margins)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    try:
        for step in range(
            max(settings.trees + settings.max_depth for settings in learners)
        ):
            num_finalized = [
                min(settings.trees, max(0, step - settings.max_depth))
                for settings in learners
            ]
            if step and not step % _PASSES_PER_MARGIN_UPDATE:
                update_fn = partial(
                    _update_margins,
                    closed=list(
                        map(_slice_for_traversal, ensembles, num_cached, num_finalized)
                    ),
                    leaders=leaders,
                )
                margin_rdds.append(
                    reserialize_for_zip(
                        blocks.zip(margin_rdds[-1]).map(update_fn)
                    ).persist(StorageLevel.MEMORY_AND_DISK)
                )
                margin_rdds[-1].checkpoint()
                num_cached = num_finalized
            states = list(
                map(
                    partial(_build_pass_state, step), learners, ensembles, num_finalized
                )
            )
            uncached_trees = list(
                map(_slice_for_traversal, ensembles, num_cached, num_finalized)
            )
            leader_states = [
                state if fit_index in leaders else state._replace(depths={})
                for fit_index, state in enumerate(states)
            ]
            sums = blocks.zip(margin_rdds[-1]).flatMap(
                partial(
                    _compute_block_stats,
                    works=leader_states,
                    closed=uncached_trees,
                    cells=cells,
                )
            )
            group_updates = finish_totals(
                sums,
                len(learners),
                partial(_advance_fit_group, works=states, leaders=leaders, cells=cells),
            )
            fingerprints = [b""] * len(learners)
            for fit_index, updated_trees in ChainMap(*group_updates.values()).items():
                for name, values in updated_trees.items():
                    ensembles[fit_index][name][
                        num_finalized[fit_index] : num_finalized[fit_index]
                        + len(values)
                    ] = values
                    fingerprints[fit_index] += values.tobytes()
            leaders = _first_equals(zip(leaders, fingerprints))
            if len(margin_rdds) > 1:
                margin_rdds.pop(0).unpersist()
    finally:
        for rdd in margin_rdds:
            rdd.unpersist()
    return ensembles


def _first_equals(items: Iterable) -> list[int]:
    """Return the index of each item's first occurrence."""
    items = list(items)
    return list(map(items.index, items))


def _coalesce_blocks(
    blocks: Iterator[Block], cells: Cells, depth: int, with_keys: bool = True
) -> Iterator[Block]:
    """Coalesce a partition's blocks, bundling features if that saves scans and otherwise adding per-row cell indices."""
    for block in blocks:
        while len(block["keys"]) < _JOINED_ROWS and (next_block := next(blocks, None)):
            block = {
                name: np.concatenate([values, next_block[name]])
                for name, values in block.items()
            }
        bins = block.pop("bins")
        if not with_keys:
            del block["keys"]
        bundled = len(bins) >= max(
            _MIN_BUNDLED_ROWS, _MIN_BUNDLED_LEAF_ROWS * 2**depth
        ) and bundles.bundle_features(bins)
        if bundled and len(bundled["codes"]) < np.count_nonzero(bins, axis=1).max():
            yield block | bundled
        else:
            yield block | {
                "bins": np.asfortranarray(bins),
                "cells": build_cell_indices(bins, cells),
            }


def _with_bins(block: Block, ensembles: list[Trees]) -> Block:
    """Return the block with bins for every feature used by ``ensembles``, unbundling them if needed."""
    if "bins" in block:
        return block
    return block | {
        "bins": bundles.unbundle_bins(
            block, np.concatenate([trees["position"].ravel() for trees in ensembles])
        )
    }


def _make_histogram_fn(
    block: Block, cells: Cells
) -> Callable[[list[LevelState]], list[np.ndarray]]:
    """Return a function that computes per-level histograms for the block's layout (bundled or unbundled)."""
    if "codes" in block:
        return partial(
            bundles.level_histograms,
            block["codes"],
            bundles.build_pattern_indicators(block, cells),
        )
    return partial(level_histograms, cells, block["cells"].astype(np.intp))


def _slice_for_traversal(trees: Trees, start: int, stop: int) -> Trees:
    return slice_trees(
        {name: trees[name] for name in ("position", "cut", "value")}, start, stop
    )


def _update_margins(
    pair: tuple[Block, Margins], closed: list[Trees], leaders: list[int]
) -> Margins:
    block = _with_bins(pair[0], closed)
    margins = pair[1]
    updated_margins = {
        leader: add_tree_margins(margins[leader], closed[leader], block["bins"])
        for leader in set(leaders)
    }
    return [updated_margins[leader] for leader in leaders]


def _build_pass_state(
    step: int, settings: Boosting, trees: Trees, closed: int
) -> _PassState:
    num_started = min(settings.trees, step + 1)
    depths = {tree: step - tree for tree in range(closed, num_started)}
    return _PassState(
        to_task_params(settings), slice_trees(trees, closed, num_started), depths
    )


def _weights(
    block: Block, tree: int, class_weights: tuple[float, float], subsample: float
) -> np.ndarray:
    """Return a tree's row weights, normalized by the largest class weight. Rows outside the subsample get 0."""
    weights = np.divide(class_weights, max(class_weights)).take(block["labels"])
    return (
        weights * (uniform_draws(block["keys"], tree) < subsample)
        if subsample < 1
        else weights
    )


def _leaf_values(
    settings: SimpleNamespace, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    penalty = max(
        1.0, settings.leaf_penalty * GRADIENT_SCALE / max(settings.class_weights)
    )
    return settings.learning_rate * gradient / (hessian + penalty)


def _split_gains(
    settings: SimpleNamespace, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Compute second-order split gains from the leaf sums: the children's loss reduction minus the parent's."""
    level_reductions = []
    for level in range(settings.max_depth + 1):
        node_gradient, node_hessian = (
            sums.reshape(2**level, -1).sum(axis=1) for sums in (gradient, hessian)
        )
        step = _leaf_values(settings, node_gradient, node_hessian)
        level_reductions.append(
            step
            * (node_gradient - step * node_hessian / 2)
            * max(settings.class_weights)
            / GRADIENT_SCALE
        )
    node_reductions = np.concatenate(level_reductions)
    return np.maximum(
        0,
        node_reductions[1::2]
        + node_reductions[2::2]
        - node_reductions[: len(gradient) - 1],
    )


def _compute_block_stats(
    pair: tuple[Block, Margins],
    works: list[_PassState],
    closed: list[Trees],
    cells: Cells,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield one block's partial sums for each unfinished fit, in the order that ``_advance_fit`` reads them."""
    block = _with_bins(pair[0], [*closed, *(state.growing for state in works)])
    margins = pair[1]
    get_weights = cache(partial(_weights, block))
    histogram_fn = _make_histogram_fn(block, cells)
    dtype = np.int32 if len(block["labels"]) * GRADIENT_SCALE < 2**31 else np.int64
    for fit_index, (state, margin, trees) in enumerate(zip(works, margins, closed)):
        if state.depths:
            sums = list(
                _compute_fit_stats(
                    block,
                    add_tree_margins(margin, trees, block["bins"]),
                    state,
                    histogram_fn,
                    get_weights,
                )
            )
            yield fit_index, np.concatenate(sums, dtype=dtype, casting="unsafe")


def _compute_fit_stats(
    block: Block,
    margin: np.ndarray,
    state: _PassState,
    count: Callable,
    get_weights: Callable,
) -> Iterator[np.ndarray]:
    settings, totals, levels = state.settings, [], {}
    for index, (tree, depth) in enumerate(state.depths.items()):
        node_ids = route_to_depth(state.growing, index, block["bins"], depth)
        num_nodes = 2**depth
        weights = get_weights(
            tree if settings.subsample < 1 else 0,
            settings.class_weights,
            settings.subsample,
        )
        packed_gradients, hessians = compute_gradients_and_hessians(
            block["labels"], margin, weights
        )
        splittable_nodes = get_splittable_nodes(state.growing, index, depth)
        totals.append(
            (
                len(splittable_nodes),
                *unpack_gradient_sums(
                    np.bincount(node_ids, packed_gradients, num_nodes)
                ),
                np.bincount(node_ids, hessians, num_nodes),
            )
        )
        if depth < settings.max_depth:
            # Rows in unsplittable nodes go to one extra histogram slot, which is discarded.
            slots = np.full(num_nodes, len(splittable_nodes))
            slots[splittable_nodes] = np.arange(len(splittable_nodes))
            levels[index] = LevelState(
                packed_gradients,
                take_unchecked(slots, node_ids),
                min(num_nodes, len(splittable_nodes) + 1),
            )
        margin += take_unchecked(state.growing["value"][index], node_ids)
    histograms = dict(zip(levels, count(list(levels.values()))))
    for index, (num_splittable, *sums) in enumerate(totals):
        yield from sums
        if index in histograms:
            yield from unpack_gradient_sums(histograms[index][:num_splittable].ravel())


def _advance_fit_group(
    leader: int,
    sums: np.ndarray,
    works: list[_PassState],
    leaders: list[int],
    cells: Cells,
) -> dict[int, Trees]:
    """Advance every fit in a leader's group using the shared sums, applying each fit's own node size limits."""
    return {
        fit_index: _advance_fit(fit_index, sums, works, cells)
        for fit_index, fit_leader in enumerate(leaders)
        if fit_leader == leader
    }


def _advance_fit(
    fit_index: int, sums: np.ndarray, works: list[_PassState], cells: Cells
) -> Trees:
    """Return a fit's growing trees after finalizing the one at maximum depth and adding a level to the others."""
    settings, growing, depths = works[fit_index]
    trees = slice_trees(growing, 0, len(depths))
    for index, depth in enumerate(depths.values()):
        num_nodes = 2**depth
        (row_counts, gradient, hessian), sums = (
            sums[: 3 * num_nodes].reshape(3, num_nodes).astype(float),
            sums[3 * num_nodes :],
        )
        if depth < settings.max_depth:
            shape = (
                2,
                len(get_splittable_nodes(trees, index, depth)),
                len(cells.position),
            )
            right_sums = sum_right_of_cuts(
                sums[: math.prod(shape)].reshape(shape), cells
            )
            sums = sums[math.prod(shape) :]
            child_counts, gradient = split_level(
                trees,
                index,
                cells,
                (row_counts, gradient),
                right_sums,
                settings.min_split,
                settings.min_leaf,
            )
            # Until the tree is finalized, divide each parent's Hessian between its new leaves by row count.
            hessian = np.repeat(hessian / np.maximum(row_counts, 1), 2) * child_counts
        else:
            trees["rows"][index], trees["gain"][index] = row_counts, _split_gains(
                settings, gradient, hessian
            )
        trees["value"][index, : len(gradient)] = _leaf_values(
            settings, gradient, hessian
        )
    return trees
