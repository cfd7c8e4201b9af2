"""Exact ROC AUC for multiple scores of the same rows, such as one score per training epoch.

Exploding to one row per input row and score would mean sorting many times the input size. Instead, each batch
sorts its own scores and range-partitions them into sorted runs, one per slice of a score's range. Concordant
pairs are counted within each slice, and pairs across slices are derived from the slices' class counts.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laytime.operators.blocks import matrix, map_feature_batches

DECIMALS = 8
_SAMPLES_PER_SLICE = 32
_SCORE_COUNTS_SCHEMA = "place int, slice int, keys array<int>, counts array<int>"
_PAIR_COUNTS_SCHEMA = (
    "place int, slice int, held boolean, timely double, late double, wins double"
)

# Maps a feature matrix to a probability matrix of shape (rows, scores).
Scorer = Callable[[np.ndarray], np.ndarray]


def compute_auc_by_score(
    df: DataFrame, score: Scorer, num_scores: int, slice_rows: int = 2_000_000
) -> DataFrame:
    """Compute ``auc`` by ``held`` and score index (``place``). Scores must have at most ``DECIMALS`` decimal places.

    ``df`` must contain ``delayed``, ``held`` and ``features``. The AUC is null where a class is missing.
    """
    row_count = df.count()
    bounds = _estimate_slice_bounds(
        df, score, num_scores, row_count, math.ceil(row_count / slice_rows)
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        row_count * num_scores // (2 * slice_rows),
    )
    runs = df.select("delayed", "held", "features").mapInArrow(
        partial(_runs, score, bounds), _SCORE_COUNTS_SCHEMA
    )
    pair_counts = (
        runs.repartition(num_partitions, "place", "slice")
        .groupBy("place", "slice")
        .applyInArrow(_count_concordant_pairs, _PAIR_COUNTS_SCHEMA)
    )
    negatives_below_expr = (
        "sum(timely) OVER (PARTITION BY place, held ORDER BY slice) - timely AS below"
    )
    auc_expr = expr(
        "try_divide(sum(wins + late * below), sum(late) * sum(timely)) AS auc"
    )
    return (
        pair_counts.selectExpr("*", negatives_below_expr)
        .groupBy("place", "held")
        .agg(auc_expr)
    )


def _quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to fixed-point integers. NaN sorts last, as it does in Spark."""
    return np.rint(np.fmin(probabilities, 2) * 10**DECIMALS).astype(np.int32)


def _estimate_slice_bounds(
    df: DataFrame, score: Scorer, num_scores: int, row_count: int, num_slices: int
) -> np.ndarray:
    """Estimate the quantized boundaries between each score's slices. Sampling only affects slice balance."""
    if num_slices > 1:
        sample_df = df.sample(
            min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count), seed=0
        )
        sample_scores = (
            sample_df.select(map_feature_batches(score, "array<double>"))
            .toArrow()
            .column(0)
        )
        if len(sample_scores):
            return np.sort(_quantize_probabilities(matrix(sample_scores)), axis=0)[
                np.arange(1, num_slices) * len(sample_scores) // num_slices
            ].T
    return np.empty((num_scores, 0), np.int32)


def _runs(
    score: Scorer, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's sorted distinct keys and their counts, by score and slice.

    A key is a quantized score followed by one bit each for ``held`` and ``delayed``.
    """
    for batch in batches:
        flag_bits = (
            2 * batch["held"].to_numpy(zero_copy_only=False)
            + batch["delayed"].to_numpy()
        )
        keys_by_score = 4 * _quantize_probabilities(
            score(matrix(batch["features"]))
        ).T + flag_bits.astype(np.int32)
        for score_idx, (keys, slice_starts) in enumerate(zip(keys_by_score, bounds)):
            keys, counts = np.unique(keys, return_counts=True)
            offsets = np.concatenate(
                [[0], keys.searchsorted(4 * slice_starts), [len(keys)]]
            ).astype(np.int32)
            nonempty_slices = np.flatnonzero(np.diff(offsets)).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(np.unique(offsets), values.astype(np.int32))
                for values in (keys, counts)
            ]
            yield pa.record_batch(
                [
                    np.full_like(nonempty_slices, score_idx),
                    nonempty_slices,
                    *list_arrays,
                ],
                ["place", "slice", "keys", "counts"],
            )


def _count_concordant_pairs(runs: pa.Table) -> pa.Table:
    """Count a slice's rows per class and the pairs in which the delayed row scores higher. Ties count as half."""
    keys, counts = (
        runs[name].combine_chunks().flatten().to_numpy() for name in ("keys", "counts")
    )
    packed_entries = np.sort(keys.astype(np.int64) << 32 | counts)
    results = []
    for is_held_out in (False, True):
        split_entries = packed_entries[(packed_entries >> 33 & 1) == is_held_out]
        if len(split_entries):
            row_counts = split_entries & 0xFFFFFFFF
            score_starts = np.flatnonzero(np.diff(split_entries >> 34, prepend=-1))
            positives = np.add.reduceat(
                row_counts * (split_entries >> 32 & 1), score_starts
            ).astype(float)
            negatives = np.add.reduceat(row_counts, score_starts) - positives
            results.append(
                (
                    is_held_out,
                    negatives.sum(),
                    positives.sum(),
                    positives @ (negatives.cumsum() - negatives / 2),
                )
            )
    columns = [
        *runs.select(["place", "slice"]).take([0] * len(results)).columns,
        *map(np.array, zip(*results)),
    ]
    return pa.table(columns, ["place", "slice", "held", "timely", "late", "wins"])
