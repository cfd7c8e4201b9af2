"""Exact, deterministic stratified splits and cross-validation folds.

Each class is ordered by a seeded hash of the shipment id. Hashes are uniform, so their prefixes
partition a class into evenly sized buckets, and ranks follow from bucket counts without a global sort.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from laytime.schema import LABELLED

SEED = 42
FOLDS = 5
SPLITS = ("train", "validation", "test")

_DIGITS_PER_SCAN = 3
_MAX_SORTED_BUCKET = 10_000
_ROWS_PER_WINDOW = 100_000
_MAX_WINDOW_DIGITS = 4


def _shipment_hash_sql(seed: int) -> str:
    return f"md5(concat('{seed}:', shipment_id))"


@dataclass(frozen=True)
class Split:
    """Row counts per split and class, and the (hash, shipment id) lower bounds of train and validation."""

    sizes: dict[tuple[str, int], int]
    starts: dict[tuple[str, int], tuple[str, int]]
    seed: int = SEED

    def rows(self, name: str, label: int | None = None) -> int:
        """Return the number of shipments in a split, optionally for a single class."""
        return sum(
            self.sizes.get((name, class_label), 0)
            for class_label in ((0, 1) if label is None else (label,))
        )

    def class_weights(self) -> tuple[float, float] | None:
        """Return balanced class weights for the train split, or None if a class is absent."""
        return compute_class_weights(self.rows("train", 0), self.rows("train", 1))

    def assign(self, shipments: DataFrame) -> DataFrame:
        """Return the labelled shipments with a ``split`` column. The comparison is row-wise and needs no shuffle."""

        def sort_key_sql(row_hash: str, shipment_id: str) -> str:
            return f"named_struct('draw', {row_hash}, 'id', {shipment_id})"

        def lower_bound_sql(name: str, label: int) -> str:
            row_hash, shipment_id = self.starts.get((name, label), ("", 0))
            return sort_key_sql(f"'{row_hash}'", f"{shipment_id}L")

        sort_key = sort_key_sql(_shipment_hash_sql(self.seed), "shipment_id")
        when_clauses = " ".join(
            f"WHEN {sort_key} >= IF(delayed = 1, {lower_bound_sql(name, 1)}, {lower_bound_sql(name, 0)}) THEN '{name}'"
            for name in ("train", "validation")
        )
        return shipments.where(LABELLED).selectExpr(
            "*", f"CASE {when_clauses} ELSE 'test' END AS split"
        )

    def only(self, shipments: DataFrame, name: str) -> DataFrame:
        """Return the shipments in the named split."""
        return self.assign(shipments).where(f"split = '{name}'").drop("split")

    def with_folds(self, train_df: DataFrame, folds: int = FOLDS) -> DataFrame:
        """Assign train shipments to cross-validation folds, round-robin within each class."""
        numbered_df = number_within_class(train_df, self.rows("train"), self.seed)
        return numbered_df.selectExpr(
            *train_df.columns, f"int(number % {folds}) AS fold"
        )


def compute_class_weights(on_time: int, delayed: int) -> tuple[float, float] | None:
    """Return balanced (on-time, delayed) weights from the class counts, or None if either count is zero."""
    total = on_time + delayed
    return (
        (total / (2 * on_time), total / (2 * delayed)) if on_time and delayed else None
    )


def fit_split(shipments: DataFrame, held_share: float = 0.2, seed: int = SEED) -> Split:
    """Hold out ``held_share`` of each class for test, and the same fraction of the rest for validation."""
    if not 0 <= held_share < 0.5:
        raise ValueError("held_share must be at least 0 and below 0.5.")
    hashed_df = shipments.where(LABELLED).selectExpr(
        "delayed", f"{_shipment_hash_sql(seed)} AS draw", "shipment_id"
    )
    prefix_length = _DIGITS_PER_SCAN
    buckets = _count_buckets(hashed_df, prefix_length)

    # Track each split boundary as a hash prefix and a row offset among the shipments with that prefix.
    sizes, boundaries = {}, {}
    for (label, _), counts in buckets.items():
        total = sum(counts.values())
        n_test = math.floor(total * held_share + 0.5)
        n_val = math.floor((total - n_test) * held_share + 0.5)
        sizes |= {
            ("test", label): n_test,
            ("validation", label): n_val,
            ("train", label): total - n_test - n_val,
        }
        boundaries |= {
            ("validation", label): ("", n_test),
            ("train", label): ("", n_test + n_val),
        }
    if not boundaries:
        return Split({}, {}, seed)

    while True:
        max_bucket_size = 0
        for (name, label), (prefix, offset) in boundaries.items():
            boundaries[name, label] = child_prefix, _ = _descend(
                buckets[label, prefix], offset
            )
            max_bucket_size = max(max_bucket_size, buckets[label, prefix][child_prefix])
        candidates_df = _filter_by_hash_prefix(
            hashed_df, {prefix for prefix, _ in boundaries.values()}, prefix_length
        )
        if max_bucket_size <= _MAX_SORTED_BUCKET:
            break
        prefix_length += _DIGITS_PER_SCAN
        buckets = _count_buckets(candidates_df, prefix_length)

    sorted_rows = sorted(candidates_df.collect())
    starts = {
        (name, label): [
            (row_hash, row_id)
            for row_label, row_hash, row_id in sorted_rows
            if row_label == label and row_hash.startswith(prefix)
        ][offset]
        for (name, label), (prefix, offset) in boundaries.items()
    }
    return Split(sizes, starts, seed)


def number_within_class(rows: DataFrame, row_count: int, seed: int = SEED) -> DataFrame:
    """Add ``number``, a zero-based row number within each class, ordered by the seeded hash."""
    prefix_length = min(
        _MAX_WINDOW_DIGITS, 2 + int(math.log(1 + row_count / _ROWS_PER_WINDOW, 16))
    )
    hashed_df = rows.selectExpr("*", f"{_shipment_hash_sql(seed)} AS _draw").selectExpr(
        "*", f"left(_draw, {prefix_length}) AS _bucket"
    )
    # Small enough to broadcast: four hexadecimal digits give at most 65,536 buckets per class.
    offsets_df = (
        hashed_df.groupBy("delayed", "_bucket")
        .count()
        .selectExpr(
            "delayed",
            "_bucket",
            "sum(count) OVER (PARTITION BY delayed ORDER BY _bucket) - count AS _before",
        )
    )
    bucket_row_number = (
        "row_number() OVER (PARTITION BY delayed, _bucket ORDER BY _draw, shipment_id)"
    )
    return hashed_df.join(broadcast(offsets_df), ["delayed", "_bucket"]).selectExpr(
        *rows.columns, f"_before + {bucket_row_number} - 1 AS number"
    )


def _count_buckets(
    hashed_df: DataFrame, prefix_length: int
) -> dict[tuple[int, str], dict[str, int]]:
    """Count rows per hash prefix, keyed by class and the parent prefix from the previous scan."""
    buckets = defaultdict(dict)
    for label, prefix, count in (
        hashed_df.groupBy("delayed", expr(f"left(draw, {prefix_length})"))
        .count()
        .collect()
    ):
        buckets[label, prefix[:-_DIGITS_PER_SCAN]][prefix] = count
    return buckets


def _descend(counts: dict[str, int], offset: int) -> tuple[str, int]:
    """Return the prefix of the bucket containing the row at ``offset``, and the row's offset within it."""
    for prefix in sorted(counts):
        if offset < counts[prefix]:
            return prefix, offset
        offset -= counts[prefix]
    raise ValueError(
        "Shipment ids must be unique, and the table must not change while it is split."
    )


def _filter_by_hash_prefix(
    hashed_df: DataFrame, prefixes: Iterable[str], prefix_length: int
) -> DataFrame:
    return hashed_df.where(expr(f"left(draw, {prefix_length})").isin(sorted(prefixes)))
