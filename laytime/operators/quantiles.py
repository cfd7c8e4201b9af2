"""Exact order statistics for many columns at once, without sorting or collecting their values.

Spark's ``percentile`` holds every distinct value of a column in one task. Here the first scan builds
a bounded histogram, and each further scan subdivides only the bins that contain a target rank.
A rank is resolved as soon as it is the first, last or only distinct value in its bin, so duplicate
values add no cost. This typically takes two to four scans, and only bin aggregates are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from laytime.functions.numbers import finite_or_null
from laytime.operators.blocks import matrix
from laytime.sources.tables import create_small_table

# The first histogram needs no known range: it bins on the 16th root of the value, so each bin is
# about 1% wide. Square roots are exactly monotonic in floating point, and cheaper than a logarithm.
_MAX_COARSE_BIN = 8192
_COARSE_BIN = f"int(sign(value) * least({_MAX_COARSE_BIN}, 1024 * sqrt(sqrt(sqrt(sqrt(abs(value)))))))"
# Limit on non-empty bins in later histograms. A bracket with at most this many rows is subdivided
# as finely as the bin index range allows, which resolves it in one scan.
_FINE_BINS = 8192
_MAX_FINE_BINS = 2**30
_BATCHES_PER_MERGE = 8
_COARSE_KEYS = ["series", "coarse_bin"]
_FINE_KEYS = ["bracket", "series", "coarse_bin", "fine_bin"]

QUARTILES = (0.25, 0.5, 0.75)
RankSelector = Callable[[int, int], Iterable[int]]
# Maps an array position and its distinct values to a mask of the values to count and their bin keys.
_Binner = Callable[[int, np.ndarray], tuple[np.ndarray, list[np.ndarray]]]


@dataclass
class Distribution:
    """Summary statistics of a column's finite values. ``ranked[r]`` is the r-th smallest value, zero-based."""

    count: int = 0
    missing: int = 0
    mean: float | None = None
    squares: float = 0.0
    minimum: float | None = None
    maximum: float | None = None
    ranked: dict[int, float] = field(default_factory=dict)

    def quantile(self, q: float) -> float | None:
        """Return the linearly interpolated quantile. Its ranks must already be in ``ranked``."""
        return (
            interpolate(self.ranked.__getitem__, self.count, q) if self.count else None
        )

    def std(self, ddof: int = 0) -> float | None:
        """Return the population standard deviation, or the sample standard deviation if ``ddof`` is 1."""
        return (
            math.sqrt(self.squares / (self.count - ddof)) if self.count > ddof else None
        )


class _Bracket(NamedTuple):
    """A value range of one column to subdivide into ``bins`` bins. ``below`` counts the values below ``start``."""

    series: int
    coarse_bin: int
    start: float
    stop: float
    below: int
    bins: int


def quantile_ranks(count: int, quantiles: Iterable[float]) -> set[int]:
    """Return the lower and upper ranks needed to interpolate each quantile."""
    return {
        round_fn(q * (count - 1))
        for q in quantiles
        for round_fn in (math.floor, math.ceil)
    }


def interpolate(value_at: Callable[[int], float], count: int, q: float) -> float:
    """Linearly interpolate quantile ``q`` of ``count`` sorted values."""
    position = q * (count - 1)
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    fraction = position % 1
    return low / 2 + high / 2 if fraction == 0.5 else low + (high - low) * fraction


def compute_distributions(
    df: DataFrame,
    columns: Sequence[str],
    select_ranks: RankSelector = lambda count, missing: (),
    rank_error: float = 0.0,
) -> list[Distribution]:
    """Compute the distribution of each column or SQL expression, with the values at ``select_ranks(count, missing)``.

    A nonzero ``rank_error`` allows approximation: bins with at most that fraction of the values are not subdivided.
    """
    cast_exprs = ", ".join(f"double({column})" for column in columns)
    return compute_array_distributions(
        df, f"array({cast_exprs})", len(columns), select_ranks, rank_error
    )


def compute_array_distributions(
    df: DataFrame,
    array_expr: str,
    width: int,
    select_ranks: RankSelector,
    rank_error: float = 0.0,
) -> list[Distribution]:
    """Compute the distribution at each position of an array of ``width`` doubles. See ``compute_distributions``."""
    values = (
        df.selectExpr(f"posexplode({array_expr}) AS (series, value)")
        .selectExpr("series", f"{finite_or_null('value')} AS value")
        .selectExpr("*", f"{_COARSE_BIN} AS coarse_bin")
    )
    coarse_bins = _collect_histogram(
        values, _COARSE_KEYS, "avg(value) AS mean", "var_pop(value) AS variance"
    )

    return _resolve_ranks(
        coarse_bins,
        width,
        _compute_moments,
        partial(_subdivide, values),
        select_ranks,
        rank_error,
    )


def compute_array_order_statistics(
    df: DataFrame,
    array_expr: str,
    width: int,
    select_ranks: RankSelector,
    rank_error: float = 0.0,
) -> list[Distribution]:
    """Like ``compute_array_distributions``, but omits ``mean`` and ``squares``. For wide arrays without nulls.

    Tasks pre-aggregate each batch column by column, so Spark processes one row per bin instead of one per value.
    """

    def subdivide(brackets: Sequence[_Bracket]) -> pd.DataFrame:
        brackets_pdf = (
            pd.DataFrame(brackets)
            .rename_axis("bracket")
            .reset_index()
            .sort_values("start")
        )
        ranges = {
            series: {name: group[name].to_numpy() for name in group}
            for series, group in brackets_pdf.groupby("series")
        }
        return _collect_array_histogram(
            arrays_df, list(ranges), _FINE_KEYS, partial(_assign_fine_bins, ranges)
        )

    arrays_df = df.selectExpr(f"{array_expr} AS numbers")
    coarse_bins = _collect_array_histogram(
        arrays_df, range(width), _COARSE_KEYS, _assign_coarse_bins
    )
    return _resolve_ranks(
        coarse_bins, width, _compute_min_max, subdivide, select_ranks, rank_error
    )


def describe(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = QUARTILES
) -> list[Distribution]:
    """Compute the distribution of each column, including the given quantiles."""
    return compute_distributions(
        df, columns, lambda count, _: quantile_ranks(count, quantiles)
    )


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if it has no finite values."""
    return {
        name: dist.quantile(0.5)
        for name, dist in zip(columns, describe(df, columns, [0.5]))
    }


def _resolve_ranks(
    coarse_bins: pd.DataFrame,
    width: int,
    summarize: Callable,
    subdivide: Callable,
    select_ranks: RankSelector,
    rank_error: float,
) -> list[Distribution]:
    """Summarize each series from ``coarse_bins``, then subdivide bins until all target ranks are resolved."""
    distributions = [Distribution() for _ in range(width)]
    pending: dict[_Bracket, list[int]] = {}
    for series, bins in coarse_bins.groupby("series"):
        finite_bins = bins[bins.coarse_bin.notna()]
        distributions[series] = dist = summarize(
            finite_bins, missing=int(bins.rows.sum() - finite_bins.rows.sum())
        )
        if dist.count:
            pending |= _locate_ranks(
                finite_bins, 0, select_ranks(dist.count, dist.missing), dist, rank_error
            )

    while pending:
        brackets, pending = list(pending.items()), {}
        for bracket_id, bins in subdivide([bracket for bracket, _ in brackets]).groupby(
            "bracket"
        ):
            bracket, target_ranks = brackets[bracket_id]
            pending |= _locate_ranks(
                bins,
                bracket.below,
                target_ranks,
                distributions[bracket.series],
                rank_error,
            )
    return distributions


def _collect_histogram(
    values: DataFrame, keys: list[str], *extra_aggregates: str
) -> pd.DataFrame:
    aggregates = (
        "count(*) AS rows",
        "min(value) AS low",
        "max(value) AS high",
        *extra_aggregates,
    )
    return (
        values.groupBy(*keys)
        .agg(*map(expr, aggregates))
        .toArrow()
        .to_pandas()
        .sort_values(keys)
    )


def _subdivide(values: DataFrame, brackets: Sequence[_Bracket]) -> pd.DataFrame:
    """Build a finer histogram for each bracket. There is at most one bracket per target rank."""
    ranges_df = create_small_table(
        values.sparkSession,
        ((bracket_id, *bracket) for bracket_id, bracket in enumerate(brackets)),
        "bracket int, series int, coarse_bin int, start double, stop double, below bigint, bins int",
    )
    in_range_df = values.join(broadcast(ranges_df), ["series", "coarse_bin"]).where(
        "value BETWEEN start AND stop"
    )
    return _collect_histogram(
        in_range_df.selectExpr(
            "*", "int((value - start) / (stop - start) * bins) AS fine_bin"
        ),
        _FINE_KEYS,
    )


def _collect_array_histogram(
    arrays_df: DataFrame, positions: Sequence[int], keys: list[str], binner: _Binner
) -> pd.DataFrame:
    """Like ``_collect_histogram``, for the given positions of a DataFrame's single array column."""

    def merge_bins(tables: Iterable[pa.Table]) -> pa.Table:
        by_bin = pa.concat_tables(tables).group_by(keys, use_threads=False)
        bins = by_bin.aggregate([("rows", "sum"), ("low", "min"), ("high", "max")])
        return bins.select([*keys, "rows_sum", "low_min", "high_max"]).rename_columns(
            [*keys, "rows", "low", "high"]
        )

    def count_values(batch_matrix: np.ndarray) -> Iterator[pa.Table]:
        for position in positions:
            values, counts = np.unique(batch_matrix[:, position], return_counts=True)
            mask, bin_keys = binner(position, values)
            columns = [
                *(pa.array(key, pa.int32()) for key in bin_keys),
                counts[mask],
                values[mask],
                values[mask],
            ]
            yield pa.table(columns, [*keys, "rows", "low", "high"])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tables in batched(
            (merge_bins(count_values(matrix(batch[0]))) for batch in batches),
            _BATCHES_PER_MERGE,
        ):
            yield from merge_bins(tables).to_batches()

    partials_df = arrays_df.mapInArrow(
        aggregate_partition,
        ", ".join(f"{key} int" for key in keys)
        + ", rows long, low double, high double",
    )
    histogram_df = partials_df.groupBy(*keys).agg(
        *map(expr, ("sum(rows) AS rows", "min(low) AS low", "max(high) AS high"))
    )
    return histogram_df.toArrow().to_pandas().sort_values(keys)


def _assign_coarse_bins(
    series: int, values: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute ``_COARSE_BIN`` for each value in NumPy. Non-finite values get a null bin."""
    missing = ~np.isfinite(values)
    values = np.where(missing, 0, values)
    bins = np.sign(values) * np.minimum(
        _MAX_COARSE_BIN, 1024 * np.sqrt(np.sqrt(np.sqrt(np.sqrt(np.abs(values)))))
    )
    return np.ones(len(values), bool), [
        np.full(len(values), series),
        np.ma.array(bins.astype(np.int32), mask=missing),
    ]


def _assign_fine_bins(
    ranges: dict[int, dict], series: int, values: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Bin the values within a series' brackets, which must be sorted ascending and must not overlap."""
    bracket_idx = ranges[series]["start"].searchsorted(values, side="right") - 1
    in_range = (bracket_idx >= 0) & (values <= ranges[series]["stop"][bracket_idx])
    matched = {
        name: column[bracket_idx[in_range]] for name, column in ranges[series].items()
    }
    matched["fine_bin"] = (
        (values[in_range] - matched["start"])
        / (matched["stop"] - matched["start"])
        * matched["bins"]
    ).astype(np.int32)
    return in_range, [matched[key] for key in _FINE_KEYS]


def _compute_min_max(bins: pd.DataFrame, missing: int) -> Distribution:
    if bins.empty:
        return Distribution(missing=missing)
    low = float(bins.low.iloc[0])
    high = float(bins.high.iloc[-1])
    return Distribution(int(bins.rows.sum()), missing, minimum=low, maximum=high)


def _compute_moments(bins: pd.DataFrame, missing: int) -> Distribution:
    dist = _compute_min_max(bins, missing)
    if dist.minimum == dist.maximum:
        return replace(dist, mean=dist.minimum)
    mean = float(np.average(bins["mean"], weights=bins.rows))
    return replace(
        dist,
        mean=mean,
        squares=float((bins.rows * (bins.variance + (bins["mean"] - mean) ** 2)).sum()),
    )


def _locate_ranks(
    bins: pd.DataFrame,
    rank_offset: int,
    ranks: Iterable[int],
    dist: Distribution,
    rank_error: float,
) -> dict[_Bracket, list[int]]:
    """Store the ranks that ``bins`` resolve in ``dist``, and return the unresolved ranks grouped by bracket."""
    series, coarse_bin, counts, low, high = (
        bins[name].to_numpy()
        for name in ("series", "coarse_bin", "rows", "low", "high")
    )
    end_ranks = rank_offset + counts.cumsum()
    pending: dict[_Bracket, list[int]] = {}
    for rank in ranks:
        idx = end_ranks.searchsorted(rank, side="right")
        start_rank = int(end_ranks[idx] - counts[idx])
        if (
            rank == start_rank
            or low[idx] == high[idx]
            or counts[idx] <= rank_error * dist.count
        ):
            dist.ranked[rank] = float(low[idx])
        elif rank == end_ranks[idx] - 1:
            dist.ranked[rank] = float(high[idx])
        else:
            num_bins = _MAX_FINE_BINS if counts[idx] <= _FINE_BINS else _FINE_BINS
            bracket = _Bracket(
                int(series[idx]),
                int(coarse_bin[idx]),
                float(low[idx]),
                float(high[idx]),
                start_rank,
                num_bins,
            )
            pending.setdefault(bracket, []).append(rank)
    return pending
