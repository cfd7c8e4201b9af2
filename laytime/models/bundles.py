"""Feature bundling: an encoding of binned rows that builds the histograms of several features in one scan.

A bundle is a group of consecutive features with at most ``NUM_BINS`` distinct bin combinations (patterns) in a block:
one finely binned numeric feature, or the one-hot columns of one or two categorical features. Bundles are paired, and
each row stores one code per pair. Aggregating by that code gives a joint histogram, and marginalizing out either
bundle gives the histogram of the other. All values are integers, so the sums are exact.
"""

from collections.abc import Iterator
from itertools import accumulate, batched, chain, pairwise

import numpy as np

from laytime.models.binning import NUM_BINS
from laytime.models.gradients import Cells, LevelState
from laytime.operators.blocks import Block

PAIR_CODES = NUM_BINS * NUM_BINS


def bundle_features(bins: np.ndarray) -> Block:
    """Encode binned rows as pair ``codes``, bundle ``patterns``, and bit ``planes`` (``bits`` of them per feature).

    Every pass reads the whole block, so a feature whose bins equal its bundle's pattern IDs is not stored twice.
    """
    columns = np.ascontiguousarray(bins.T)
    pattern_ids, patterns = zip(*_iter_bundles(columns))
    bits = [
        width for bundle_patterns in patterns for width in _bit_widths(bundle_patterns)
    ]
    planes = [
        np.packbits(column & 2**bit)
        for column, width in zip(columns, bits)
        for bit in reversed(range(width))
    ]
    return {
        # With an odd number of bundles, the last one is paired with itself.
        "codes": np.array(
            [pair[0] * NUM_BINS + pair[-1] for pair in batched(pattern_ids, 2)]
        ),
        "patterns": patterns,
        "bits": bits,
        "planes": np.array(planes),
    }


def unbundle_bins(block: Block, feature_ids: np.ndarray | None = None) -> np.ndarray:
    """Decode a bundled block into column-major bins. If ``feature_ids`` is given, only those columns are filled."""
    codes = block["codes"]
    offsets = [0, *accumulate(block["bits"])]
    bundle_ids = [
        i
        for i, patterns in enumerate(block["patterns"])
        for _ in range(patterns.shape[1])
    ]
    columns = np.empty((len(bundle_ids), codes.shape[1]), np.uint8)
    for feature in (
        range(len(bundle_ids)) if feature_ids is None else set(feature_ids.tolist())
    ):
        column, (pair, is_second) = columns[feature], divmod(bundle_ids[feature], 2)
        if not block["bits"][feature]:
            column[:] = (
                codes[pair] & (NUM_BINS - 1) if is_second else codes[pair] // NUM_BINS
            )
            continue
        planes = block["planes"][offsets[feature] : offsets[feature + 1]]
        column[:], *lower_planes = np.unpackbits(planes, axis=1, count=len(column))
        for plane in lower_planes:
            column += column
            column += plane
    return columns.T


def build_pattern_indicators(block: Block, cells: Cells) -> list[np.ndarray]:
    """Build an indicator matrix for each bundle that maps its patterns to its histogram cells."""
    indicators, offset = [], 0
    for patterns in block["patterns"]:
        cell_slice = slice(
            *cells.position.searchsorted((offset, offset + patterns.shape[1]))
        )
        indicators.append(
            (
                patterns[:, cells.position[cell_slice] - offset]
                == cells.cut[cell_slice] + 1
            ).astype(float)
        )
        offset += patterns.shape[1]
    return indicators


def level_histograms(
    codes: np.ndarray, tables: list[np.ndarray], levels: list[LevelState]
) -> list[np.ndarray]:
    """Return one histogram per level, with the packed entries summed by node and cell."""
    offsets = np.cumsum([0, *(level.nodes for level in levels)])
    ones = np.ones(NUM_BINS)
    marginals = np.empty((len(codes), 2, offsets[-1], NUM_BINS))
    for (entries, node_ids, num_nodes), start in zip(levels, offsets):
        node_offsets = (
            node_ids.astype(np.min_scalar_type(num_nodes * PAIR_CODES - 1)) * PAIR_CODES
        )
        for pair_codes, (first_marginal, second_marginal) in zip(
            codes, marginals[:, :, start : start + num_nodes]
        ):
            joint = np.bincount(
                node_offsets + pair_codes, entries, num_nodes * PAIR_CODES
            )
            np.dot(joint.reshape(-1, NUM_BINS), ones, out=first_marginal.reshape(-1))
            np.matmul(
                ones, joint.reshape(num_nodes, NUM_BINS, NUM_BINS), out=second_marginal
            )
    sums = np.hstack(
        [
            marginal[:, : len(table)] @ table
            for marginal, table in zip(chain(*marginals), tables)
        ]
    )
    return [sums[start:stop] for start, stop in pairwise(offsets)]


def _bit_widths(patterns: np.ndarray) -> list[int]:
    if np.array_equal(patterns, np.arange(len(patterns))[:, None]):
        return [0]
    return [max(1, max_bin.bit_length()) for max_bin in patterns.max(axis=0).tolist()]


def _iter_bundles(columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each bundle as the pattern ID of every row and the bins of every pattern."""
    pattern_ids = np.zeros(columns.shape[1], np.uint16)
    patterns = np.zeros((1, 0), np.uint8)
    for column in columns:
        joint_codes = pattern_ids * NUM_BINS + column
        seen = np.bincount(joint_codes) > 0
        if np.count_nonzero(seen) > NUM_BINS:
            yield pattern_ids, patterns
            pattern_ids = column.astype(np.uint16)
            patterns = np.arange(column.max() + 1, dtype=np.uint8)[:, None]
        else:
            previous_ids, bins = np.divmod(np.flatnonzero(seen), NUM_BINS)
            pattern_ids = (seen.cumsum() - 1).astype(np.uint16).take(joint_codes)
            patterns = np.column_stack([patterns[previous_ids], bins.astype(np.uint8)])
    yield pattern_ids, patterns
