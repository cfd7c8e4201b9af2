"""Bit-packed training records, from which any feature's bin can be read without unpacking the others.

Growing a subtree scans all its rows at every level, so it is memory-bound. A record stores each feature in a
bit field just wide enough for its bins, never crossing a byte boundary. The last byte holds the row's weight and label.
"""

from typing import NamedTuple

import numpy as np

from laytime.models.base import take_unchecked

# NumPy copies rows fastest when their size in bytes is a power of two up to this limit.
_FAST_RECORD_BYTES = 32


class Fields(NamedTuple):
    """The layout of a record of ``length`` bytes: each feature's ``byte`` offset, bit ``shift`` and ``mask``."""

    byte: np.ndarray
    shift: np.ndarray
    mask: np.ndarray
    length: int

    @classmethod
    def of(cls, cuts: np.ndarray) -> "Fields":
        """Build the layout for a table of cut points, assigning fields to bytes by first-fit decreasing."""
        widths = np.array(
            [int(max_bin).bit_length() for max_bin in (cuts < np.inf).sum(axis=1)]
        )
        byte, shift, used_bits = np.zeros((3, len(widths)), np.intp)
        for feature in np.argsort(-widths, kind="stable"):
            byte[feature] = offset = np.argmax(used_bits + widths[feature] <= 8)
            shift[feature] = used_bits[offset]
            used_bits[offset] += widths[feature]
        return cls(
            byte,
            shift.astype(np.uint8),
            (2**widths - 1).astype(np.uint8),
            int(byte.max()) + 2,
        )

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Pack each row into a record, leaving the last byte as 0."""
        columns = np.zeros((self.length, len(bins)), np.uint8)
        for values, byte, shift in zip(
            np.ascontiguousarray(bins.T), self.byte, self.shift
        ):
            columns[byte] |= values << shift
        return np.ascontiguousarray(columns.T)

    def read(
        self,
        records: np.ndarray,
        feature_ids: np.ndarray,
        run_lengths: np.ndarray,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Read bins from all records, or only the given ``rows``, grouped into consecutive runs of ``run_lengths``.

        The last axis of ``feature_ids`` has one entry per run.
        """
        offsets = self.byte.take(feature_ids).repeat(run_lengths, axis=-1)
        offsets += (
            np.arange(0, records.size, records.shape[1])
            if rows is None
            else rows * records.shape[1]
        )
        bins = take_unchecked(records.ravel(), offsets)
        bins >>= self.shift.take(feature_ids).repeat(run_lengths, axis=-1)
        bins &= self.mask.take(feature_ids).repeat(run_lengths, axis=-1)
        return bins

    def columns(self, records: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Return the bins of the given features for all records, with shape (features, records)."""
        bins = records[:, self.byte[feature_ids]].T
        bins >>= self.shift[feature_ids, None]
        bins &= self.mask[feature_ids, None]
        return bins


def pad_records(records: np.ndarray) -> np.ndarray:
    """Pad short records to a power-of-two length for faster copying, keeping the weight and label byte last."""
    length = records.shape[1]
    padding = (
        2 ** (length - 1).bit_length() - length if length < _FAST_RECORD_BYTES else 0
    )
    return np.hstack([records, records[:, -1:].repeat(padding, axis=1)])
