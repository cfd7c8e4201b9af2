"""Represent batches of texts as flat NumPy arrays of code points, word hashes and n-gram hashes.

Texts are never truncated. Each batch is processed in slices of about ``SLICE_BYTES``, so a task's
memory usage scales with its longest text rather than with the batch size.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from laytime.llm.frames import limit_arrow_batches

SLICE_BYTES = 1 << 17
MAX_SLICE_ROWS = 1 << 11
SPACE = ord(" ")

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WIDE_CHAR_FLAG = 1 << 24


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_sizes(values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return Ragged(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @staticmethod
    def of_arrow(lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return Ragged.of_sizes(
            np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, in that order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        shifts = self.offsets[indices] - (np.cumsum(sizes) - sizes)
        return Ragged.of_sizes(
            self.values[np.repeat(shifts, sizes) + np.arange(sizes.sum())], sizes
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list to the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class TokenizedTexts:
    """The 64-bit word hashes of each text, with each word's start and end offsets in the flat code point array."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def iter_code_point_slices(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the code points of ``texts`` one slice at a time, padding each text with a space on both sides.

    Nulls are treated as empty strings, and invalid UTF-8 bytes are decoded as replacement characters.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    slice_ids = (
        np.cumsum(pc.binary_length(raw).to_numpy() + SLICE_BYTES // MAX_SLICE_ROWS)
        // SLICE_BYTES
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(raw)]
    ):
        padded = [
            f" {text.decode(errors='replace')} " for text in raw[start:stop].to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        yield Ragged.of_sizes(code_points, np.fromiter(map(len, padded), np.int64))


def apply_text_udf(
    func: Callable[[Ragged], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to the code points of ``text`` as an Arrow UDF, producing one value per row."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(code_points) for code_points in iter_code_point_slices(texts)]
        )

    limit_arrow_batches(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not copy it into a filter and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map every character through ``func``, calling it only once per distinct character."""
    indices = code_points.astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(indices))
    lookup_table = np.zeros(unique_codes[-1] + 1, dtype)
    lookup_table[unique_codes] = [func(chr(code)) for code in unique_codes.tolist()]
    return lookup_table[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash finalizer in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64)
    for _ in range(2):
        mixed = (mixed ^ (mixed >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return (mixed ^ (mixed >> 29)).view(np.int64)


def tokenize(code_points: Ragged) -> TokenizedTexts:
    """Split texts into case-insensitive runs of letters, marks and digits. Each East Asian wide character is a word."""
    normalized = map_code_points(code_points.values, _encode_word_character)
    in_word = normalized > 0
    is_narrow = in_word & (normalized < _WIDE_CHAR_FLAG)
    is_boundary = ~(is_narrow[1:] & is_narrow[:-1])
    starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
    ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1

    # Polynomial hash over all characters; rescaling by each word's start offset makes it position-independent.
    powers = np.cumprod(np.full(len(normalized), _HASH_MULTIPLIER, np.uint64))
    hashes = mix64(
        np.add.reduceat(normalized * powers[::-1], starts)
        * powers[starts]
        * _inverse_power(len(normalized))
    )
    return TokenizedTexts(
        Ragged(hashes, np.searchsorted(starts, code_points.offsets)), starts, ends
    )


def hash_ngrams(hashes: Ragged, n: int, *, whole_if_short: bool = False) -> Ragged:
    """Hash every word n-gram. A text under ``n`` words has none, or one for all its words if ``whole_if_short``."""
    num_words = len(hashes.values)
    remaining = np.repeat(hashes.offsets[1:], hashes.sizes) - np.arange(num_words)
    padded = np.concatenate([hashes.values.view(np.uint64), np.zeros(n, np.uint64)])
    ngrams = np.zeros(num_words, np.uint64)
    for shift in range(n):
        ngrams = ngrams * np.uint64(_HASH_MULTIPLIER) + padded[
            shift : shift + num_words
        ] * (remaining > shift)
    is_valid = remaining >= n
    if whole_if_short:
        is_valid[hashes.offsets[:-1][hashes.sizes > 0]] = True
    return Ragged(mix64(ngrams), hashes.offsets).where(is_valid)


def distinct(lists: Ragged) -> Ragged:
    """Sort and deduplicate each list."""
    values = lists.values.copy()
    for start, stop in pairwise(lists.offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[lists.offsets[:-1][lists.sizes > 0]] = True
    return Ragged(values, lists.offsets).where(is_first)


def _inverse_power(exponent: int) -> np.uint64:
    return np.uint64(pow(_HASH_MULTIPLIER, -exponent, 1 << 64))


def _encode_word_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_wide = unicodedata.east_asian_width(character) == "W"
    return ord(character.lower()[0]) + is_wide * _WIDE_CHAR_FLAG
