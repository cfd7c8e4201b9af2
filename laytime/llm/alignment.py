"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

# Scores for a word match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_SCORE_SHIFT = 32


class Alignment(NamedTuple):
    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``query``, which spans ``passage[start:end]``.

    The scoring matrix is filled row by row, keeping only the last row. Each cell packs its score into the high
    bits and its alignment's start position into the low bits, so no traceback is needed. Gaps within a row are
    computed as a running maximum after offsetting each cell by the cumulative gap penalty at its position.
    """
    positions = np.arange(len(passage) + 1)
    gap_penalty = GAP << _SCORE_SHIFT
    gap_offsets = positions * gap_penalty
    row, best = positions, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _SCORE_SHIFT, MISMATCH << _SCORE_SHIFT
        )
        cells = np.maximum(positions, row + gap_penalty)
        np.maximum(cells[1:], diagonal, out=cells[1:])
        row = np.maximum.accumulate(cells - gap_offsets) + gap_offsets
        end = int((row >> _SCORE_SHIFT).argmax())
        score, start = divmod(int(row[end]), 1 << _SCORE_SHIFT)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
