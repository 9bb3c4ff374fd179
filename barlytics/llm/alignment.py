"""Banded Levenshtein edit distance."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CELLS_PER_STEP = 1 << 22


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_distance`.

    The band starts narrow and widens up to the limit, so similar sequences are cheap to compare
    at any length.
    """
    left, right = _strip_common_prefix(left, right)
    left, right = _strip_common_prefix(left[::-1], right[::-1])
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance or len(longer) <= max_distance:
        return len(longer) <= max_distance
    band = length_diff + 32
    while (
        _banded_edit_distance(longer, shorter, min(band, max_distance)) > max_distance
    ):
        if band >= max_distance:
            return False
        band *= 4
    return True


def _strip_common_prefix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    size = min(len(left), len(right))
    prefix_length = np.argmax(np.append(left[:size] != right[:size], True))
    return left[prefix_length:], right[prefix_length:]


def _banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Compute the edit distance over diagonals reachable in `band` edits; exact up to `band`.

    This is Hyyrö's diagonal form (2003) of Myers' bit-vector algorithm. One column of the band is
    stored as two integer bit vectors that encode the positive and negative vertical deltas.
    """
    distance = len(longer) - len(shorter)
    margin = (band - distance) // 2
    final_diagonal = 1 << (distance + margin)
    band_mask = (1 << (distance + 2 * margin + 1)) - 1
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for matches in _iter_match_bitmasks(longer, shorter, margin):
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance


def _iter_match_bitmasks(
    longer: np.ndarray, shorter: np.ndarray, margin: int
) -> Iterator[int]:
    """Yield a bitmask of the matching band rows for each element of `shorter`."""
    width = len(longer) - len(shorter) + 2 * margin + 1
    padding = np.full(margin, np.iinfo(longer.dtype).max, longer.dtype)
    columns = sliding_window_view(np.concatenate([padding, longer, padding]), width)
    step = max(1, CELLS_PER_STEP // width)
    for start in range(0, len(shorter), step):
        matches = columns[start : start + step] == shorter[start : start + step, None]
        for bits in np.packbits(matches, axis=1, bitorder="little"):
            yield int.from_bytes(bits.tobytes(), "little")
