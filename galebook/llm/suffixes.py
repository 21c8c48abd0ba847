"""Compute longest previous factors from a suffix array (Crochemore and Ilie, 2008).

Among all suffixes at earlier positions, the one with the longest common prefix with a given suffix is the
nearest one before or after it in sorted order. Two comparisons per suffix therefore find its longest
earlier match, no matter how repetitive the text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of the longest prefix each suffix at ``starts`` shares with one at a smaller position.

    Suffixes of ``data`` are sorted and compared on their first ``depth`` bytes, and must all be at least
    that long. Only strictly smaller ``positions`` count, so using a document's id as the position of all
    its suffixes finds matches in earlier documents.
    """
    suffixes = sliding_window_view(data, depth)[starts]
    arrow_suffixes = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(suffixes)]
    )
    suffix_array = pc.sort_indices(arrow_suffixes).to_numpy().astype(np.int64)
    suffixes = suffixes.take(suffix_array, axis=0)
    positions = positions[suffix_array]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(
        _common_prefix_lengths(suffixes, previous_smaller(positions)),
        _common_prefix_lengths(suffixes, next_smaller(positions)),
    )
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value before each element, or -1 if there is none.

    Uses vectorised binary lifting over a sparse table of range minima to skip ranges with no smaller value.
    """
    sparse_table = [values]
    while (span := 1 << len(sparse_table) - 1) < len(values):
        previous_level = sparse_table[-1]
        sparse_table.append(
            np.concatenate(
                [
                    previous_level[:span],
                    np.minimum(previous_level[span:], previous_level[:-span]),
                ]
            )
        )
    indices = np.arange(-1, len(values) - 1)
    for level in reversed(range(len(sparse_table))):
        indices -= (sparse_table[level].take(indices, mode="clip") >= values) * (
            1 << level
        )
    return indices.clip(min=-1)


def next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value after each element, or -1 if there is none."""
    reversed_indices = previous_smaller(values[::-1].copy())[::-1]
    return np.where(reversed_indices < 0, -1, len(values) - 1 - reversed_indices)


def _common_prefix_lengths(
    suffixes: np.ndarray, neighbour_indices: np.ndarray
) -> np.ndarray:
    mismatches = suffixes != suffixes.take(neighbour_indices, axis=0)
    first_mismatch = mismatches.argmax(axis=1)
    is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
    return np.where(is_full_match, suffixes.shape[1], first_mismatch) * (
        neighbour_indices >= 0
    )
