"""Vectorised range median queries on an array, used within each task for rolling medians of dense series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def kth_smallest(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the value at the given 0-based rank in each range ``values[start:stop]``. NaN sorts last.

    This is a wavelet matrix search. Each step stably partitions the values into a lower and an upper
    half, then maps every range to the half that contains its rank.
    """
    unique_values, codes = np.unique(values, return_inverse=True)
    codes, starts, stops, ranks = (
        a.astype(np.int32) for a in (codes, *np.broadcast_arrays(starts, stops, ranks))
    )
    lower_cumsum = np.zeros(len(codes) + 1, np.int32)
    for bit in reversed(range((len(unique_values) - 1).bit_length())):
        lower_mask = codes & (1 << bit) == 0
        np.cumsum(lower_mask, out=lower_cumsum[1:])
        lower_starts = lower_cumsum[starts]
        lower_stops = lower_cumsum[stops]
        in_lower = ranks < lower_stops - lower_starts
        ranks = np.where(in_lower, ranks, ranks - (lower_stops - lower_starts))
        starts = np.where(
            in_lower, lower_starts, lower_cumsum[-1] + starts - lower_starts
        )
        stops = np.where(in_lower, lower_stops, lower_cumsum[-1] + stops - lower_stops)
        codes = np.concatenate(
            [codes.compress(lower_mask), codes.compress(~lower_mask)]
        )
    return unique_values[codes[starts]]


def append_medians(
    frames: pa.Table,
    values: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    counts: np.ndarray,
    rank_offset: int = 0,
) -> pa.Table:
    """Append ``value_count`` and ``median`` columns to ``frames``.

    ``counts`` is the number of values per frame, including the ``rank_offset`` smallest, which ``values`` omits.
    """
    non_empty = counts > 0
    middle_ranks = (
        np.stack([counts[non_empty] - 1, counts[non_empty]]) // 2 - rank_offset
    )
    medians = np.zeros(len(counts))
    medians[non_empty] = np.sum(
        kth_smallest(values, starts[non_empty], stops[non_empty], middle_ranks) / 2,
        axis=0,
    )
    return frames.append_column("value_count", [counts]).append_column(
        "median", pa.array(medians, mask=~non_empty)
    )
