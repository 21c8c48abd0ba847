"""Winnowing anchors that co-locate identical text windows (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the minimum hash of its half-length substrings. It depends only on the window's
bytes, and adjacent windows usually share an anchor, so they can be shuffled together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from galebook.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

MAX_WIDTH = 32
# Number of windows hashed per batch, chosen to keep the working set in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows: run ``i`` has ``widths[i]`` windows from ``starts[i]``, sharing ``anchors[i]``."""

    starts: np.ndarray
    widths: np.ndarray
    anchors: np.ndarray

    @classmethod
    def join(cls, parts: list[WindowRuns]) -> WindowRuns:
        """Concatenate the runs of all ``parts``."""
        return cls(
            np.concatenate([np.empty(0, np.int64), *(part.starts for part in parts)]),
            np.concatenate([np.empty(0, np.int64), *(part.widths for part in parts)]),
            np.concatenate([np.empty(0, np.uint64), *(part.anchors for part in parts)]),
        )

    def __getitem__(self, index: np.ndarray) -> WindowRuns:
        return WindowRuns(self.starts[index], self.widths[index], self.anchors[index])

    def windows(self) -> np.ndarray:
        """Return the start offset of every window, in run order."""
        return concat_ranges(self.starts, self.widths)

    def text(self, data: np.ndarray, length: int) -> RaggedArray:
        """Return the bytes covered by each run, given windows of ``length`` bytes."""
        sizes = self.widths + length - 1
        max_size = sizes.max(initial=1)
        rows = sliding_window_view(
            np.concatenate([data, np.zeros(max_size, np.uint8)]), max_size
        )[self.starts]
        return RaggedArray(
            rows[np.arange(max_size) < sizes[:, None]], lengths_to_offsets(sizes)
        )


def find_anchored_runs(texts: RaggedArray, length: int) -> WindowRuns:
    """Group all ``length``-byte windows that lie within a single text into runs of at most ``MAX_WIDTH``."""
    kgram_length = (length + 1) // 2
    # Runs also end at the start of each text, and where windows begin to extend past its end.
    text_boundaries = np.sort(
        np.concatenate([texts.offsets, texts.offsets - length + 1])
    )
    parts = []
    for start in range(0, len(texts.values) - length + 1, _WINDOWS_PER_STEP):
        hashes = window_hashes(
            texts.values[start : start + _WINDOWS_PER_STEP + length - 1], kgram_length
        )
        min_hashes = _sliding_reduce(hashes, length - kgram_length + 1, np.minimum)
        is_split = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
        is_split[
            text_boundaries[
                slice(*text_boundaries.searchsorted([start, start + len(min_hashes)]))
            ]
            - start
        ] = True
        boundaries = np.flatnonzero(is_split)
        parts.append(
            WindowRuns(
                start + boundaries[:-1],
                np.diff(boundaries),
                mix64(min_hashes[boundaries[:-1]]),
            )
        )
    runs = WindowRuns.join(parts)
    text_ends = texts.offsets[texts.offsets.searchsorted(runs.starts, "right")]
    return _split_wide_runs(runs[runs.starts + length <= text_ends])


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``length`` bytes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left << 23 | left >> 41) + right) * GOLDEN_RATIO_64

    return _sliding_reduce(data.astype(np.uint64), length, combine_hashes)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _split_wide_runs(runs: WindowRuns) -> WindowRuns:
    part_counts = (runs.widths + MAX_WIDTH - 1) // MAX_WIDTH
    offsets = concat_ranges(0, part_counts) * MAX_WIDTH
    parts = runs[np.repeat(np.arange(len(part_counts)), part_counts)]
    return WindowRuns(
        parts.starts + offsets,
        np.minimum(parts.widths - offsets, MAX_WIDTH),
        parts.anchors,
    )
