"""Word shingle sets for measuring document similarity."""

from __future__ import annotations

import numpy as np

from galebook.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    find_nonzero_runs,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
)
from galebook.llm.corpus import WHITE_SPACE

_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


def shingle_sets(texts: RaggedArray, words: int) -> RaggedArray:
    """Return each text's distinct shingles of ``words`` consecutive words, as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words yields a
    single shingle, and a text with no words yields none.
    """
    lowercased = texts.values.tobytes().lower()
    starts, lengths = find_nonzero_runs(
        RaggedArray(
            np.frombuffer(lowercased.translate(_IS_WORD_BYTE), np.uint8), texts.offsets
        )
    )
    word_hashes = np.append(
        span_hashes(np.frombuffer(lowercased, np.uint8), starts.values, lengths),
        np.uint64(0),
    )

    shingle_counts = np.maximum(starts.lengths - words + 1, starts.lengths > 0)
    shingle_starts = concat_ranges(starts.offsets[:-1], shingle_counts)
    text_ends = np.repeat(starts.offsets[1:], shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(words):
        shingles = (
            shingles * GOLDEN_RATIO_64
            + word_hashes[
                np.where(
                    shingle_starts + offset < text_ends, shingle_starts + offset, -1
                )
            ]
        )
    return _deduplicate_within_rows(
        RaggedArray(mix64(shingles), lengths_to_offsets(shingle_counts))
    )


def _deduplicate_within_rows(rows: RaggedArray) -> RaggedArray:
    for row in rows:
        row.sort()
    is_first_occurrence = np.concatenate(
        [[True], rows.values[1:] != rows.values[:-1], [True]]
    )
    is_first_occurrence[rows.offsets] = True
    is_first_occurrence = is_first_occurrence[: len(rows.values)]
    return RaggedArray(
        rows.values[is_first_occurrence],
        lengths_to_offsets(rows.sums(is_first_occurrence)),
    )
