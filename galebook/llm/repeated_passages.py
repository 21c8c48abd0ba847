"""Exact substring deduplication: remove passages found in an earlier document, using longest previous factors.

The suffix array of a whole corpus would not fit on one machine, but a match of ``length`` bytes only occurs
between suffixes that share their first ``length`` bytes, their *window*. The array is therefore partitioned:

1. Count the anchors of all windows. A window whose anchor occurs only once cannot be a duplicate.
2. Shuffle the remaining windows into buckets by anchor, then sort each bucket's suffixes and compute their
   longest previous factors. Hashes are used only for partitioning; every match is verified on the bytes.
3. In each block, remove the windows whose longest previous factor is at least ``length``.

Two measures limit bucket skew: each block sends only the earliest of any identical window runs, and
windows with a hot anchor are partitioned individually, by the hash of their full contents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from galebook.llm.anchors import WindowRuns, find_anchored_runs
from galebook.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    find_nonzero_runs,
    lengths_to_offsets,
    concat_ranges,
    run_boundaries,
    slice_by_size,
    span_hashes,
)
from galebook.llm.blocks import (
    Block,
    BlockedCorpus,
    Fields,
    lookup_frequency_classes,
    frequency_class,
)
from galebook.llm.corpus import select_id_and_text, read_documents
from galebook.llm.suffixes import longest_previous_factors

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 10_000
SUFFIXES_PER_ARRAY = 4096

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = MIN_LENGTH,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (end
    exclusive) and the ``kept`` bytes, which may start or end mid-character. Substrings are matched against
    the original input and never span documents; repeats confined to one document are not removed.
    ``crowded_anchor`` (the hot anchor threshold) and ``block_bytes`` control how the work is partitioned
    and do not affect the result.

    Null texts are treated as empty. Ids are integers, and null ids sort last. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Other columns are ignored, texts
    are never truncated, and empty input returns an empty result.
    """
    if length < 1:
        raise ValueError("A passage has at least one byte")
    corpus = BlockedCorpus.store(
        select_id_and_text(docs, id_column, text_column), block_bytes
    )
    counted_corpus = corpus.count(
        lambda block: find_anchored_runs(block.texts, length).anchors
    )
    matched_corpus = counted_corpus.ask(
        lambda block: _CandidateWindows(block, length, crowded_anchor).question(),
        {"documents": np.int64, "widths": np.uint8, "text": np.uint8},
        partial(_find_earlier_matches, length=length),
    )
    return matched_corpus.map(
        lambda block: _remove_repeated_windows(
            block, _CandidateWindows(block, length, crowded_anchor).repeated(), length
        ),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _DuplicateRuns:
    """Duplicate runs that skip the shuffle, their ``originals``, and whether those are in an ``earlier`` document."""

    stretches: WindowRuns
    originals: WindowRuns
    earlier: np.ndarray


class _CandidateWindows:
    """The windows of a block whose anchor occurs more than once in the corpus."""

    def __init__(self, block: Block, length: int, crowded_anchor: int) -> None:
        self._block = block
        self._length = length
        self._ids = block.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self._copies: list[_DuplicateRuns] = []

        runs = find_anchored_runs(block.texts, length)
        frequency_classes = lookup_frequency_classes(runs.anchors, block.replies[0])
        is_hot = frequency_classes > frequency_class(crowded_anchor)
        regular_runs = self._originals(runs[(frequency_classes > 0) & ~is_hot])
        request_runs = WindowRuns.join(
            [regular_runs, *self._one_by_one(self._originals(runs[is_hot]))]
        )
        self._sent = request_runs[request_runs.anchors.argsort(kind="stable")]

    def question(self) -> tuple[np.ndarray, Fields]:
        """Build the partition keys and payload for the runs sent to the buckets."""
        runs = self._sent
        text = runs.text(self._block.texts.values, self._length)
        return runs.anchors, {
            "documents": self._documents(runs),
            "widths": runs.widths.astype(np.uint8),
            "text": text,
        }

    def repeated(self) -> np.ndarray:
        """Return a mask of the block positions that start a window also found in an earlier document."""
        is_repeated = np.zeros(len(self._block.texts.values), bool)
        match_bits = np.repeat(
            self._block.replies[1].view(np.uint32), self._sent.widths
        )
        is_repeated[self._sent.windows()] = (
            match_bits >> concat_ranges(0, self._sent.widths) & 1
        )
        for duplicates in reversed(self._copies):
            has_earlier_original = np.repeat(
                duplicates.earlier, duplicates.stretches.widths
            )
            is_repeated[duplicates.stretches.windows()] = (
                has_earlier_original | is_repeated[duplicates.originals.windows()]
            )
        return is_repeated

    def _documents(self, runs: WindowRuns) -> np.ndarray:
        return self._ids[
            self._block.texts.offsets.searchsorted(runs.starts, "right") - 1
        ]

    def _originals(self, runs: WindowRuns) -> WindowRuns:
        """Deduplicate runs, keeping the one from the earliest document and recording the rest in ``_copies``."""
        runs = runs[self._documents(runs).argsort(kind="stable")]
        text = runs.text(self._block.texts.values, self._length).to_arrow()
        text_codes = text.dictionary_encode().indices.to_numpy()
        first_indices = np.unique(text_codes, return_index=True)[1]
        is_duplicate = first_indices[text_codes] != np.arange(len(text_codes))
        duplicates = runs[is_duplicate]
        originals = runs[first_indices[text_codes[is_duplicate]]]
        self._copies.append(
            _DuplicateRuns(
                duplicates,
                originals,
                self._documents(originals) < self._documents(duplicates),
            )
        )
        return runs[first_indices]

    def _one_by_one(self, runs: WindowRuns) -> list[WindowRuns]:
        """Split ``runs`` into distinct single windows, each keyed by the hash of its full contents."""
        starts = runs.windows()
        windows = self._originals(
            WindowRuns(starts, np.ones_like(starts), np.zeros(len(starts), np.uint64))
        )
        batches = [
            windows[batch_slice]
            for batch_slice in slice_by_size(windows.widths * self._length, BLOCK_BYTES)
        ]
        data = self._block.texts.values
        return [
            WindowRuns(
                batch.starts,
                batch.widths,
                span_hashes(data, batch.starts, batch.widths * self._length),
            )
            for batch in batches
        ]


def _find_earlier_matches(
    keys: np.ndarray,
    documents: np.ndarray,
    widths: np.ndarray,
    text: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a bitmask per run in a bucket, marking windows whose longest previous factor is at least ``length``."""
    widths = widths.astype(np.int64)
    starts = lengths_to_offsets(widths + length - 1)
    order = keys.argsort()
    runs_by_anchor = RaggedArray(order, run_boundaries(keys[order]))
    match_bits = np.zeros(len(keys), np.uint32)
    for anchor_slice in slice_by_size(
        runs_by_anchor.sums(widths[order]), SUFFIXES_PER_ARRAY
    ):
        run_indices = order[
            runs_by_anchor.offsets[anchor_slice.start] : runs_by_anchor.offsets[
                anchor_slice.stop
            ]
        ]
        window_counts = widths[run_indices]
        doc_ids = np.repeat(documents[run_indices], window_counts)
        factors = longest_previous_factors(
            text, concat_ranges(starts[run_indices], window_counts), doc_ids, length
        )
        match_bits[run_indices] = np.add.reduceat(
            (factors >= length) << concat_ranges(0, window_counts),
            lengths_to_offsets(window_counts)[:-1],
        )
    return match_bits


def _remove_repeated_windows(
    block: Block, is_repeated: np.ndarray, length: int
) -> dict[str, object]:
    """Remove the windows starting at the positions flagged in ``is_repeated`` and return the block's result columns."""
    removal_mask, covered_length = is_repeated, 1
    while covered_length < length:
        step = min(covered_length, length - covered_length)
        removal_mask[step:] |= removal_mask[:-step].copy()
        covered_length += step
    starts, span_lengths = find_nonzero_runs(
        RaggedArray(removal_mask, block.texts.offsets)
    )
    relative_starts = starts.values - np.repeat(
        block.texts.offsets[:-1], starts.lengths
    )
    spans = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + span_lengths], ["start", "end"]
    )
    deduplicated_texts = RaggedArray(
        block.texts.values[~removal_mask],
        lengths_to_offsets(block.texts.lengths - starts.sums(span_lengths)),
    )
    return {
        "doc_id": block.ids,
        "n_bytes": block.texts.lengths,
        "removed": pa.ListArray.from_arrays(starts.offsets, spans),
        "kept": deduplicated_texts.to_arrow(),
    }


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50+ bytes of an earlier one, with a digest of the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
