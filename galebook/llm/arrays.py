"""Vectorised NumPy helpers for processing batches of texts within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from galebook.functions.parsing import as_column

BLOCK_BYTES = 4 << 20
ARROW_BATCH_BYTES = 8_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Read a string or binary column as values of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets_buffer = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def sums(self, weights: np.ndarray, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def find_nonzero_runs(labels: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the starts (grouped by row) and lengths of runs of equal non-zero labels. Runs never span rows."""
    is_boundary = np.ones(len(labels.values) + 1, bool)
    np.not_equal(labels.values[1:], labels.values[:-1], out=is_boundary[1:-1])
    is_boundary[labels.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels.values[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return (
        RaggedArray(starts, np.searchsorted(starts, labels.offsets)),
        boundaries[nonzero_runs + 1] - starts,
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span in ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    counts = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, counts) << 3
    words = word_view[np.repeat(starts, counts) + byte_offsets]
    remaining = (np.repeat(lengths, counts) - byte_offsets).astype(np.uint64)
    words <<= (8 - np.minimum(remaining, 8)) << 3
    return RaggedArray(words, lengths_to_offsets(counts)).sums(
        mix64(mix64(words) + remaining * GOLDEN_RATIO_64), np.uint64
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few MB unless a size is already configured, as both the JVM and Python buffer them."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def make_block_udf(
    func: Callable[[RaggedArray], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or binary column in blocks of about ``block_bytes``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in slice_by_size(
                pc.binary_length(batch).fill_null(0).to_numpy(), block_bytes
            ):
                yield func(RaggedArray.from_arrow(batch[block]))
            # Python workers are reused across UDFs and would otherwise retain each UDF's peak memory.
            pa.default_memory_pool().release_unused()

    def apply_udf(column: Column | str) -> Column:
        limit_arrow_batches(SparkSession.active())
        # Spark fails on a Python UDF whose argument contains nested lambdas, as the redaction expression does.
        # Referencing the column twice prevents Spark from inlining its expression into the argument.
        udf_input = F.when(F.isnotnull(column), as_column(column))
        # Mark the UDF nondeterministic so Spark doesn't inline it into every filter and column that uses the result.
        return F.arrow_udf(process_batches, return_type).asNondeterministic()(udf_input)

    return apply_udf
