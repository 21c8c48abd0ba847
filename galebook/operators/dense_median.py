"""Exact rolling median for series whose window frames may contain any number of rows.

A Spark window evaluates every frame from scratch, which is quadratic for dense series. Here Spark
partitions and sorts the data, and NumPy evaluates all frames of a work unit at logarithmic cost per row.

A work unit is normally one time chunk plus its overlap rows. A chunk with more than ``max_rows`` rows
is *oversized* and is split further by ``crowded_median``, so that no task ever holds more
than about ``max_rows`` values, even if one frame contains far more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galebook.functions.calendar import DAY, MICROSECOND, SIX_HOURS
from galebook.functions.parsing import finite
from galebook.operators.crowded_median import medians_by_tile
from galebook.operators.frames import Frame, overlapping_chunks
from galebook.operators.joins import Lookup, join_lookup
from galebook.operators.range_ranks import append_medians
from galebook.workspace import checkpoint

MAX_ROWS = 2_000_000


def with_dense_median(
    df: DataFrame,
    time_col: str,
    value_col: str,
    *,
    keys: Sequence[str] = (),
    span: timedelta = SIX_HOURS,
    chunk: timedelta = 2 * DAY,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Add ``value_count`` and ``median`` of the finite values in ``(t - span, t]``, partitioned by ``keys``.

    Rows with equal timestamps share a frame. Even counts average the middle two. Null-timestamp rows are dropped.
    """
    df = checkpoint(df)
    chunked_df = overlapping_chunks(
        df, time_col, [Frame.trailing(span)], chunk
    ).withColumns(
        {
            "_value": finite(value_col).cast("double"),
            "_piece": F.struct(*keys, "_chunk"),
        }
    )
    span_micros = span // MICROSECOND
    oversized = checkpoint(
        chunked_df.groupBy(*keys, "_chunk")
        .count()
        .filter(F.col("count") > max_rows)
        .drop("count")
    )
    if oversized.isEmpty():
        return _medians_by_chunk(chunked_df, df.schema, keys, span_micros)
    lookup = Lookup(oversized, oversized.columns)
    regular_df = lookup.join(chunked_df, "left_anti")
    oversized_df = lookup.join(chunked_df, "left_semi")
    medians = medians_by_tile(
        oversized_df, span_micros, block_size=max(1, max_rows // 8)
    )
    medians = medians.select("_piece.*", "_micros", "value_count", "median")
    oversized_result = join_lookup(
        oversized_df.filter("_own"), medians, [*keys, "_chunk", "_micros"]
    )
    regular_result = _medians_by_chunk(regular_df, df.schema, keys, span_micros)
    return regular_result.unionByName(oversized_result.select(*regular_result.columns))


def _medians_by_chunk(
    chunked_df: DataFrame, schema: StructType, keys: Sequence[str], span: int
) -> DataFrame:
    """Return the original rows with their rolling medians, processing each chunk in a single task."""
    time_delta = F.col("_micros") - F.lag("_micros").over(
        Window.partitionBy(*keys, "_chunk").orderBy("_micros")
    )
    ordered = chunked_df.select(
        *schema.names, "_value", "_own", time_delta.alias("_step")
    )
    output_schema = (
        StructType(list(schema)).add("value_count", "long").add("median", "double")
    )
    return ordered.mapInArrow(partial(_compute_batch_medians, span=span), output_schema)


def _compute_batch_medians(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Yield medians for all complete chunks after each batch. A null ``_step`` marks the start of a chunk."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        chunk_starts = np.flatnonzero(batch["_step"].is_null())
        if len(chunk_starts):
            yield from _compute_chunk_medians(
                [*buffer, batch.slice(0, chunk_starts[-1])], span
            )
            buffer, batch = [], batch.slice(chunk_starts[-1])
        buffer.append(batch)
    yield from _compute_chunk_medians(buffer, span)


def _compute_chunk_medians(
    batches: list[pa.RecordBatch], span: int
) -> list[pa.RecordBatch]:
    if not sum(map(len, batches)):
        return []
    table = pa.Table.from_batches(batches)
    # Separate chunks by a full span so that they share one timeline without frames crossing chunk boundaries.
    timeline = np.cumsum(table["_step"].fill_null(span).to_numpy())
    end_times = timeline[table["_own"].to_numpy()]
    starts = np.searchsorted(timeline, end_times - span, "right")
    stops = np.searchsorted(timeline, end_times, "right")
    values = table["_value"].to_numpy()
    prefix_counts = np.concatenate([[0], np.cumsum(~np.isnan(values))])
    output_rows = table.filter(table["_own"]).drop_columns(["_value", "_own", "_step"])
    return append_medians(
        output_rows, values, starts, stops, prefix_counts[stops] - prefix_counts[starts]
    ).to_batches()
