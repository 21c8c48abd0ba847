"""Exact rolling median for time chunks that are too large for one task.

The values of a chunk are indexed in time order and split into blocks. A *tile* is a run of window frames
with the same start block and the same end block. All of them contain the blocks in between, the *core*,
so a task needs only the two boundary blocks and the core values near the median. Values and frames are
shuffled as arrays of bounded length, which is far cheaper than one row each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galebook.operators.range_ranks import append_medians
from galebook.operators.ranges import expand_range
from galebook.operators.series import ChunkedSeries
from galebook.workspace import checkpoint


def medians_by_tile(chunked_df: DataFrame, span: int, block_size: int) -> DataFrame:
    """Compute ``value_count`` and ``median`` at each distinct timestamp of the chunks in ``chunked_df``.

    Each row has a chunk key ``_piece``, a timestamp ``_micros``, a ``_value``, and an ``_own`` flag that is
    false for rows replicated from a neighbouring chunk. ``span`` is in microseconds.
    """
    cells = checkpoint(_pack_values_into_cells(chunked_df, block_size))
    frames = checkpoint(_group_frames_by_tile(chunked_df, span, block_size))
    tiles = checkpoint(frames.drop("_frames"))

    boundary_blocks = tiles.withColumn(
        "_block", F.explode(F.array_distinct(F.array("_tile.head", "_tile.tail")))
    )
    boundary_cells = cells.join(boundary_blocks, ["_block", "_piece"]).select(
        "_piece", "_tile", "_values"
    )
    inputs = frames.unionByName(boundary_cells, allowMissingColumns=True).unionByName(
        _median_candidate_cells(cells, tiles, block_size), allowMissingColumns=True
    )
    schema = (
        inputs.select("_piece")
        .schema.add("_micros", "long")
        .add("value_count", "long")
        .add("median", "double")
    )
    return inputs.groupBy("_piece", "_tile").applyInArrow(_compute_tile_medians, schema)


def _pack_values_into_cells(chunked_df: DataFrame, block_size: int) -> DataFrame:
    """Collect non-null values and their time-order indices into one ``_values`` array per block and band.

    A ``_block`` is a bucket of ``block_size`` values in time order; a ``_band`` is the same in value order.
    """
    values = chunked_df.filter("_value IS NOT NULL").select(
        "_piece", "_micros", "_value", F.xxhash64("*").alias("_tie")
    )
    indexed = ChunkedSeries.by_rank(values, ["_piece"], ["_micros", "_tie"]).scan()
    indexed = indexed.selectExpr("_piece", "_value AS value", "position - 1 AS index")
    ranked = ChunkedSeries.by_rank(indexed, ["_piece"], ["value", "index"]).scan()
    block = F.expr(f"index div {block_size} AS _block")
    band = F.expr(f"position div {block_size} AS _band")
    return ranked.groupBy(block, band, "_piece").agg(
        F.collect_list(F.struct("index", "value")).alias("_values")
    )


def _group_frames_by_tile(
    chunked_df: DataFrame, span: int, block_size: int
) -> DataFrame:
    """Return one row per ``_tile`` with its ``_frames``, each a timestamp and a value index range ``[start, stop)``."""
    events = chunked_df.selectExpr(
        "_piece",
        f"stack(2, _micros, _own, _value, NULL, _micros + {span}, false, NULL, _value)"
        " AS (_micros, _own, entering, leaving)",
    )
    event_counts = events.groupBy("_piece", "_micros").agg(
        F.max("_own").alias("_own"),
        F.count("entering").alias("entered"),
        F.count("leaving").alias("expired"),
    )
    scanned = ChunkedSeries.by_rank(event_counts, ["_piece"], ["_micros"]).scan(
        sums=["entered", "expired"]
    )
    # Timestamps with only nulls add frames but no values. The ``part`` field caps the number of frames per tile.
    tile_sql = (
        f"struct(running_expired div {block_size} AS head, running_entered div {block_size} AS tail,"
        f" position div {2 * block_size} AS part)"
    )
    frame = F.expr("struct(_micros, running_expired AS start, running_entered AS stop)")
    tiles = scanned.filter("_own").groupBy("_piece", F.expr(tile_sql).alias("_tile"))
    return tiles.agg(F.collect_list(frame).alias("_frames"))


def _median_candidate_cells(
    cells: DataFrame, tiles: DataFrame, block_size: int
) -> DataFrame:
    """Return the cells in each tile's core that may contain the median of one of its frames.

    The boundary blocks can shift the median at most ``block_size`` ranks from the core's median, so
    bands further away are only counted: ``_below`` is the number of core values in lower bands.
    """
    tile_window = Window.partitionBy("_piece", "_tile")
    running_size = F.sum("size").over(tile_window.orderBy("_band"))
    core_size = F.sum("size").over(tile_window)
    rank_cols = {
        "_below": running_size - F.col("size"),
        "_above": core_size - running_size,
        "core": core_size,
    }
    bands = _core_band_sizes(cells, tiles).withColumns(rank_cols)
    candidate_bands = bands.filter(
        f"greatest(_below, _above) <= core / 2 + {block_size}"
    )
    # Most tiles need the same few bands. Adding the block to the join key avoids shuffle skew.
    candidate_keys = expand_range(
        candidate_bands, F.col("_tile.head") + 1, F.col("_tile.tail"), "_block"
    ).hint("merge")
    return cells.join(candidate_keys, ["_block", "_band", "_piece"]).select(
        "_piece", "_tile", "_values", "_below"
    )


def _core_band_sizes(cells: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute each band's ``size`` per core: its count after the head block minus its count from the tail block on."""
    desc_window = Window.partitionBy("_piece", "_band").orderBy(F.desc("_block"))
    counts = cells.selectExpr(
        "_piece", "_band", "_block", "size(_values) AS count"
    ).withColumns(
        {
            "remaining": F.sum("count").over(desc_window),
            "block_before": F.lead("_block", default=-1).over(desc_window),
        }
    )
    suffix_sums = expand_range(
        counts, F.col("block_before") + 1, F.col("_block") + 1, "border"
    )
    core_bounds = tiles.filter("_tile.head + 1 < _tile.tail").selectExpr(
        "*", "stack(2, _tile.head + 1, 1, _tile.tail, -1) AS (border, sign)"
    )
    return (
        core_bounds.join(suffix_sums.hint("merge"), ["border", "_piece"])
        .groupBy("_piece", "_tile", "_band")
        .agg(F.expr("sum(sign * remaining) AS size"))
        .filter("size > 0")
    )


def _compute_tile_medians(tile: pa.Table) -> pa.Table:
    frames = _flatten_to_table(tile["_frames"]).sort_by("_micros")
    boundary_rows = _flatten_to_table(
        tile["_values"].filter(tile["_below"].is_null())
    ).sort_by("index")
    core_rows = _flatten_to_table(tile["_values"].filter(tile["_below"].is_valid()))
    index = boundary_rows["index"].to_numpy()
    values = boundary_rows["value"].to_numpy()
    bounds = frames["start"].to_numpy(), frames["stop"].to_numpy()
    starts, stops = (np.searchsorted(index, bound) for bound in bounds)
    count_below = 0
    if len(core_rows):
        # Insert the core values between the two boundary blocks so that every frame includes them.
        head_size = np.count_nonzero(index - index[0] == np.arange(len(index)))
        values = np.insert(values, head_size, core_rows["value"].to_numpy())
        stops = stops + len(core_rows)
        count_below = tile["_below"].drop_null().to_numpy().min()
    frame_keys = pa.table(
        {
            "_piece": pa.repeat(tile["_piece"][0], len(frames)),
            "_micros": frames["_micros"],
        }
    )
    return append_medians(
        frame_keys, values, starts, stops, bounds[1] - bounds[0], count_below
    )


def _flatten_to_table(lists: pa.ChunkedArray) -> pa.Table:
    return pa.Table.from_struct_array(lists.combine_chunks().flatten())
