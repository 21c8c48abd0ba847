"""Express point-in-range joins as equi-joins using dyadic intervals (blocks).

Block ``b`` at level ``k`` covers the integers in ``[b * 2**k, (b + 1) * 2**k)``. Every range is a
disjoint union of at most two blocks per level, and every point belongs to one block per level.
A range therefore needs only a few dozen rows in the join, whether it spans an hour or a century.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Enough levels for ranges of 2**33 points, which exceeds the number of minutes in 10,000 years.
TOP_LEVEL = 32
PIECE_SIZE = 4096


def split_into_blocks(ranges_df: DataFrame, start_col: str, stop_col: str) -> DataFrame:
    """Decompose each range ``[start_col, stop_col)`` into one row per block, adding ``level`` and ``block``."""
    levels_df = ranges_df.filter(F.col(stop_col) > F.col(start_col)).selectExpr(
        "*", f"explode(sequence(0, length(bin({stop_col} - {start_col})) - 1)) AS level"
    )
    bounds_df = levels_df.selectExpr(
        "*",
        f"shiftright({start_col} - 1, level) + 1 AS _first",
        f"shiftright({stop_col}, level) - 1 AS _last",
    ).filter("_first <= _last")
    # Sibling pairs inside the range are covered at a higher level. Only the first and last block can be unpaired.
    edges_sql = (
        "array(if(_first % 2 != 0, _first, NULL), if(_last % 2 = 0, _last, NULL))"
    )
    return (
        bounds_df.selectExpr("*", f"explode({edges_sql}) AS block")
        .filter("block IS NOT NULL")
        .drop("_first", "_last")
    )


def with_enclosing_blocks(points_df: DataFrame, point_col: str) -> DataFrame:
    """Return one row per block that contains ``point_col``, adding ``level`` and ``block``."""
    levels_df = points_df.selectExpr("*", f"explode(sequence(0, {TOP_LEVEL})) AS level")
    return levels_df.selectExpr("*", f"shiftright({point_col}, level) AS block")


def explode_blocks(blocks_df: DataFrame, output_col: str) -> DataFrame:
    """Explode each block into one row per point, stored in ``output_col``."""
    return expand_range(
        blocks_df,
        F.expr("shiftleft(block, level)"),
        F.expr("shiftleft(block + 1, level)"),
        output_col,
    )


def expand_range(
    df: DataFrame, start: Column, stop: Column, output_col: str
) -> DataFrame:
    """Return one row per integer in ``[start, stop)``. Long ranges are exploded in pieces to bound memory use."""
    ranges_df = df.withColumns({"_range_first": start, "_range_last": stop - 1}).filter(
        "_range_first <= _range_last"
    )
    pieces_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence(_range_first, _range_last, {PIECE_SIZE})) AS _piece_first",
    )
    explode_sql = f"explode(sequence(_piece_first, least(_piece_first + {PIECE_SIZE - 1}, _range_last))) AS {output_col}"
    return pieces_df.selectExpr("*", explode_sql).drop(
        "_range_first", "_range_last", "_piece_first"
    )
