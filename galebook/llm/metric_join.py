"""Recursive similarity join over regions of shingle sets, with one Spark job per recursion level.

Each region is partitioned into tiles of bounded size. If its residents fit in one tile, they are
replicated to every tile and each tile finishes the recursion locally. Otherwise the region's pivots are
replicated, and the resulting Voronoi cells become the regions of the next level. A task holds at most
one tile in memory.

Pivots cannot separate residents that are roughly equidistant. A cell that retains most of its parent
region's residents is therefore hash-partitioned instead, which keeps the recursion depth logarithmic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from galebook.llm.arrays import RaggedArray
from galebook.llm.corpus import checkpoint_and_clean_shuffle
from galebook.llm.voronoi import PIVOTS, LinkRule, Region, join_region, split_region
from galebook.operators.joins import Lookup

SHINGLES_PER_TILE = 500_000
# Fixed per-member overhead, in shingles. It also bounds the number of pairs in a tile of small sets.
_SHINGLES_PER_MEMBER = 2000
_ROWS_PER_BATCH = 50_000

# A row with a null cell represents an edge between its node and its group.
_NUMBERS = ("region", "cell", "node", "group", "size", "parent_load")
_TILE_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(_NUMBERS, pa.int64()) | {"resident": pa.bool_()}
)


class _Member(NamedTuple):
    region: int
    tile: int
    load: int
    whole: bool
    in_row: bool
    node: int
    group: int
    resident: bool
    shingles: np.ndarray


def join_regions(
    members: DataFrame,
    shingle_sets: DataFrame,
    rule: LinkRule,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect every resident to each similar member of its region.

    ``members`` has ``region``, ``node``, ``resident`` and the ``size`` of the node's set. ``shingle_sets`` has
    one row per ``node``, with its ``shingles`` as packed 64-bit hashes in ascending order.
    """
    join_fn = partial(_join_tiles, rule=rule)
    members = checkpoint_and_clean_shuffle(members).withColumns(
        {"group": F.col("node"), "parent_load": F.lit(None).cast("long")}
    )
    shingle_sets = shingle_sets.select("node", "shingles")
    edges = []
    while True:
        tiles = _assign_tiles(members, shingles_per_tile).join(
            shingle_sets.hint("merge"), "node"
        )
        sorted_tiles = tiles.repartition("region", "tile").sortWithinPartitions(
            "region", "tile", "node"
        )
        results = checkpoint_and_clean_shuffle(
            sorted_tiles.select(*_Member._fields).mapInArrow(
                join_fn, from_arrow_schema(_TILE_RESULT_SCHEMA)
            )
        )
        edges.append(results.where("cell IS NULL").select("node", "group"))
        members = (
            results.where("cell IS NOT NULL")
            .withColumn("region", F.xxhash64("region", "cell"))
            .drop("cell")
        )
        if members.isEmpty():
            return reduce(DataFrame.union, edges).toDF("a", "b")
        shingle_sets = checkpoint_and_clean_shuffle(
            Lookup(
                members.select("node").distinct(), ["node"], rows_per_shard=None
            ).join(shingle_sets, "left_semi")
        )


def _assign_tiles(members: DataFrame, shingles_per_tile: int) -> DataFrame:
    """Assign the members of each unresolved region to a grid of tiles.

    Each member is replicated across one grid column. If the region is joined in full at this level
    (``whole``), each resident is also replicated across one row, so it shares a tile with every member.
    Otherwise the grid has a single row, and only the pivots are replicated across it.
    """
    weight_expr = f"size + {_SHINGLES_PER_MEMBER}"
    hash_expr = "xxhash64(region, node)"
    pivot_exprs = (
        f"min_by(node, if(resident AND pmod({hash_expr}, {PIVOTS}) = {slot}, {hash_expr}, NULL))"
        for slot in range(PIVOTS)
    )
    region_stats = members.groupBy("region").agg(
        F.expr(f"array_compact(array({', '.join(pivot_exprs)})) AS pivots"),
        F.expr("min(group) < max(group) AS mixed"),
        F.expr("count_if(resident) AS residents"),
        F.expr(f"sum(if(resident, {weight_expr}, 0)) AS load"),
        F.expr(f"ceil(sum({weight_expr}) / {shingles_per_tile}) AS columns"),
        F.max("parent_load").alias("parent_load"),
    )
    grids = region_stats.where("mixed AND residents > 0").selectExpr(
        "region",
        "load",
        "columns",
        f"load <= {shingles_per_tile} OR residents <= {PIVOTS} OR (2 * load > parent_load) IS TRUE AS whole",
        f"if(whole, ceil(load / {shingles_per_tile}), 1) AS rows",
        "if(whole, NULL, pivots) AS pivots",
    )
    in_row = F.expr("if(whole, resident, array_contains(pivots, node))")
    grid_members = Lookup(grids, ["region"]).join(members).withColumn("in_row", in_row)
    row_index = "pmod(hash(node), rows)"
    row_tiles = f"sequence({row_index} * columns, ({row_index} + 1) * columns - 1)"
    column_tiles = (
        "sequence(pmod(xxhash64(node), columns), rows * columns - 1, columns)"
    )
    tiles = grid_members.withColumn(
        "tile",
        F.expr(
            f"explode(if(in_row, array_union({row_tiles}, {column_tiles}), {column_tiles}))"
        ),
    )
    return tiles.withColumn(
        "resident", F.expr(f"resident AND tile div columns = {row_index}")
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], rule: LinkRule
) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for _, tile in groupby(
        _iter_members(batches), lambda member: (member.region, member.tile)
    ):
        rows += _join_tile(list(tile), rule)
        if len(rows) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), _TILE_RESULT_SCHEMA)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), _TILE_RESULT_SCHEMA)


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_Member]:
    for batch in batches:
        *scalar_cols, shingles = batch.columns
        yield from map(
            _Member,
            *(col.to_pylist() for col in scalar_cols),
            RaggedArray.from_arrow(shingles, np.uint64),
        )


def _join_tile(tile: list[_Member], rule: LinkRule) -> Iterator[tuple]:
    columns = _Member(*zip(*tile))
    region = Region(
        np.array(columns.node),
        list(columns.shingles),
        np.array(columns.resident),
        np.array(columns.group),
    )
    edges, cells = join_region(region, rule), []
    if not tile[0].whole:
        # Edges found within the tile already merge most of a large near-duplicate cluster into the pivots' groups.
        merged_region = region if rule.every_link else region.knowing(edges)
        cells = split_region(merged_region, np.flatnonzero(columns.in_row), rule).cells
    yield from ((None, None, a, b, None, None, None) for a, b in edges.tolist())
    for cell_id, cell in enumerate(cells):
        for node, group, shingles, resident in zip(
            cell.nodes, cell.groups, cell.sets, cell.resident
        ):
            yield tile[0].region, cell_id, node, group, len(shingles), tile[
                0
            ].load, resident
