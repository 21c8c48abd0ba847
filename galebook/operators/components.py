"""Connected components of a graph, by iterative contraction.

In each iteration, every task finds the components of its local edges, and each node merges into the
lowest-hash node that any task connects it to. With a new hash per iteration, the graph shrinks
by a constant factor regardless of topology, so even a single long chain takes only a logarithmic number
of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galebook.operators.joins import Lookup
from galebook.workspace import checkpoint_and_count

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` linked by the edges ``(a, b)`` to its ``component``, identified by a representative node.

    A task processes about ``edges_per_block`` edges at a time, regardless of node degree. Partitions are
    coalesced as the graph shrinks, which keeps blocks full and reduces the number of iterations.
    """
    edges, edge_count = _checkpoint_distinct_edges(edges)
    mappings: list[DataFrame] = []
    while edge_count:
        blocks = edges.coalesce(math.ceil(edge_count / edges_per_block))
        lookup = Lookup(
            _merge_targets(blocks, len(mappings), edges_per_block), ["node"]
        )
        mappings.append(lookup.table)
        edges, edge_count = _checkpoint_distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", lookup), "b", lookup)
        )

    components = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        component_lookup = Lookup(components.toDF("node", "target"), ["node"])
        components = _relabel_nodes(
            mapping.toDF("node", "component"), "component", component_lookup
        )
    return components.toDF("node", "component")


def _checkpoint_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, deduplicate undirected edges, and return the checkpointed edges and their count."""
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    df, edge_count = checkpoint_and_count(distinct_edges)
    # A checkpoint inherits its query's size estimate. The joins triple its digit count in every iteration
    # until planning runs out of memory. Rebuilding the DataFrame from its RDD discards the estimate.
    spark = df.sparkSession
    return (
        DataFrame(
            spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()),
            spark,
        ),
        edge_count,
    )


def _merge_targets(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Return the ``target`` that each ``node`` merges into."""
    ranked = edges.withColumns(
        {
            f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates = ranked.mapInArrow(
        partial(_local_components_by_block, size=edges_per_block),
        edges.toDF("node", "target").schema,
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", F.xxhash64(F.lit(seed), "target")).alias("target")
    )


def _relabel_nodes(df: DataFrame, column: str, lookup: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if any."""
    return (
        lookup.join(df, "left", on=[column])
        .withColumn(column, F.coalesce("target", column))
        .drop("target")
    )


def _local_components_by_block(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= size:
            yield _local_components(pa.Table.from_batches(block))
            block = []
    if block:
        yield _local_components(pa.Table.from_batches(block))


def _local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-ranked node in its component, using union-find."""
    endpoints = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
    nodes = endpoints.take(
        np.argsort(np.concatenate([edges["rank_a"], edges["rank_b"]]))
    ).unique()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(parent[a], parent[b]):
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "target": nodes.take(parent)})
