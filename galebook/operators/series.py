"""Row numbers, running sums and nearest non-null values for series that are too large for one task.

A window over a whole series shuffles it to a single task. This module splits each series into chunks and
evaluates windows per chunk. The state a chunk needs from the other chunks (preceding row count, last
preceding value, and so on) is called its *carry*, and is computed from one summary row per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from galebook.functions.arrays import count_below
from galebook.functions.calendar import WEEK, period_index
from galebook.functions.values import pushdown_barrier
from galebook.workspace import checkpoint_and_count

# Chunks are hash partitioned, so using several per task keeps the load roughly balanced.
CHUNKS_PER_TASK = 4
SAMPLES_PER_CHUNK = 20

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class ChunkedSeries:
    """Ordered series, split into chunks by :meth:`by_rank` or :meth:`by_calendar`.

    Attributes:
        rows: all rows, with ``_series``, ``_chunk`` and a 1-based ``_row`` number per series and chunk.
        order: the sort column within a chunk.
        crossing: at least the rows of every series that spans multiple chunks; empty if there is only one chunk.
        few_carries: whether there are at most two carries per chunk, so that they can be broadcast.
    """

    rows: DataFrame
    order: str
    crossing: DataFrame
    few_carries: bool

    @classmethod
    def by_rank(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> ChunkedSeries:
        """Range partition the rows into chunks of roughly equal size, even if keys or timestamps are skewed.

        Chunk boundaries are sampled. The rows are shuffled once, and the chunk summaries reuse that shuffle.
        """
        checkpointed_df, row_count = checkpoint_and_count(
            df.withColumn("_series", _series_id(key_cols))
        )
        sort_key = F.struct("_series", *order_cols)
        bounds = _sample_chunk_boundaries(checkpointed_df, row_count, sort_key)
        chunked_df = checkpointed_df.withColumn(
            "_chunk", F.coalesce(count_below(bounds, sort_key), F.lit(0))
        ).repartition("_chunk")

        # Any series that spans multiple chunks appears in a boundary.
        # The hash breaks ties consistently between the rows and the summaries.
        at_boundary = [
            F.get(bounds, F.col("_chunk") - side)["_series"].eqNullSafe(
                F.col("_series")
            )
            for side in (0, 1)
        ]
        keyed_df = chunked_df.withColumn(
            "_place", F.struct(*order_cols, F.xxhash64(*df.columns).alias("_tie"))
        )
        crossing_df = keyed_df.withColumn(
            "_crosses", pushdown_barrier(at_boundary[0] | at_boundary[1])
        ).filter("_crosses")
        all_rows_df, crossing_df = (
            _add_row_number(part_df, "_place")
            for part_df in (keyed_df, crossing_df.drop("_crosses"))
        )
        return cls(all_rows_df, "_place", crossing_df, few_carries=True)

    @classmethod
    def by_calendar(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        time_col: str,
        span: timedelta = 4 * WEEK,
    ) -> ChunkedSeries:
        """Split the rows into chunks of equal duration, which saves a shuffle and a checkpoint.

        Suitable for series with a bounded frequency, such as at most one row per minute.
        """
        partition_cols = {
            "_series": _series_id(key_cols),
            "_chunk": F.coalesce(period_index(time_col, span), F.lit(-1)),
        }
        # Re-derive the key columns from the series id so that the rows and their summaries share one shuffle.
        chunked_df = _add_row_number(
            df.withColumns(partition_cols), time_col
        ).withColumns({key: F.col(f"_series.{key}") for key in key_cols})
        return cls(chunked_df, time_col, chunked_df, few_carries=False)

    def changes_in(self, col_name: str) -> ChunkedSeries:
        """Keep the rows where the non-nullable ``col_name`` differs from the previous row, preserving the chunks."""

        def filter_changes(df: DataFrame) -> DataFrame:
            scanned_df = replace(self, rows=df)._scan([col_name], [])
            changed_df = scanned_df.filter(
                f"previous_{col_name} IS DISTINCT FROM {col_name}"
            )
            return _add_row_number(changed_df.select(*df.columns), self.order)

        return replace(
            self, rows=filter_changes(self.rows), crossing=filter_changes(self.crossing)
        )

    def scan(
        self, neighbours: Sequence[str] = (), sums: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows with their 1-based ``position`` in the series and the requested window columns.

        For a column ``x`` in ``neighbours``, ``previous_x`` and ``next_x`` are the nearest non-null
        values strictly before and after the row, and ``previous_x_at`` and ``next_x_at`` are their
        positions. For a column ``x`` in ``sums``, ``running_x`` is its sum up to and including the
        row and ``total_x`` is its sum over the series. Spark prunes any unused columns.
        """
        return self._scan(neighbours, sums).drop("_series", "_chunk", "_row", "_place")

    def _scan(self, neighbours: Sequence[str], sums: Sequence[str]) -> DataFrame:
        position_sql = "_row + coalesce(_offset, 0)"
        exprs = [f"{position_sql} AS position"]
        for name in neighbours:
            for output_col in (f"previous_{name}", f"next_{name}"):
                exprs += [
                    f"coalesce(_{output_col}, _carried_{output_col}) AS {output_col}",
                    f"coalesce({position_sql} + _{output_col}_step, _carried_{output_col}_at) AS {output_col}_at",
                ]
        for name in sums:
            exprs += [
                f"coalesce(_running_{name}, 0) + coalesce(_carried_running_{name}, 0) AS running_{name}",
                f"coalesce(_carried_total_{name}, _total_{name}, 0) AS total_{name}",
            ]
        carries_df = self._carries(neighbours, sums)
        if self.few_carries:
            carries_df = F.broadcast(carries_df)
        input_cols = [f"`{name}`" for name in self.rows.columns]
        joined_df = self._inside_chunks(neighbours, sums).join(
            carries_df, ["_chunk", "_series"], "left"
        )
        return joined_df.selectExpr(*input_cols, *exprs)

    def _inside_chunks(
        self, neighbours: Sequence[str], sums: Sequence[str]
    ) -> DataFrame:
        """Compute the window columns within each chunk. A ``step`` is the row offset to a neighbour."""
        asc_window = f"PARTITION BY _chunk, _series ORDER BY {self.order}"
        desc_window = "PARTITION BY _chunk, _series ORDER BY _row DESC"
        exprs = []
        for name in sums:
            exprs += [
                f"sum({name}) OVER ({asc_window} ROWS UNBOUNDED PRECEDING) AS _running_{name}",
                f"sum({name}) OVER (PARTITION BY _chunk, _series) AS _total_{name}",
            ]
        # A preceding frame in descending order runs in linear time; an UNBOUNDED FOLLOWING frame is quadratic.
        for direction, window in (
            ("previous", f"{asc_window} {_PRECEDING_ROWS_FRAME}"),
            ("next", f"{desc_window} {_PRECEDING_ROWS_FRAME}"),
        ):
            for name in neighbours:
                exprs += [
                    f"last({name}, true) OVER ({window}) AS _{direction}_{name}",
                    f"last({_row_number_if_not_null(name)}, true) OVER ({window}) - _row AS _{direction}_{name}_step",
                ]
        return self.rows.selectExpr("*", *exprs)

    def _summaries(self, neighbours: Sequence[str], sums: Sequence[str]) -> DataFrame:
        """Aggregate each chunk's row count, sums, and first and last non-null values with their in-chunk positions."""
        exprs = ["count(*) AS _size", *(f"sum({name}) AS _sum_{name}" for name in sums)]
        for name in neighbours:
            for edge, agg_func in (("first", "min"), ("last", "max")):
                exprs += [
                    f"{agg_func}_by({name}, {_row_number_if_not_null(name)}) AS _{edge}_{name}",
                    f"{agg_func}({_row_number_if_not_null(name)}) - min(_row) + 1 AS _{edge}_{name}_at",
                ]
        return self.crossing.groupBy("_chunk", "_series").agg(*map(F.expr, exprs))

    def _carries(self, neighbours: Sequence[str], sums: Sequence[str]) -> DataFrame:
        """Compute the state each chunk needs from the rest of its series. These windows process one row per chunk."""
        series_window = "PARTITION BY _series"
        preceding_window = f"{series_window} ORDER BY _chunk {_PRECEDING_ROWS_FRAME}"
        following_window = (
            f"{series_window} ORDER BY _chunk DESC {_PRECEDING_ROWS_FRAME}"
        )
        exprs = []
        for direction, edge, window in (
            ("previous", "last", preceding_window),
            ("next", "first", following_window),
        ):
            for name in neighbours:
                exprs += [
                    f"last(_{edge}_{name}, true) OVER ({window}) AS _carried_{direction}_{name}",
                    f"last(_{edge}_{name}_at + _offset, true) OVER ({window}) AS _carried_{direction}_{name}_at",
                ]
        for name in sums:
            exprs += [
                f"sum(_sum_{name}) OVER ({preceding_window}) AS _carried_running_{name}",
                f"sum(_sum_{name}) OVER ({series_window}) AS _carried_total_{name}",
            ]
        offset_sql = f"coalesce(sum(_size) OVER ({preceding_window}), 0) AS _offset"
        summaries_df = self._summaries(neighbours, sums).selectExpr("*", offset_sql)
        return summaries_df.selectExpr("_chunk", "_series", "_offset", *exprs)


def _sample_chunk_boundaries(df: DataFrame, row_count: int, sort_key: Column) -> Column:
    """Return a constant array of ascending ``sort_key`` values that split ``df`` into roughly equal chunks.

    The chunk count never exceeds the rows per chunk, because a single task processes all summaries of a series.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = min(CHUNKS_PER_TASK * num_partitions, math.isqrt(row_count)) or 1
    step = min(SAMPLES_PER_CHUNK, row_count // num_chunks) or 1
    keys_df = df.select(sort_key.alias("place"))
    sample_df = (
        keys_df.sample(step * num_chunks / (row_count or 1), seed=0)
        .orderBy("place")
        .limit(2 * step * num_chunks)
    )
    bounds_df = sample_df.filter(
        F.monotonically_increasing_id() % step == step - 1
    ).select(F.to_json("place", _MICROSECOND_TIMESTAMP_OPTIONS))
    bounds_json = ",".join(text for (text,) in bounds_df.collect())
    return F.from_json(
        F.lit(f"[{bounds_json}]"),
        ArrayType(keys_df.schema["place"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )


def _series_id(key_cols: Sequence[str]) -> Column:
    """Return a series id that is never null, even if a key is null or there are no key columns."""
    return F.struct(*key_cols) if key_cols else F.lit(0)


def _add_row_number(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn(
        "_row",
        F.row_number().over(Window.partitionBy("_chunk", "_series").orderBy(order_col)),
    )


def _row_number_if_not_null(col_name: str) -> str:
    return f"if({col_name} IS NULL, NULL, _row)"
