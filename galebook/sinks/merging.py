"""Merge operations for stored tables. Each reads and rewrites only the affected partitions.

A key's partition must never change. A merge with a ``batch`` ID is skipped if the table has just committed
that batch. Rows passed as ``in_place`` are already partitioned, so the initial load does not shuffle them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galebook.functions.calendar import period_index, period_start
from galebook.operators.groups import deduplicate_and_flag_singletons
from galebook.operators.joins import join_lookup, join_null_safe
from galebook.operators.key_set import KeySet
from galebook.operators.latest import latest_per_key, deduplicate_by_id
from galebook.sinks.table import Table
from galebook.workspace import checkpoint


def read_affected_partitions(table: Table, rows: DataFrame) -> DataFrame:
    """Read the table partitions that ``rows`` belong to."""
    return table.read(table.partitions_of(rows))


def read_matching_rows(
    table: Table, rows: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Read stored rows matching ``rows`` on the join keys ``on`` (default: the table key). Re-evaluates ``rows``."""
    if on:
        return join_lookup(
            read_affected_partitions(table, rows),
            rows.select(*on).distinct(),
            on,
            "left_semi",
        )
    return KeySet(rows.select(*table.key)).members(
        read_affected_partitions(table, rows)
    )


def append(
    table: Table,
    rows: DataFrame,
    batch: str | None = None,
    in_place: DataFrame | None = None,
) -> None:
    """Append ``rows`` and any ``in_place`` rows to the table. The inputs are evaluated twice."""
    if not table.exists():
        table.replace(rows, batch, in_place)
    elif not table.took(batch):
        rows = rows if in_place is None else rows.unionByName(in_place)
        partitions = table.partitions_of(rows)
        table.replace_partitions(
            table.read(partitions).unionByName(rows), partitions, batch
        )


def upsert(
    table: Table,
    rows: DataFrame,
    batch: str | None = None,
    remove: DataFrame | None = None,
    in_place: DataFrame | None = None,
) -> None:
    """Delete the keys in ``remove``, then upsert ``rows`` and ``in_place``, which may add new columns."""
    if not table.exists():
        table.replace(rows, batch, in_place)
    elif not table.took(batch):
        table.replace_keys(
            rows if in_place is None else rows.unionByName(in_place), batch, remove
        )


def get_new_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Return rows with keys not yet stored, deduplicated and checkpointed. Rows sharing a key must be identical."""
    incoming_rows = checkpoint(deduplicate_by_id(rows, *table.key))
    if not table.exists():
        return incoming_rows
    return checkpoint(
        join_null_safe(
            incoming_rows,
            read_matching_rows(table, incoming_rows),
            table.key,
            "left_anti",
        )
    )


def append_and_read_groups(
    table: Table, rows: DataFrame, group: Sequence[str], mark_alone: bool = False
) -> DataFrame:
    """Append new rows (see :func:`get_new_rows`) and return all stored rows for each ``group`` in ``rows``.

    If ``group`` is part of the key, ``mark_alone`` adds an ``alone`` column, which is true for rows known to be
    the only one in their group. The shuffle for the initial load determines this at no extra cost.
    """
    if mark_alone and not table.exists():
        flagged = checkpoint(
            deduplicate_and_flag_singletons(
                rows, table.key, group, F.expr(table.layout.expression)
            )
        )
        append(table, rows.limit(0), in_place=flagged.drop("alone"))
        return flagged
    incoming_rows = checkpoint(deduplicate_by_id(rows, *table.key))
    if not table.exists():
        append(table, incoming_rows)
        return incoming_rows
    # A duplicate is in the same group as its original, so one read serves both deduplication and the group lookup.
    existing_rows = checkpoint(read_matching_rows(table, incoming_rows, group))
    new_rows = checkpoint(
        join_null_safe(incoming_rows, existing_rows, table.key, "left_anti")
    )
    append(table, new_rows)
    group_rows = existing_rows.unionByName(new_rows)
    return group_rows.withColumn("alone", F.lit(False)) if mark_alone else group_rows


def get_rows_to_upsert(
    table: Table,
    rows: DataFrame,
    order_by: Sequence[str],
    placed_by: Sequence[str] = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row per key, if the key is new or the row is newer than the stored one by ``order_by``.

    If the table exists, the superseded row is included as the ``stored`` struct, which is null for a new key.
    It is looked up in a first pass over ``rows`` that reads only the key and the ``placed_by`` columns, which
    are any others needed by the table's partition layout. Where Spark cannot prune columns for that pass, as
    with nested arrays, pass a narrower projection of the same rows as ``keys``.
    """
    latest = latest_per_key(rows, table.key, order_by)
    if not table.exists():
        return latest
    keys = checkpoint(
        (rows if keys is None else keys).select(*table.key, *placed_by).distinct()
    )
    existing_rows = read_matching_rows(table, keys).select(
        *table.key, F.struct("*").alias("stored")
    )
    is_newer = F.struct(*order_by) > F.struct(*(f"stored.{name}" for name in order_by))
    return (
        latest.join(existing_rows.hint("merge"), table.key, "left")
        .filter(is_newer)
        .select(*rows.columns, "stored")
    )


def merge_aggregates(
    table: Table,
    updates: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    batch: str | None = None,
) -> None:
    """Merge ``updates`` into the stored aggregates by key, using each column's function in ``agg_funcs``.

    Aggregates such as ``sum`` are not idempotent, so they require a ``batch`` ID to prevent double counting.
    """

    def aggregate_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*table.key).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    totals = aggregate_by_key(updates)
    if table.exists():
        totals = checkpoint(totals)
        totals = aggregate_by_key(totals.unionByName(read_matching_rows(table, totals)))
    upsert(table, totals, batch)


class AffectedFrames:
    """The trailing window frames of length ``span`` that may contain any of ``changed_rows``.

    Time is bucketed into periods of ``span``, which must divide a day evenly. A change affects frames ending
    in its own period or the next, and recomputing them also requires the preceding period.
    """

    def __init__(
        self,
        changed_rows: DataFrame,
        keys: Sequence[str],
        time_column: str,
        span: timedelta,
    ) -> None:
        self._keys = [*keys, "_period"]
        self._time = time_column
        self._span = span
        self._changed = checkpoint(
            self._with_period(changed_rows).select(*self._keys).distinct()
        )

    def inputs(self, table: Table) -> DataFrame:
        """Read the stored rows needed to recompute the affected frames."""
        periods = self._periods(-1, 1)
        rows = read_affected_partitions(
            table, periods.select(period_start("_period", self._span).alias(self._time))
        )
        return self._within(rows, periods)

    def affected(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to those at which an affected frame ends."""
        return self._within(rows, self._periods(0, 1))

    def _periods(self, first: int, last: int) -> DataFrame:
        shifted_periods = F.explode(
            F.sequence(F.col("_period") + first, F.col("_period") + last)
        )
        return self._changed.withColumn("_period", shifted_periods).distinct()

    def _within(self, rows: DataFrame, periods: DataFrame) -> DataFrame:
        return join_lookup(
            self._with_period(rows), periods, self._keys, "left_semi"
        ).drop("_period")

    def _with_period(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_period", period_index(self._time, self._span))
