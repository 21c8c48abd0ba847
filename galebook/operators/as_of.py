"""As-of join: match each row to the latest state for its key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galebook.operators.series import ChunkedSeries


def join_as_of(
    df: DataFrame,
    states: DataFrame,
    on: Sequence[str],
    row_time_col: str,
    state_time_col: str,
    *,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of the latest state at or before each row's timestamp, or nulls if there is none.

    Both sides are unioned into one series per key and states are forward-filled, which avoids a
    many-to-many join. Null keys and timestamps never match.
    """
    state_cols = [name for name in states.columns if name not in on]
    state_events = states.dropna(subset=[*on, state_time_col]).select(
        *on, F.col(state_time_col).alias("_time"), F.struct(*state_cols).alias("_state")
    )
    # States have a null hash, so they sort first at each timestamp. The hash spreads tied rows across chunks.
    probe_df = df.withColumns(
        {"_time": F.col(row_time_col), "_hash": F.xxhash64(*df.columns)}
    )
    combined = probe_df.unionByName(state_events, allowMissingColumns=True)
    sort_cols = ["_time", "_hash", *(f"_state.{name}" for name in tie_break)]
    scanned = ChunkedSeries.by_rank(combined, on, sort_cols).scan(neighbours=["_state"])
    return scanned.filter("_state IS NULL").select(*df.columns, "previous__state.*")
