"""Linear interpolation of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galebook.functions.parsing import as_column, finite
from galebook.operators.series import ChunkedSeries

Point = tuple[Column | str, Column | str]


def interpolate_linear(x: Column | str, start: Point, end: Point) -> Column:
    """Linearly interpolate the value at ``x`` from two ``(x, y)`` points."""
    x0, y0, x1, y1 = map(as_column, (*start, *end))
    return y0 + (y1 - y0) * (as_column(x) - x0) / (x1 - x0)


def interpolate_between_neighbours(name: str) -> Column:
    """Linearly interpolate column ``name`` at a scanned row's position from its previous and next values."""
    return interpolate_linear(
        "position",
        (f"previous_{name}_at", f"previous_{name}"),
        (f"next_{name}_at", f"next_{name}"),
    )


def interpolate_by_position(
    df: DataFrame,
    columns: Sequence[str],
    time_col: str,
    *,
    keys: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Fill the null and non-finite values of ``columns`` in each series identified by ``keys``.

    Rows are ordered by ``time_col`` and ``tie_break`` and treated as evenly spaced. Interior gaps are
    linearly interpolated, trailing gaps are forward-filled and leading gaps stay null. Rows with a null
    timestamp are neither filled nor used for filling.
    """
    has_time = F.col(time_col).isNotNull()
    aliases = {name: f"_known_{index}" for index, name in enumerate(columns)}
    # Rows with a null timestamp sort first. Masking their values makes them a leading gap, which is not filled.
    masked = df.withColumns(
        {aliases[name]: F.when(has_time, finite(name)) for name in columns}
    )
    scanned = ChunkedSeries.by_rank(masked, keys, [time_col, *tie_break]).scan(
        neighbours=list(aliases.values())
    )
    filled = {
        name: F.coalesce(
            finite(name), interpolate_between_neighbours(alias), f"previous_{alias}"
        )
        for name, alias in aliases.items()
    }
    return scanned.withColumns(filled).select(*df.columns)
