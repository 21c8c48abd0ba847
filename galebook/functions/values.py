"""Row-level column expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse ``value`` instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles the
    cost of parsing. It cannot push the filter below a generator, even one that emits a single row.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, so dots and other special characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def file_row_id() -> Column:
    """Return a row ID for a Parquet scan that is stable regardless of how files are split into tasks.

    The ID is a 63-bit hash of the file path plus the row's index within that file.
    """
    return F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col(
        "_metadata.row_index"
    )


def median_of_sorted(values: Column | str) -> Column:
    """Return the median of a sorted array with no nulls, or null if the array is empty."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return lower / 2 + upper / 2


def digest(fields: Mapping[str, DataType], within: str | None = None) -> Column:
    """Hash ``fields`` of the row, or of the struct ``within``, with SHA-256 to compare wide rows cheaply.

    Equality matches ``distinct``: nulls are equal, NaNs are equal, and ``-0.0`` is normalised to
    ``0.0`` by adding zero.
    """
    columns = []
    for name, data_type in fields.items():
        value = F.col(f"{within}.{name}" if within else name)
        columns.append(
            (value + 0.0 if isinstance(data_type, DoubleType) else value).alias(name)
        )
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
