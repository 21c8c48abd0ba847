"""Flatten order record fields into columns, preserving unknown fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galebook.schemas import (
    EXCHANGE_FIELD_ALIASES,
    FEED_COLUMNS,
    ORDER_FIELDS,
    RAW_ORDER_TYPES,
)

MAX_EXTRA_FIELDS = 1000

_KNOWN_NAMES = (*ORDER_FIELDS, *EXCHANGE_FIELD_ALIASES.values())


def split_known_and_extra_fields(records_df: DataFrame) -> DataFrame:
    """Split the ``members`` string map into the 24 order columns and a ``further`` map of extra fields.

    Fields are cast from strings so that a quoted number does not cause a record to be lost.
    """

    def get_raw_value(name: str) -> Column:
        value = F.col("members")[name]
        return (
            F.coalesce(value, F.col("members")[EXCHANGE_FIELD_ALIASES[name]])
            if name in EXCHANGE_FIELD_ALIASES
            else value
        )

    known_fields = {
        name: get_raw_value(name).try_cast(data_type)
        for name, data_type in RAW_ORDER_TYPES.items()
    }
    extra_fields = F.map_filter("members", lambda name, _: ~name.isin(*_KNOWN_NAMES))
    return records_df.withColumns({**known_fields, "further": extra_fields}).drop(
        "members"
    )


def expand_extra_fields(records_df: DataFrame) -> DataFrame:
    """Expand the ``further`` map into one string column per key. ``records_df`` is evaluated twice."""
    column_by_field = resolve_column_names(
        collect_extra_field_names(records_df), taken=(*_KNOWN_NAMES, *FEED_COLUMNS)
    )
    extra_columns = (
        F.col("further")[name].alias(column) for name, column in column_by_field.items()
    )
    return records_df.select(*records_df.drop("further").columns, *extra_columns)


def collect_extra_field_names(records_df: DataFrame) -> list[str]:
    """Collect the sorted distinct keys of the ``further`` map. Raise if there are too many to store as columns."""
    name_rows = (
        records_df.select(F.explode(F.map_keys("further")))
        .distinct()
        .head(MAX_EXTRA_FIELDS + 1)
    )
    if len(name_rows) > MAX_EXTRA_FIELDS:
        raise ValueError(
            f"The order records have more than {MAX_EXTRA_FIELDS} different unknown fields"
        )
    return sorted(name for (name,) in name_rows)


def resolve_column_names(fields: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map fields to unique column names not in ``taken``, appending underscores as needed. Ignores case, like Spark."""
    used_names = {"", *(name.lower() for name in taken)}
    column_by_field = {}
    for name in fields:
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        column_by_field[name] = column
    return column_by_field
