"""Conform DataFrames to the schema of a target table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from galebook.functions.parsing import (
    decimal_number,
    parse_fixed_point,
    flag,
    iso_time,
    whole_number,
)
from galebook.schemas import BOOLEAN, DOUBLE, INT, TEXT, TIME

_TEXT_PARSERS = {
    TIME: iso_time,
    DOUBLE: decimal_number,
    INT: whole_number,
    BOOLEAN: flag,
}


def conformed_columns(
    source_schema: StructType,
    target_schema: StructType,
    overrides: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Return a cast expression for every target column. Values that cannot be cast become null.

    ``overrides`` maps column names to expressions to use instead of the source column of the same name.
    """
    overrides = overrides or {}
    missing_cols = [
        name
        for name in target_schema.names
        if name not in source_schema.names and name not in overrides
    ]
    if missing_cols:
        raise ValueError(f"The rows lack declared columns: {', '.join(missing_cols)}")
    return {
        field.name: (
            overrides[field.name].try_cast(field.dataType)
            if field.name in overrides
            else _cast_column(
                field.name, source_schema[field.name].dataType, field.dataType
            )
        )
        for field in target_schema
    }


def conform_to_schema(
    df: DataFrame, schema: StructType, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``. No rows are dropped."""
    columns = conformed_columns(df.schema, schema, overrides)
    return df.select(*(column.alias(name) for name, column in columns.items()))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return F.col(name)
    if source_type == TEXT and isinstance(target_type, DecimalType):
        return parse_fixed_point(name, target_type)
    if source_type == TEXT and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](name)
    return F.col(name).try_cast(target_type)
