"""Output targets for a job's named tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from galebook.sinks.table import Table
from galebook.workspace import output_folder


class Target(Protocol):
    """A set of named tables backed by a directory or a database."""

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite each table's schema and data, creating any missing tables first."""

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""


class FolderTarget:
    """Parquet tables under ``out_dir``, which defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_folder(spark, out_dir)

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._table(name).create(schema)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Atomically overwrite a table with ``rows``."""
        self._table(name).replace(rows)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite each table's schema and data, creating any missing tables first."""
        for name, df in tables.items():
            self.create(name, df.schema)
        for name, df in tables.items():
            self.replace(name, df)

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._table(name).read()

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")


def store(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``out_dir`` with ``rows`` and read it back."""
    target = FolderTarget(rows.sparkSession, out_dir)
    target.replace(name, rows)
    return target.read(name)
