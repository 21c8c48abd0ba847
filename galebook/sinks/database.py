"""Publish tables to a relational database over JDBC."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import StructType

from galebook.functions.parsing import finite
from galebook.operators.conform import empty_dataframe
from galebook.workspace import checkpoint

SESSION_PREFIX = "spark.galebook.jdbc."
LOAD_ATTEMPTS = 3
ROWS_PER_REQUEST = 10_000
TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)


@dataclass(frozen=True)
class DatabaseSettings:
    """A JDBC URL and connection options, such as ``user`` and ``password``. Both fields are hidden from ``repr``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not (self.url or "").startswith("jdbc:"):
            raise ValueError("The database settings need a url that starts with jdbc:")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> DatabaseSettings:
        """Build settings from a ``url`` with options, or from the five PostgreSQL connection parameters."""
        if "url" in config:
            return cls(
                config["url"],
                {name: str(value) for name, value in config.items() if name != "url"},
            )
        missing_keys = [
            name
            for name in ("host", "port", "database", "user", "password")
            if not config.get(name)
        ]
        if missing_keys:
            raise ValueError(
                f"The database settings lack a url, or else {', '.join(missing_keys)}"
            )
        url = (
            f"jdbc:postgresql://{config['host']}:{config['port']}/{config['database']}"
        )
        credentials = {"user": config["user"], "password": config["password"]}
        return cls(
            url,
            {
                **credentials,
                "driver": "org.postgresql.Driver",
                "reWriteBatchedInserts": "true",
            },
        )

    @classmethod
    def from_file(cls, path: str) -> DatabaseSettings:
        """Load settings from a local JSON file, either at the top level or under the ``pg`` key."""
        text = Path(path).read_text()
        if not text.strip():
            raise ValueError(f"{path} is empty")
        config = json.loads(text)
        return cls.from_mapping(config.get("pg", config))

    @classmethod
    def from_session(cls, spark: SparkSession) -> DatabaseSettings:
        """Load settings from ``spark.galebook.jdbc.*``, raising ``ValueError`` if required keys are missing."""
        config = {
            name.removeprefix(SESSION_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SESSION_PREFIX)
        }
        return cls.from_mapping(config)


class DatabaseTarget:
    """Read and write database tables using at most ``connections`` concurrent JDBC connections."""

    def __init__(
        self, spark: SparkSession, settings: DatabaseSettings, connections: int = 8
    ) -> None:
        self.spark = spark
        self._settings = settings
        self._is_derby = settings.url.startswith("jdbc:derby:")
        self._options = {
            "url": settings.url,
            "numPartitions": str(connections),
            "batchsize": str(ROWS_PER_REQUEST),
            "fetchsize": str(ROWS_PER_REQUEST),
            "preferTimestampNTZ": "true",
            **settings.options,
        }

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._write(empty_dataframe(self.spark, schema), name, "ignore")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Atomically replace all rows of an existing table, preserving its types, indexes and grants."""
        existing_columns = self.read(name).columns
        if sorted(existing_columns) != sorted(rows.columns):
            raise ValueError(
                f"The table {name} has other columns: {', '.join(existing_columns)}"
            )
        columns = ", ".join(map(_quote_identifier, rows.columns))

        def build_replace_statements(staging_table: str) -> list[str]:
            insert = (
                f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            return [f"DELETE FROM {name}", insert, f"DROP TABLE {staging_table}"]

        self._through_staging(name, rows, build_replace_statements)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the schema and data of each table, creating any missing tables first.

        All schemas are checked before any table is overwritten. A table with different columns or types is
        dropped and recreated, losing its indexes and grants.
        """
        for name, rows in tables.items():
            self.create(name, rows.schema)
        compatible_tables = {
            name
            for name, rows in tables.items()
            if self.read(name).dtypes == rows.dtypes
        }
        for name, rows in tables.items():
            (self.replace if name in compatible_tables else self._reshape)(name, rows)

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names an integer partition column."""
        reader = self._reader().option("dbtable", _checked(name))
        if split_by:
            column = _quote_identifier(split_by)
            lower_bound, upper_bound = self._ask(
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
            )
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
            )
        return reader.load()

    def _reshape(self, name: str, rows: DataFrame) -> None:
        base_name = name.rpartition(".")[2]
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        self._through_staging(
            name,
            rows,
            lambda staging: [
                f"DROP TABLE {name}",
                rename_sql.format(staging, base_name),
            ],
        )

    def _through_staging(
        self, name: str, rows: DataFrame, build_statements: Callable[[str], list[str]]
    ) -> None:
        """Load a new staging table, then run the SQL that ``build_statements`` returns for its name.

        Spark tasks commit independently, but this SQL runs in one transaction, so readers never see a partial write.
        """
        if self._is_derby:
            # Derby does not support NaN or infinity.
            rows = rows.withColumns(
                {
                    column: finite(column)
                    for column, dtype in rows.dtypes
                    if dtype == "double"
                }
            )
        staging_table = f"{_checked(name)}_{uuid.uuid4().hex[:12]}"
        self._write(
            empty_dataframe(self.spark, rows.schema), staging_table, "errorifexists"
        )
        try:
            self._load(checkpoint(rows), staging_table)
            self._execute(*build_statements(staging_table))
        except Exception:
            self._execute(f"DROP TABLE {staging_table}")
            raise

    def _load(self, rows: DataFrame, staging_table: str) -> None:
        """Load the staging table and verify its row count, since a task retried after committing writes duplicates."""
        expected_count = rows.count()
        for attempt in range(LOAD_ATTEMPTS):
            self._write(rows, staging_table, "overwrite" if attempt else "append")
            (loaded_count,) = self._ask(
                f"SELECT COUNT(*) AS loaded FROM {staging_table}"
            )
            if loaded_count == expected_count:
                return
        raise RuntimeError(
            f"{staging_table} received {loaded_count} rows instead of {expected_count}"
        )

    def _write(self, rows: DataFrame, name: str, mode: str) -> None:
        rows.write.format("jdbc").options(**self._options, dbtable=_checked(name)).mode(
            mode
        ).save()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _ask(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction, rolling back on failure."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._settings.options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self._settings.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _checked(name: str) -> str:
    if not TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'
