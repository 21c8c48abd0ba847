"""Parquet tables with atomic partition overwrites.

Spark's ``overwrite`` mode deletes the old data before the new data is written. Instead, changed
partitions are written to a new directory and committed by publishing a versioned manifest. The latest
manifest alone lists the table's directories, which are plain Parquet. An interrupted job leaves at most
an orphaned directory. Nothing is ever deleted, and concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galebook.filesystem import FileSystem
from galebook.functions.values import quoted
from galebook.operators.conform import empty_dataframe
from galebook.operators.key_set import KeySet

log = logging.getLogger(__name__)

IDS_PER_RANGE = 1 << 20
MAX_ID_RANGES = 4096
# Files below this size are compacted when their partition is rewritten.
SMALL_FILE_BYTES = 4 << 20
OPEN_FILES_PER_TASK = 8
# Spark's placeholder for a null value in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning into ``column=value`` directories by a SQL ``expression`` that returns a date or a number."""

    column: str
    expression: str


def by_day(time_col: str) -> PartitionSpec:
    """Partition by day, for tables that grow with sites or orders. The date range bounds the partition count."""
    return PartitionSpec("_day", f"to_date({time_col})")


def by_month(time_col: str) -> PartitionSpec:
    """Partition by month, for tables with at most one row per minute."""
    return PartitionSpec("_month", f"trunc({time_col}, 'month')")


def by_id_range(id_col: str, width: int = IDS_PER_RANGE) -> PartitionSpec:
    """Partition by ID range. Ranges wrap around so that sparse IDs cannot create unbounded partitions."""
    return PartitionSpec("_range", f"pmod({id_col} div {width}, {MAX_ID_RANGES})")


@dataclass(frozen=True)
class TableManifest:
    """Table metadata: the schema, partition spec, partition directories and last committed batch ID."""

    schema: dict
    layout: dict | None
    folders: dict[str, str]
    batch: str | None


class Table:
    """A Parquet table at ``path`` with primary key ``key``. Readers only need the path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: PartitionSpec | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.layout = layout
        self._files = FileSystem(spark, path)
        # The underscore prefix stops a Parquet read of the table root from mixing stale and current rows.
        self._data = f"{path}/_data"
        self._version = 0
        self._marker: TableManifest | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() is not None

    def took(self, batch_id: str | None) -> bool:
        """Return whether the latest commit was made for ``batch_id``."""
        return (
            batch_id is not None and self.exists() and self._current().batch == batch_id
        )

    def schema(self) -> StructType:
        """Return the latest schema. Columns added after a partition was written are null in that partition."""
        return StructType.fromJson(self._current().schema)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. The partition spec bounds the result size."""
        values_df = rows.selectExpr(
            f"coalesce(string({self.layout.expression}), '{NULL_PARTITION}')"
        )
        return {value for (value,) in values_df.distinct().collect()}

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's active Parquet directories, optionally limited to ``partitions``."""
        partition_dirs = self._current().folders.items()
        return [
            f"{self._data}/{folder}"
            for value, folder in partition_dirs
            if partitions is None or value in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version in a single scan, optionally limited to ``partitions``."""
        return self._scan(self.schema(), self.folders(partitions)).drop("_file_size")

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(schema, {}, None)

    def replace(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        in_place: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``rows`` plus any ``in_place`` rows, which are pre-partitioned and not shuffled."""
        self._publish(rows.schema, self._write(rows, in_place=in_place), batch_id)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], batch_id: str | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which must all belong to them. Other partitions are unchanged."""
        self._check_layout()
        self._publish_partitions(
            rows.schema, self._write(rows) if partitions else {}, partitions, batch_id
        )

    def replace_keys(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete existing rows whose keys appear in ``deletes_df``.

        ``rows`` is evaluated once, by writing it to the new directory and reading its keys back. The remaining
        rows of the affected partitions are then copied to that directory. Rows from large files are already
        partitioned, so they need no shuffle.
        """
        self._check_layout()
        rows = rows.unionByName(self.read(()), allowMissingColumns=True)
        write_dir = _new_write_dir_name()
        written_dirs = self._write(rows, write_dir)
        # Skip new partitions, which have no existing rows to replace.
        updated_paths = [
            f"{self._data}/{written_dirs[value]}"
            for value in self._current().folders
            if value in written_dirs
        ]
        changed_keys_df = self._scan(rows.schema, updated_paths).select(*self.key)
        partitions = set(written_dirs)
        if deletes_df is not None:
            changed_keys_df = changed_keys_df.unionByName(deletes_df.select(*self.key))
            partitions |= self.partitions_of(deletes_df)
        if folders := self.folders(partitions):
            existing_df = self._scan(self.schema(), folders)
            existing_df = empty_dataframe(self.spark, rows.schema).unionByName(
                existing_df, allowMissingColumns=True
            )
            unshuffled_df, shuffled_df = KeySet(changed_keys_df).others(existing_df)
            is_small_file = F.col("_file_size") < SMALL_FILE_BYTES
            rebalance_df = unshuffled_df.filter(is_small_file).unionByName(shuffled_df)
            in_place = unshuffled_df.filter(~is_small_file)
            written_dirs = self._write(
                rebalance_df.drop("_file_size"), write_dir, in_place.drop("_file_size")
            )
        self._publish_partitions(rows.schema, written_dirs, partitions, batch_id)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories. They are safe to delete after a successful job run."""
        active_dirs = set(self._current().folders.values())
        active_write_dirs = {folder.partition("/")[0] for folder in active_dirs}
        unused_dirs = []
        for write_dir in set(self._files.names_in(self._data)) - active_dirs:
            unused_dirs += (
                set(self._partitions_in(write_dir).values()) - active_dirs
                if write_dir in active_write_dirs
                else [write_dir]
            )
        return [f"{self._data}/{folder}" for folder in sorted(unused_dirs)]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read ``folders`` and add the size of each row's source file as ``_file_size``."""
        if not folders:
            return empty_dataframe(self.spark, schema).withColumn(
                "_file_size", F.lit(0).cast("long")
            )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*folders)
        )
        file_size = df.metadataColumn("_metadata")["file_size"].alias("_file_size")
        return df.select(*map(quoted, schema.names), file_size)

    def _write(
        self,
        rows: DataFrame,
        write_dir: str | None = None,
        in_place: DataFrame | None = None,
    ) -> dict[str, str]:
        """Append ``rows`` to the uncommitted ``write_dir`` (new by default). ``in_place`` rows are not shuffled."""
        write_dir = write_dir or _new_write_dir_name()
        if self.layout is None:
            (rows if in_place is None else rows.unionByName(in_place)).write.parquet(
                f"{self._data}/{write_dir}"
            )
            return {"": write_dir}
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        partition_col = self.layout.column
        partition_expr = F.expr(self.layout.expression)
        partitioned_df = rows.withColumn(partition_col, partition_expr).hint(
            "rebalance", partition_col
        )
        if in_place is not None:
            partitioned_df = in_place.withColumn(
                partition_col, partition_expr
            ).unionByName(partitioned_df)
        with (
            nullcontext()
            if in_place is None
            else _use_concurrent_writers(partitioned_df.sparkSession)
        ):
            partitioned_df.write.parquet(
                f"{self._data}/{write_dir}", "append", partition_col
            )
        return self._partitions_in(write_dir)

    def _partitions_in(self, write_dir: str) -> dict[str, str]:
        names = self._files.names_in(f"{self._data}/{write_dir}")
        return {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in names
            if "=" in name
        }

    def _check_layout(self) -> None:
        if (layout := self._current().layout) != asdict(self.layout):
            raise ValueError(
                f"{self.path} is laid out as {layout}; replace it whole to change that"
            )

    def _publish_partitions(
        self,
        schema: StructType,
        written_dirs: dict[str, str],
        partitions: Collection[str],
        batch_id: str | None,
    ) -> None:
        if unexpected_partitions := written_dirs.keys() - set(partitions):
            raise ValueError(
                f"Rows for {self.path} lie outside the replaced partitions, such as in {min(unexpected_partitions)}"
            )
        unchanged_dirs = {
            value: folder
            for value, folder in self._current().folders.items()
            if value not in partitions
        }
        self._publish(schema, unchanged_dirs | written_dirs, batch_id)

    def _publish(
        self, schema: StructType, folders: dict[str, str], batch_id: str | None
    ) -> None:
        self._newest()
        manifest = TableManifest(
            schema.jsonValue(), self.layout and asdict(self.layout), folders, batch_id
        )
        self._files.publish_text(
            self._marker_path(self._version + 1),
            json.dumps(asdict(manifest), sort_keys=True),
        )
        self._version, self._marker = self._version + 1, manifest
        log.info(
            "%s: version %d has %d folders", self.path, self._version, len(folders)
        )

    def _current(self) -> TableManifest:
        if (manifest := self._newest()) is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return manifest

    def _newest(self) -> TableManifest | None:
        """Find the latest version by exponential search and load only that manifest."""
        version, step = self._version, 1
        while self._files.exists(self._marker_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._files.exists(self._marker_path(version + step))
        if version > self._version:
            content = json.loads(self._files.read_text(self._marker_path(version)))
            self._version, self._marker = version, TableManifest(**content)
        return self._marker

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/_markers/{version}.json"


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that tasks avoid sorting and spilling all their rows."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(original_value), OPEN_FILES_PER_TASK))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _new_write_dir_name() -> str:
    return f"_write={uuid.uuid4()}"
