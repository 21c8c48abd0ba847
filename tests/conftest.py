"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galebook.session import build_session
from tests.awkward import FILES_PER_DATASET, generate_edge_case_datasets, write_datasets

# Each Hypothesis example triggers several Spark jobs, so use a few examples with many series each.
settings.register_profile(
    "spark", max_examples=4, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "galebook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On small data, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
            ),
            "spark.sql.warehouse.dir": str(tmp_dir),
            "spark.ui.showConsoleProgress": "false",
            # Spread even small inputs over several partitions so that series cross chunk boundaries.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make(
    spark: SparkSession,
) -> Callable[[str | StructType, Iterable[tuple | dict]], DataFrame]:
    """Return a factory that builds a DataFrame from tuples or dictionaries. Missing keys become nulls."""

    def create_df(schema: str | StructType, rows: Iterable[tuple | dict]) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample datasets, with about ten thousand rows each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case datasets, each split across several files."""
    return write_datasets(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_datasets(),
        FILES_PER_DATASET,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty datasets."""
    return write_datasets(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_datasets(), ()),
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return a per-test path for output tables."""
    return str(tmp_path / "out")
