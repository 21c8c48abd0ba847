"""Versioned model storage, so that retraining never affects a running scoring job."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from galebook.filesystem import FileSystem


@contextmanager
def save_version(
    spark: SparkSession, path: str, parameters: Mapping[str, float]
) -> Iterator[str]:
    """Yield a new directory under ``path`` and commit it as the latest version if the block succeeds."""
    fs = FileSystem(spark, path)
    version = (
        max((int(name.partition(".")[0]) for name in fs.names_in(path)), default=0) + 1
    )
    yield f"{path}/{version}"
    fs.publish_text(f"{path}/{version}.json", json.dumps(parameters))


def latest_version(spark: SparkSession, path: str) -> tuple[str, dict[str, float]]:
    """Return the directory and parameters of the latest committed version under ``path``."""
    fs = FileSystem(spark, path)
    versions = [
        int(name.removesuffix(".json"))
        for name in fs.names_in(path)
        if name.endswith(".json")
    ]
    if not versions:
        raise FileNotFoundError(f"There is no saved model at {path}")
    return f"{path}/{max(versions)}", json.loads(
        fs.read_text(f"{path}/{max(versions)}.json")
    )
