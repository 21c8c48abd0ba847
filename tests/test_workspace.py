"""Tests that checkpoints are written to storage shared by all executors."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from galebook.workspace import checkpoint, output_folder, shared_folder


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session(master, {}))


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert output_folder(spark).startswith("hdfs:///shared/galebook-")
    assert output_folder(spark) != output_folder(spark)
    assert output_folder(spark, "hdfs:///tables") == "hdfs:///tables"


def test_checkpoint_writes_files_to_checkpoint_dir(spark):
    checkpointed_df = checkpoint(spark.range(5))
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )
    assert checkpointed_df.count() == 5
