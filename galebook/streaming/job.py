"""Base class for streaming jobs.

These jobs accept arbitrarily late data, so a watermark could never evict any state. State is therefore
kept in Parquet tables rather than Spark's state store: it can grow without limit, a micro-batch
touches only the affected date partitions, and duplicate rows are combined before the shuffle.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from galebook.filesystem import FileSystem
from galebook.workspace import output_folder


class StreamJob(ABC):
    """A job that incrementally updates tables from a stream. The tables and the checkpoint share one directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Non-idempotent writes
    are tagged with that ID, so tables that already committed the batch skip it. The batch ID includes the
    streaming query ID: if the checkpoint is lost, the input is reprocessed and no batch is skipped.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.folder = output_folder(spark, out_dir)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint. ``trigger`` is passed through to Spark."""
        checkpoint_dir = f"{self.folder}/_progress/{type(self).__name__}"
        fs = FileSystem(stream_df.sparkSession, checkpoint_dir)

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = json.loads(fs.read_text(f"{checkpoint_dir}/metadata"))["id"]
            self.apply(batch_df, f"{query_id}/{epoch_id}")

        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            **(trigger or {"processingTime": "0 seconds"})
        )
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()
