"""Test that a merge's shuffle volume scales with the batch size, not the target table size."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from galebook.operators.series import ChunkedSeries
from galebook.plans.order_upkeep import CurrentOrders, OrderHistory
from galebook.schemas import DATASETS
from tests.awkward import SLOTS
from tests.compare import assert_same_rows

RECORDS = 20_000
TEXT_BYTES = 512
DIGEST_BYTES = 32


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run ``action`` and return the total size in bytes of the new shuffle files still on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def test_archive_is_shuffled_once_on_initial_load_and_not_on_merge(
    spark, out_dir, make
):
    # Build the text from hashes so that compression does not mask the shuffle volume.
    text = F.concat(
        *(
            F.sha2(F.format_string(f"{part} %d", "id"), 512)
            for part in range(TEXT_BYTES // 128)
        )
    )
    text_df = spark.range(RECORDS).select(
        F.col("id").alias("record_id"), text.alias("full_text")
    )
    records_df = make(DATASETS["order_records"], []).unionByName(
        text_df, allowMissingColumns=True
    )
    page = {
        "page_id": 1,
        "fetched_at": SLOTS[0],
        "result": {"records": [{"record_id": 7}, {"record_id": RECORDS}]},
    }
    orders = CurrentOrders(spark, out_dir)
    archive_bytes = RECORDS * TEXT_BYTES

    load_bytes = measure_shuffle_bytes(
        spark,
        lambda: orders.start_from(
            records_df.union(records_df.filter("record_id < 10"))
        ),
    )
    merge_bytes = measure_shuffle_bytes(
        spark, lambda: orders.merge(make(DATASETS["order_pages"], [page]))
    )

    assert load_bytes < 1.5 * archive_bytes
    assert merge_bytes < 0.01 * archive_bytes
    outcomes_df = orders.read().groupBy("outcome").count()
    assert_same_rows(
        outcomes_df, [("unchanged", RECORDS - 1), ("updated", 1), ("inserted", 1)]
    )


def test_initial_history_load_shuffles_singleton_records_only_once(
    spark, out_dir, make, monkeypatch
):
    ids_df = spark.range(RECORDS).toDF("record_id")
    records_df = make(DATASETS["order_records"], []).unionByName(
        ids_df, allowMissingColumns=True
    )
    page = {
        "page_id": 1,
        "fetched_at": SLOTS[0],
        "result": {"records": [{"record_id": 7, "TradeID": "T1"}]},
    }
    history = OrderHistory(spark, out_dir)
    original_by_rank = ChunkedSeries.by_rank
    captured_dfs = []
    monkeypatch.setattr(
        ChunkedSeries,
        "by_rank",
        lambda df, *args: captured_dfs.append(df) or original_by_rank(df, *args),
    )

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: history.extend(make(DATASETS["order_pages"], [page]), records_df)
    )

    assert shuffle_bytes < 2 * RECORDS * DIGEST_BYTES
    assert_same_rows(captured_dfs[0].select("record_id"), [(7,), (7,)])
    assert_same_rows(
        history.read().groupBy("version_no").count(), [(1, RECORDS), (2, 1)]
    )
