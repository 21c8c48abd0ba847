"""Split a backlog into batches, so that an interrupted job loses at most one batch of work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKLOG_BATCHES = 2


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = BACKLOG_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` equal time intervals of ``arrival_col``, which must be non-null."""
    if num_batches < 1:
        raise ValueError("There has to be at least one batch")
    min_time, max_time = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_time == max_time:
        return [df]
    batches = []
    for index in range(1, num_batches):
        boundary = (
            f"TIMESTAMP_NTZ '{min_time + (max_time - min_time) * index / num_batches}'"
        )
        batches.append(df.filter(f"{arrival_col} < {boundary}"))
        df = df.filter(f"{arrival_col} >= {boundary}")
    return [*batches, df]
