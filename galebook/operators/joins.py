"""Join a large DataFrame to a lookup table when the join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galebook.functions.values import quoted
from galebook.workspace import checkpoint_and_count

BROADCAST_BYTES = 64 << 20
HASH_ENTRY_BYTES = 80
ROWS_PER_SHARD = 2_000_000


class Lookup:
    """A flat lookup table with few rows per ``key``, checkpointed and sized once for reuse across joins.

    Tables up to ``broadcast_bytes`` are broadcast to avoid shuffling the other side. Above that threshold
    both sides are shuffled, and every key with more than ``rows_per_shard`` rows is salted across
    several tasks. Pass ``rows_per_shard=None`` to skip hot key detection when there cannot be any.
    Joins are null-safe.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        *,
        broadcast_bytes: int = BROADCAST_BYTES,
        rows_per_shard: int | None = ROWS_PER_SHARD,
    ) -> None:
        self.table, size_bytes = checkpoint_and_count(table, _row_size(table))
        self.is_empty = size_bytes == 0
        self._key = key
        self._broadcast_bytes = broadcast_bytes
        self._rows_per_shard = rows_per_shard
        self._fits_in_memory = size_bytes <= broadcast_bytes

    def join(
        self, df: DataFrame, how: str = "inner", on: Sequence[str] = ()
    ) -> DataFrame:
        """``rows`` with the lookup's other columns. ``on`` names their key, if it is spelled differently."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined as {how!r}")
        on = on or self._key
        lookup_df = self.table.withColumnsRenamed(dict(zip(self._key, on, strict=True)))
        if self._fits_in_memory:
            return join_null_safe(df, F.broadcast(lookup_df), on, how)
        if self._rows_per_shard is None:
            return join_null_safe(df, lookup_df.hint("merge"), on, how)
        return self._join_in_shards(df, lookup_df, on, how)

    def _join_in_shards(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Salt the hot keys of ``df`` and replicate only their ``lookup_df`` rows, once per salt value."""
        counts = df.groupBy(*on).agg(
            F.ceil(F.count("*") / self._rows_per_shard).alias("_shards")
        )
        hot_keys = Lookup(
            counts.filter("_shards > 1"),
            on,
            broadcast_bytes=self._broadcast_bytes,
            rows_per_shard=None,
        )
        num_shards = F.coalesce("_shards", F.lit(1))
        hashable_cols = [
            quoted(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        # The partition ID spreads exact duplicates. Unlike a random salt, it is deterministic across task retries.
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_shards)
        salted = hot_keys.join(df, "left").withColumn("_shard", salt)
        replicated = hot_keys.join(lookup_df, "left").withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return join_null_safe(
            salted, replicated.hint("merge"), [*on, "_shard"], how
        ).drop("_shard", "_shards")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup`."""
    return Lookup(lookup_df, on).join(df, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the ``on`` columns using null-safe equality, keeping the key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def count_and_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count of a flat table and its estimated broadcast size in bytes."""
    row_count, size_bytes = df.agg(F.count("*"), F.sum(_row_size(df))).first()
    return row_count, size_bytes or 0


def _row_size(df: DataFrame) -> Column:
    """Estimate a row's size in bytes: hash entry overhead, 8 bytes per column, and string and binary lengths."""
    lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return F.expr(" + ".join([f"{HASH_ENTRY_BYTES + 8 * len(df.columns)}L", *lengths]))
