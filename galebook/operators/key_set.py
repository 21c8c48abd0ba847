"""Filter rows by a set of keys without shuffling the bulk of the non-matching rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galebook.functions.values import quoted
from galebook.operators.joins import (
    BROADCAST_BYTES,
    HASH_ENTRY_BYTES,
    count_and_size,
    join_null_safe,
)

_WORDS = [f"_word{index}" for index in range(8)]
_BLOCK_BYTES = HASH_ENTRY_BYTES + 8 * (1 + len(_WORDS))
# Equivalent to 16 bits per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


class KeySet:
    """Null-safe membership filter. ``keys`` must have a flat schema and be cheap to re-read.

    Keys that fit in ``broadcast_bytes`` are broadcast, so no rows are shuffled. Otherwise, a Bloom filter of at
    most that size is broadcast, and only the rows that pass it are shuffled and joined with the keys. Results
    are exact in both cases: a saturated filter only increases the number of shuffled rows.
    """

    broadcast_bytes = BROADCAST_BYTES

    def __init__(self, keys: DataFrame) -> None:
        key_count, size_bytes = count_and_size(keys)
        self._keys, self._on = keys, keys.columns
        self._fits_in_memory = size_bytes <= self.broadcast_bytes
        self._blocks = max(
            1, min(key_count // _KEYS_PER_BLOCK, self.broadcast_bytes // _BLOCK_BYTES)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and candidate matches, without shuffling either."""
        if self._fits_in_memory:
            keys_df = F.broadcast(self._keys)
            return join_null_safe(df, keys_df, self._on, "left_anti"), join_null_safe(
                df, keys_df, self._on, "left_semi"
            )
        probed_df = self._hashed(df).join(
            F.broadcast(self._filter_for(df)), "_block", "left"
        )
        might_match = F.expr(
            " AND ".join(
                f"(getbit({word}, {_bit_position_sql(word)}) <=> 1)" for word in _WORDS
            )
        )
        columns = list(map(quoted, df.columns))
        return probed_df.filter(~might_match).select(columns), probed_df.filter(
            might_match
        ).select(columns)

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        _, candidates_df = self.split(df)
        return (
            candidates_df
            if self._fits_in_memory
            else self._compared(candidates_df, "left_semi")
        )

    def others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key is not in the set, as an (unshuffled, shuffled) pair."""
        unshuffled_df, candidates_df = self.split(df)
        return unshuffled_df, (
            df.limit(0)
            if self._fits_in_memory
            else self._compared(candidates_df, "left_anti")
        )

    def _compared(self, candidates_df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(candidates_df, self._keys.hint("merge"), self._on, how)

    def _filter_for(self, df: DataFrame) -> DataFrame:
        """Build a split block Bloom filter with one row per block. Each key sets one bit in every word of its block."""
        # Cast the keys to the types in df, because equal numbers of different types hash differently.
        keys_df = self._keys.select(
            [
                F.col(quoted(name)).try_cast(df.schema[name].dataType)
                for name in self._on
            ]
        )
        hashes_df = (
            self._hashed(keys_df.toDF(*self._on))
            .select("_hash")
            .repartition(self._block())
        )
        word_aggs = [
            F.expr(f"bit_or(shiftleft(1L, {_bit_position_sql(word)})) AS {word}")
            for word in _WORDS
        ]
        return hashes_df.groupBy(self._block().alias("_block")).agg(*word_aggs)

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*map(quoted, self._on))).withColumn(
            "_block", self._block()
        )

    def _block(self) -> Column:
        return F.pmod(F.hash("_hash"), F.lit(self._blocks))


def _bit_position_sql(word: str) -> str:
    """Return SQL for a key's bit position in ``word``. Each word uses a different six bits of the hash."""
    return f"int(shiftright(_hash, {6 * _WORDS.index(word)}) & 63)"
