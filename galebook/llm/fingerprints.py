"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), using only Spark SQL functions.

Each k-mer is tagged with its occurrence number so that repeats count. Each fingerprint slot selects
the first few k-mers under a random permutation, restores their text order and hashes the resulting
tuple. Two texts match in a slot only if they share those k-mers in the same order, so the fraction
of matching slots decreases with edit distance, even when the k-mer sets are identical.

The permutations are rotations of a single hash: each slot takes the k-mers that follow its own offset
on the hash ring. Each text therefore needs only two sorts, regardless of the number of slots.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galebook.functions.arrays import count_below
from galebook.functions.values import let
from galebook.llm.corpus import null_to_empty

WORD_SEPARATOR = r"\s+"
CHAR_SEPARATOR = ""

KMER_LENGTH = 2
TUPLE_SIZE = 2
SLOTS = 64

_DIGITS_PER_SLOT = 8
# A sort key packs a 32-bit hash (high bits) and a position (low bits), so sorting works on plain numeric arrays.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_KEY_RANGE = 1 << 63
_HASH_MASK = _KEY_RANGE - 1 - _POSITION_MASK


def order_min_hash(
    text: Column | str,
    *,
    separator: str = WORD_SEPARATOR,
    k: int = KMER_LENGTH,
    tuple_size: int = TUPLE_SIZE,
    slots: int = SLOTS,
) -> Column:
    """Fingerprint the full text, hashing ``tuple_size`` k-mers into eight hex digits per slot.

    A k-mer is ``k`` consecutive tokens, obtained by splitting on the regex ``separator``. For scripts
    without spaces, pass ``CHAR_SEPARATOR`` and a larger ``k``. Both ends are padded with empty tokens,
    so every text has at least one k-mer.

    Null is treated as empty text. Identical texts, including duplicate rows, get identical fingerprints,
    and hash ties are broken by position. Runs in ``O(n log n)`` for ``n`` tokens.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError(
            "The k-mer length, the tuple size and the number of slots have to be positive"
        )

    def build_fingerprint(kmers: Column) -> Column:
        return let(
            _sorted_occurrence_keys(kmers),
            lambda hash_ring: _encode_slots(kmers, hash_ring, tuple_size, slots),
        )

    return let(
        _kmer_hashes(F.split(null_to_empty(text), separator), k), build_fingerprint
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, from 0 to 1, or null if either is null."""

    def slot_matches(start: Column) -> Column:
        return F.substring(left, start, _DIGITS_PER_SLOT) == F.substring(
            right, start, _DIGITS_PER_SLOT
        )

    slot_starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(_DIGITS_PER_SLOT))
    return (
        F.array_size(F.filter(slot_starts, slot_matches))
        * _DIGITS_PER_SLOT
        / F.octet_length(right)
    )


def _kmer_hashes(tokens: Column, k: int) -> Column:
    def hash_all_kmers(token_array: Column) -> Column:
        def hash_kmer(start: Column) -> Column:
            return F.xxhash64(
                *(
                    null_to_empty(F.get(token_array, start + offset))
                    for offset in range(k)
                )
            )

        return F.transform(F.sequence(F.lit(1 - k), F.size(token_array) - 1), hash_kmer)

    return let(tokens, hash_all_kmers)


def _key(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(position.bitwiseAND(_POSITION_MASK))


def _sorted_occurrence_keys(kmers: Column) -> Column:
    """Return the sort keys of all (k-mer, occurrence number) pairs in ascending order."""

    def hash_occurrences(sorted_keys: Column) -> Column:
        def rehash(key: Column, index: Column) -> Column:
            kmer = key.bitwiseAND(_HASH_MASK)
            occurrence = F.when(
                F.get(sorted_keys, index - 1) >= kmer,
                index - count_below(sorted_keys, kmer),
            ).otherwise(0)
            return _key(F.xxhash64(kmer, occurrence), key)

        return F.sort_array(F.transform(sorted_keys, rehash))

    return let(F.sort_array(F.transform(kmers, _key)), hash_occurrences)


def _encode_slots(
    kmers: Column, hash_ring: Column, tuple_size: int, slots: int
) -> Column:
    def encode_slot(start_index: Column) -> Column:
        keys = [
            hash_ring[(start_index + offset) % F.size(hash_ring)]
            for offset in range(tuple_size)
        ]
        sorted_positions = F.sort_array(
            F.array(*(key.bitwiseAND(_POSITION_MASK) for key in keys))
        )
        hashed = F.xxhash64(
            F.transform(sorted_positions, lambda position: kmers[position])
        )
        return F.lpad(F.hex(F.shiftrightunsigned(hashed, 32)), _DIGITS_PER_SLOT, "0")

    ring_offsets = F.array(
        *(F.lit(slot * _KEY_RANGE // slots) for slot in range(slots))
    )
    start_indices = F.transform(
        ring_offsets, lambda ring_offset: count_below(hash_ring, ring_offset)
    )
    return F.lower(F.array_join(F.transform(start_indices, encode_slot), ""))
