"""Use Zstandard dictionaries as text models, scoring short windows by their compressed size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from galebook.llm.arrays import RaggedArray

DICTIONARY_BYTES = 128 << 10
# Shorter matches occur by chance in any text. A four-letter word with its surrounding spaces still matches.
MIN_MATCH = 6

_COMPRESSION_LEVEL = 6
_SEGMENT_BYTES = 64
_MIN_SAMPLES = 64
# Zstandard stores tiny inputs uncompressed. Appending this padding forces a compressed block.
_PADDING = bytes(24)


def train_dictionary(windows: Sequence[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a Zstandard dictionary of at most ``size`` bytes. Return empty bytes if there are no windows."""
    if not windows:
        return b""
    # The trainer counts a substring only where eight bytes remain, so without padding it skips short words.
    samples = [b" " + window + b"   " for window in windows] * (
        2 + _MIN_SAMPLES // len(windows)
    )
    dictionary = zstandard.train_dictionary(
        size, samples, k=_SEGMENT_BYTES, d=MIN_MATCH, split_point=1.0
    )
    # Pad the end: matches cannot start in a dictionary's last bytes, where the trainer puts the best segments.
    return dictionary.as_bytes() + b"\xff" * 8


def compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return the size of each binary window when compressed independently.

    The dictionary is loaded as raw content. Its entropy tables would shift every length by a byte or
    two, which is as much as a matching word saves.
    """
    if not len(windows):
        return np.zeros(0, np.int64)
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_SEGMENT_BYTES,
        dict_size=len(dictionary),
        min_match=MIN_MATCH,
        search_log=5,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)

    padded = RaggedArray.from_arrow(
        pc.binary_join_element_wise(b"", windows, _PADDING, b" ")
    )
    segments = np.stack([padded.offsets[:-1], padded.lengths], axis=1).astype(np.uint64)
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(padded.values, segments.tobytes())
    )
    return np.fromiter(map(len, frames), np.int64, len(windows))
