r"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

Boundaries are computed for a whole block by comparing adjacent bytes, and match the standard GPT-2 regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from galebook.llm.arrays import RaggedArray, concat_ranges

# Suffixes that form a separate pre-token together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}


class PreTokenizer:
    """Splits UTF-8 texts into pre-tokens. Each of the ``special_tokens`` is always a pre-token of its own."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._ascii_kinds = bytes(
            _classify_code_point(code_point) for code_point in range(128)
        ).ljust(256, b"\0")
        self._kinds: np.ndarray | None = None

    def borders(self, texts: RaggedArray) -> np.ndarray:
        """Return the start offset of each pre-token in ``texts.values``, followed by the final end offset."""
        data = texts.values
        special_starts, special_ends = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[
            np.concatenate([texts.offsets, special_starts, special_ends])
        ] = True

        char_classes = self._kind_per_byte(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        _detach_last_spaces(data, char_classes == _SPACE, is_hard_boundary, is_boundary)
        _split_contractions(data, is_hard_boundary, is_boundary)
        is_boundary[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        spans = []
        if self._special:
            data = texts.values.data
            offsets = texts.offsets.tolist()
            for start, end in zip(offsets, offsets[1:]):
                spans += [
                    match.span() for match in self._special.finditer(data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kind_per_byte(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        if self._kinds is None:
            self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._kinds[code_point] = _classify_code_point(code_point)
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def _classify_code_point(code_point: int) -> int:
    """Classify a code point using the tokenizers library, so that both use the same Unicode version."""
    splitter = ByteLevel(add_prefix_space=False)
    for char_class, example in _EXAMPLES.items():
        if len(splitter.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _SPACE


def _detach_last_spaces(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching it to the word if it is an ASCII space."""
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True


def _split_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_hard_boundary[matches + offset]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
