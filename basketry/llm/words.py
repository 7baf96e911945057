"""Vectorized text normalization, tokenization and word hashing with NumPy."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa

from basketry.llm.frames import to_utf8_bytes

# An odd base for polynomial hashes (2^64 divided by the golden ratio), and the two SplitMix64 multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 output function."""
    values = values.astype(np.uint64) + _HASH_BASE
    values = (values ^ values >> 30) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31


def normalize_code_points(
    texts: pa.Array, digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one array of lowercase code points, and their start offsets followed by the array length.

    Letters are kept, as are digits if ``digits`` is set; all other characters become 0. A 0 separator is also inserted
    before, between and after the texts.
    """
    strings = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    return _build_normalization_table(digits).take(code_points), np.cumsum(
        [1, *(len(string) + 1 for string in strings)]
    )


class TokenizedTexts:
    """A batch of texts tokenized into case-insensitive alphanumeric words.

    For each word, ``text_no`` is the index of its text, and ``starts`` and ``lengths`` give its span in code points.
    """

    def __init__(self, texts: pa.Array):
        code_points, text_starts = normalize_code_points(texts, digits=True)
        boundaries = np.flatnonzero(np.diff(code_points > 0)) + 1
        self._first = boundaries[::2]
        self.counts = np.diff(np.searchsorted(self._first, text_starts))
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = self._first - text_starts[self.text_no]
        self.lengths = boundaries[1::2] - self._first
        self._sums = np.cumsum(code_points * _powers(_HASH_BASE, len(code_points)))
        self._unshift = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))[
            self._first
        ]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return splitmix64(
            (self._sums[self._first + lengths - 1] - self._sums[self._first - 1])
            * self._unshift
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _build_normalization_table(digits: bool) -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_word_char = (
        np.char.isalnum(characters) if digits else np.char.isalpha(characters)
    )
    table = np.zeros(len(characters), np.uint32)
    table[is_word_char] = (
        np.char.lower(characters[is_word_char]).astype("U1").view(np.uint32)
    )
    return table
