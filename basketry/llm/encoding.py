"""Encode text to token ids with a ``tokenizers`` file. Most words in a corpus repeat, so ids are cached per word."""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from basketry.llm.frames import to_utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger slices contain more repeated words, but their intermediate arrays take about ten times the slice size.
ENCODING_SLICE_BYTES = 2**21

# Cache size limit. Appending words copies the cache, so a worker briefly uses twice this much memory.
_MAX_KNOWN_BYTES = 2**24
_WORDS_PER_CALL = 128
_SEPARATOR = " quartz"

# Bytes that can start a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORD_END_CHARS = " \n.,;:!?"
_IS_WORD_END = np.isin(np.arange(256), list(_WORD_END_CHARS.encode()))

_PROBE_TEXT = "It's one of the  best,\n \tor so\u00a0 they say: 12 345 éé ... "


class TokenEncoder:
    """Caching encoder that returns the same ids as tokenizing whole texts without adding special tokens.

    The tokenizer must split at the space before a word and at the punctuation after one, as word-level and byte-level
    tokenizers do. The constructor checks this on a probe text and raises ``ValueError`` if the ids differ.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())
        self._separator = self._plain(_SEPARATOR)
        if not np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[0], self._plain(_PROBE_TEXT)
        ):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null."""
        # Arrow's allocator would otherwise retain the memory of every old copy of the cache.
        pa.default_memory_pool().release_unused()
        text_bytes = to_utf8_bytes(texts)
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data[:-1] <= ord(max(_WORD_END_CHARS)))
        is_space_before_word = (data[candidates] == ord(" ")) & ~_MAY_BEGIN_SPACE[
            data[candidates + 1]
        ]
        is_boundary[candidates] = (
            is_space_before_word
            | _IS_WORD_END[data[candidates]] & _IS_LETTER[data[candidates - 1]]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        _, id_offsets, id_buffer = (
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        ends = (
            np.frombuffer(id_offsets, np.int64)[
                np.searchsorted(word_offsets, text_offsets[1:])
            ]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(
            np.frombuffer(id_buffer, np.uint32, ends[-1]).astype(TOKEN_ID_DTYPE),
            ends[:-1],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. The cache uses Arrow arrays, a quarter of the size of a dict."""
        if self._words.nbytes + self._ids.nbytes > _MAX_KNOWN_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        decoded_words = [
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        batches = (
            decoded_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(decoded_words), _WORDS_PER_CALL)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._tokenize(batch)],
            pa.large_binary(),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> list[bytes]:
        """Tokenize the words in one separator-delimited call where possible, twice as fast as one call per word."""
        ids = self._plain(
            _SEPARATOR.join(
                [*(word if word[0] in _WORD_END_CHARS else "" for word in words), ""]
            )
        )
        ends = np.flatnonzero(ids == self._separator[0]).tolist()
        if len(self._separator) != 1 or len(ends) != len(words):
            return [self._plain(word).tobytes() for word in words]
        return [
            (
                ids[prev_end + 1 : end]
                if word[0] in _WORD_END_CHARS
                else self._plain(word)
            ).tobytes()
            for word, prev_end, end in zip(words, [-1, *ends], ends, strict=False)
        ]

    def _plain(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TokenEncoder]:
    """Read the tokenizer file on the driver, broadcast it, and return a getter for the worker's cached encoder."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> TokenEncoder:
    return TokenEncoder(definition)
