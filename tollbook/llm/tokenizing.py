"""Batch text tokenization with a per-worker word cache, so the tokenizer is only called on cache misses."""

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tollbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from tollbook.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
TEXT_BATCH_BYTES = 1 << 19

_REMEMBERED_BYTES = 12 << 20
_SLOT_BITS = 22
_WORDS_PER_CALL = 256
# Represents a space in a byte-level vocabulary. ASCII letters map to themselves.
_BPE_SPACE_CHAR = "Ġ"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, read from ``$TOKENIZER_DIR`` by default."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _append_to_buffer(buffer: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    if size + len(values) > len(buffer):
        buffer, old_buffer = np.empty(2 * size + len(values), buffer.dtype), buffer
        buffer[:size] = old_buffer[:size]
    buffer[size : size + len(values)] = values
    return buffer


class _ListBuffer:
    """Indexed variable-length lists in a flat buffer that doubles when full. Index 0 is the empty list."""

    def __init__(self, dtype: np.dtype):
        self.values = np.empty(0, dtype)
        self.offsets = np.zeros(2, np.int32)
        self.size = 0
        self.count = 1

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = _append_to_buffer(self.values, self.size, values)
        self.offsets = _append_to_buffer(self.offsets, self.count, self.size + offsets)
        self.size, self.count = self.size + len(values), self.count + len(offsets) - 1


class TextEncoder:
    """A caching byte-level BPE encoder, several times faster than encoding each text separately.

    Byte-level BPE pre-tokenizes text with a fixed regex and never merges across those boundaries. This encoder
    splits texts where the regex is guaranteed to split and caches the token ids of each resulting word.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_supported or self._tokenizer.normalizer is not None:
            raise ValueError(
                "a byte-level BPE tokenizer without normaliser or prefix space is needed"
            )
        self._merger = Tokenizer(self._tokenizer.model)

        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._widths = np.zeros(
            max(end_id, *added_tokens, max(vocabulary.values())) + 1, dtype=np.int64
        )
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._widths[list(added_tokens)] = list(map(len, added_tokens.values()))
        self.id_type = np.dtype("<u2" if len(self._widths) <= 1 << 16 else "<u4")

        self._runs_hold_no_added_token = not any(
            re.fullmatch(b"[ A-Za-z]*", token) for token in added_tokens.values()
        )
        not_in_added_tokens = ~_build_byte_mask(b"".join(added_tokens.values()))
        self._gaps = _build_byte_mask(b" \n") & not_in_added_tokens
        self._stops = _build_byte_mask(b".,;:!?") & not_in_added_tokens
        self._letters = _build_byte_mask(
            bytes(code for code in range(128) if chr(code).isalnum())
        )
        # Exclude bytes that may start whitespace or an added token, since both affect how preceding whitespace is split.
        self._openers = ~_build_byte_mask(
            bytes(
                [
                    *range(0x21),
                    0xC2,
                    0xE1,
                    0xE2,
                    0xE3,
                    *(token[0] for token in added_tokens.values()),
                ]
            )
        )
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = _ListBuffer(np.dtype(np.uint8)), _ListBuffer(
            self.id_type
        )
        self._slots = np.zeros(1 << _SLOT_BITS, dtype=np.int32)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
        precedes_word = (
            self._gaps[data[candidates]] & self._openers[data[candidates + 1]]
        )
        is_boundary[candidates] = precedes_word | (
            self._stops[data[candidates]] & self._letters[data[candidates - 1]]
        )
        # The lookahead from a text's last byte reads into the next text, so it cannot establish a boundary.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(
        self, words: pa.Array, tokenizer_inputs: pa.Array, tokenizer: Tokenizer
    ) -> np.ndarray:
        """Encode ``tokenizer_inputs``, cache the ids under the matching ``words``, and return their cache indices."""
        inputs = tokenizer_inputs.to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        for start in range(0, len(inputs), _WORDS_PER_CALL):
            batch = [inputs[start : start + _WORDS_PER_CALL]]
            token_ids += tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        id_array, (data, offsets) = np.array(
            token_ids, dtype=self.id_type
        ), get_bytes_and_offsets(words)
        self._words.extend(data, offsets)
        self._ids.extend(
            id_array,
            np.searchsorted(lengths_to_offsets(self._widths[id_array]), offsets),
        )
        return np.arange(self._words.count - len(words), self._words.count)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, adding any misses. A hash collision is treated as a miss."""
        data, offsets = get_bytes_and_offsets(words)
        slots = (
            hash_spans(data, offsets[:-1], np.diff(offsets))
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        buffers = [
            None,
            pa.py_buffer(self._words.offsets),
            pa.py_buffer(self._words.values),
        ]
        cached_words = pa.Array.from_buffers(pa.binary(), self._words.count, buffers)
        cache_indices = self._slots.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(cached_words.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )
        )

        # The regex never splits a run of letters, so alphabetic words only need the BPE merges.
        uncached_words = words.take(misses).cast(pa.string())
        is_alpha = pc.match_substring_regex(uncached_words, "^ ?[A-Za-z]+$").to_numpy(
            zero_copy_only=False
        )
        is_alpha &= self._runs_hold_no_added_token
        alpha_words = uncached_words.filter(is_alpha)
        other_words = uncached_words.filter(~is_alpha)
        cache_indices[misses[is_alpha]] = self._learn(
            alpha_words,
            pc.replace_substring(alpha_words, " ", _BPE_SPACE_CHAR),
            self._merger,
        )
        cache_indices[misses[~is_alpha]] = self._learn(
            other_words, other_words, self._tokenizer
        )
        self._slots[slots[misses]] = cache_indices[misses]
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending the end id to each. Return the flat token ids and per-text offsets."""
        if self._words.size > _REMEMBERED_BYTES:
            self._forget()
        data, offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, offsets)
        dict_array = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._numbers(dict_array.dictionary)
        word_indices = dict_array.indices.to_numpy().astype(np.int64)

        starts = self._ids.offsets.take(cache_indices)
        token_counts = (self._ids.offsets.take(cache_indices + 1) - starts).take(
            word_indices
        )
        token_ids = self._ids.values.take(
            concat_ranges(starts.take(word_indices), token_counts)
        )
        token_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        return np.insert(
            token_ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))


@lru_cache(maxsize=1)
def worker_encoder(definition: str, end_id: int) -> TextEncoder:
    """Return this Python worker's encoder. Its bounded word cache is shared across tasks and never affects results."""
    return TextEncoder(definition, end_id)
