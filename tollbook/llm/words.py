"""Word splitting and 64-bit hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    unaligned_view,
)

_SPACE = ord(" ")
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_PLAIN_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_PUNCTUATION_TRANSLATION = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_PUNCTUATION_DIGIT_TRANSLATION = _PUNCTUATION_TRANSLATION.translate(
    bytes.maketrans(b"123456789", b"000000000")
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class HashedWords(NamedTuple):
    """A flat array of word hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    uint64_view = unaligned_view(data, "<u8")
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, block_counts)
    block_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
    tail_blocks = uint64_view[
        starts[span_indices] + block_offsets
    ] & _LOW_BYTE_MASKS.take(lengths[span_indices] - block_offsets, mode="clip")
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + block_offsets.view(np.uint64)),
        lengths_to_offsets(block_counts)[:-1],
    )
    return mix64(hashes)


def _split_and_hash(
    data: np.ndarray, in_word: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> HashedWords:
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_indices = np.flatnonzero(in_word & ~continues_word[1:])
    return HashedWords(
        hash_spans(data, starts, last_indices + 1 - starts),
        np.searchsorted(starts, offsets),
    )


def hash_plain_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.frombuffer(data.tobytes().translate(_PLAIN_TRANSLATION), np.uint8)
    return _split_and_hash(data, data != _SPACE, offsets, offsets)


def hash_normalised_words(texts: pa.Array, fold_digits: bool = False) -> HashedWords:
    """Hash lowercased words without punctuation. Chinese and Japanese are unspaced, so each character is a word."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = np.frombuffer(
        data.tobytes().translate(
            _PUNCTUATION_DIGIT_TRANSLATION if fold_digits else _PUNCTUATION_TRANSLATION
        ),
        np.uint8,
    )
    in_word = data != _SPACE
    lead_offsets = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_offsets].astype(np.int32) << 8 | data.take(
        lead_offsets + 1, mode="clip"
    )
    # Match Latin-1 symbols, general punctuation and CJK punctuation by their first two UTF-8 bytes.
    for is_symbol, width in (
        (prefixes < 0xC300, 2),
        (np.isin(prefixes, [0xE280, 0xE380]), 3),
    ):
        in_word[lead_offsets[is_symbol, None] + np.arange(width)] = False
    cjk_offsets = lead_offsets[(prefixes > 0xE380) & (prefixes < 0xEA00)]
    return _split_and_hash(
        data, in_word, offsets, np.concatenate([offsets, cjk_offsets, cjk_offsets + 3])
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each position, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    combined = hashes
    for offset in range(1, size):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15)
            + padded[offset : offset + len(hashes)]
        )
    return mix64(combined)
