"""SimHash fingerprints (Charikar, 2002) and block keys for short texts.

Each word bigram votes for or against each bit, and the sign of the weighted sum sets the bit.
With uniform weights, an edit flips bits across the whole fingerprint and changes every block of a short text.
The weights are therefore heavy-tailed (Li, Samorodnitsky and Hopcroft, 2013) and resampled for each byte, so an
edit mostly flips bits in the few bytes where its bigrams have large weights and leaves the other blocks unchanged.
"""

import numpy as np

from tollbook.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from tollbook.llm.words import HashedWords, ngram_hashes

BITS = 256
LONGS = BITS // 64
BLOCKS = 8

_TAIL_POWER = 12
_PAIRS_PER_RUN = 8


def build_vote_table() -> np.ndarray:
    """Build a lookup table of eight weighted bit votes per 16-bit code (low byte: signs, high byte: weight)."""
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    return (
        (signs / np.arange(256.0, 0, -1)[:, None, None] ** _TAIL_POWER)
        .reshape(-1, 8)
        .astype(np.float32)
    )


def _group_bigrams_into_runs(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return bigram hashes with one zero-padded column per run, and the index of each text's first column.

    Texts without words are skipped. The first and last words also form bigrams with the text boundary.
    """
    nonempty_rows = np.flatnonzero(np.diff(words.offsets))
    bigram_counts = np.diff(words.offsets)[nonempty_rows] + 1
    run_offsets = lengths_to_offsets(-(-bigram_counts // _PAIRS_PER_RUN))
    bigrams = np.zeros(run_offsets[-1] * _PAIRS_PER_RUN, dtype=np.uint64)
    bigrams[concat_ranges(run_offsets[:-1] * _PAIRS_PER_RUN, bigram_counts)] = (
        ngram_hashes(np.insert(words.hashes, words.offsets[nonempty_rows], 0), 2)
    )
    return np.ascontiguousarray(bigrams.reshape(-1, _PAIRS_PER_RUN).T), run_offsets[:-1]


def simhash(words: HashedWords, vote_table: np.ndarray) -> np.ndarray:
    """Compute a fingerprint of ``LONGS`` 64-bit integers for each text that contains words.

    ``vote_table`` comes from :func:`build_vote_table`. Only the highest-weight bigram in each run of eight
    is counted, since the others would rarely outweigh it.
    """
    bigrams, run_offsets = _group_bigrams_into_runs(words)
    multipliers = mix64(np.arange(1, BITS // 32 + 1, dtype=np.uint64)) | np.uint64(1)
    fingerprints = np.empty((len(run_offsets), len(multipliers)), dtype="<u4")
    for i, multiplier in enumerate(multipliers):
        votes = vote_table.take(
            (bigrams * multiplier).view(np.uint16).max(axis=0), axis=0
        ).reshape(-1, 32)
        fingerprints[:, i] = np.packbits(np.add.reduceat(votes, run_offsets) > 0).view(
            "<u4"
        )
    return fingerprints.view("<i8")


def compute_block_keys(fingerprints: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return one row of block keys per fingerprint, each a hash of the block's index and bits."""
    longs = fingerprints.view(np.uint64)
    width = BITS // n_blocks
    keys = np.empty((len(longs), n_blocks), dtype=np.uint64)
    for block in range(n_blocks):
        long_index, shift = divmod(block * width, 64)
        bits = longs[:, long_index] >> np.uint64(shift)
        if shift + width > 64:
            bits |= longs[:, long_index + 1] << np.uint64(64 - shift)
        keys[:, block] = mix64(mix64(bits << np.uint64(64 - width)) + np.uint64(block))
    return keys
