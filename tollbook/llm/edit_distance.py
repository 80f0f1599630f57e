"""Bit-parallel Levenshtein distance for sequences of hashable symbols (Myers, 1999)."""

from collections.abc import Hashable, Sequence
from itertools import accumulate
from os.path import commonprefix

import numpy as np

_BLOCK = 2048

Symbols = Sequence[Hashable]


def _last_row_deltas(
    pattern: Symbols, text: Symbols, first_row_delta: int
) -> list[int]:
    """Return the horizontal deltas in the last row of the distance matrix, computed one block of rows at a time."""
    deltas = [first_row_delta] * len(text)
    for start in range(0, len(pattern), _BLOCK):
        block = pattern[start : start + _BLOCK]
        symbol_masks = {}
        for position, symbol in enumerate(block):
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
        row_mask = (1 << len(block)) - 1
        last_bit = len(block) - 1
        vert_pos, vert_neg = row_mask, 0
        for column, (symbol, delta) in enumerate(zip(text, deltas)):
            match_mask = symbol_masks.get(symbol, 0) | (delta < 0)
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = vert_neg | row_mask & ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            deltas[column] = (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
            horiz_pos = horiz_pos << 1 | (delta > 0)
            horiz_neg = horiz_neg << 1 | (delta < 0)
            vert_pos = row_mask & (horiz_neg | ~(diag_zero | horiz_pos))
            vert_neg = row_mask & horiz_pos & diag_zero
    return deltas


def levenshtein_distance(left: Symbols, right: Symbols) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn one sequence into the other."""
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return len(left) + sum(_last_row_deltas(left, right, 1))


def single_gap_upper_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a cheap upper bound on the edit distance, using the best alignment with a single contiguous gap."""
    shorter, longer = sorted((left, right), key=len)
    prefix_matches = shorter == longer[: len(shorter)]
    suffix_matches = shorter == longer[len(longer) - len(shorter) :]
    max_gain = (
        (prefix_matches.view(np.int8) - suffix_matches.view(np.int8))
        .cumsum()
        .max(initial=0)
    )
    return int(len(longer) - np.count_nonzero(suffix_matches) - max_gain)


def bigram_lower_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a cheap lower bound on the edit distance of hash arrays: an edit changes at most two adjacent bigrams."""
    left_bigrams, right_bigrams = (
        hashes[:-1] * 3 + hashes[1:] for hashes in (left, right)
    )
    right_bigrams.sort()
    is_missing = np.searchsorted(right_bigrams, left_bigrams) == np.searchsorted(
        right_bigrams, left_bigrams, side="right"
    )
    run_bounds = np.flatnonzero(np.diff(is_missing, prepend=False, append=False))
    return int(((run_bounds[1::2] - run_bounds[::2] + 1) // 2).sum())


def is_within_distance(left: Symbols, right: Symbols, edits: int) -> bool:
    """Check whether the distance is at most ``edits``, trying a linear-time chunked bound first for long sequences."""
    # Each distinct symbol missing from the other sequence requires a separate edit.
    if len(set(left).difference(right)) > edits:
        return False
    num_chunks = len(left) // _BLOCK

    def get_chunk(symbols: Symbols, i: int) -> Symbols:
        return symbols[
            len(symbols) * i // num_chunks : len(symbols) * (i + 1) // num_chunks
        ]

    if (
        num_chunks > 1
        and sum(
            levenshtein_distance(get_chunk(left, i), get_chunk(right, i))
            for i in range(num_chunks)
        )
        <= edits
    ):
        return True
    return levenshtein_distance(left, right) <= edits


def find_best_match(pattern: Symbols, text: Symbols) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``."""
    distances = list(
        accumulate(_last_row_deltas(pattern, text, 0), initial=len(pattern))
    )
    return min(distances), distances.index(min(distances))
