"""Maximal repeats from the longest common prefix (LCP) intervals of an enhanced suffix array (Abouelhoda et al., 2004)."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple


class Repeat(NamedTuple):
    """A substring of ``length`` bytes that starts ``back`` bytes before the anchor of each segment in ``members``."""

    back: int
    length: int
    members: Sequence[int]


def _common_prefix_length(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size], "big") ^ int.from_bytes(
        second[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (prefix length, start index, exclusive end index)."""
    stack: list[tuple[int, int]] = []
    for end, lcp in enumerate(
        [*map(_common_prefix_length, sorted_strings, sorted_strings[1:]), -1], 1
    ):
        start = end - 1
        while stack and stack[-1][0] > lcp:
            length, start = stack.pop()
            yield length, start, end
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, start))


def find_maximal_repeats(
    segments: Sequence[bytes], anchors: Sequence[int], min_length: int
) -> Iterator[Repeat]:
    """Yield the maximal repeats of anchor-aligned segments, each with all its occurrences.

    A repeat can only start where the contexts left of the anchor diverge, so only suffixes starting there are
    sorted. Each LCP interval of those suffixes is right-maximal. It is also left-maximal if the bytes preceding
    its suffixes are not all equal, treating the start of each segment as a unique sentinel.
    """
    left_contexts, context_order = zip(
        *sorted((segments[i][:anchor][::-1], i) for i, anchor in enumerate(anchors))
    )
    for left_extent, low, high in iter_lcp_intervals(left_contexts):
        suffixes, members = zip(
            *sorted(
                (segments[i][anchors[i] - left_extent :], i)
                for i in context_order[low:high]
            )
        )
        preceding_bytes = [
            (
                segments[i][anchors[i] - left_extent - 1]
                if anchors[i] > left_extent
                else ~i
            )
            for i in members
        ]
        change_counts = list(
            accumulate(
                (prev != curr for prev, curr in pairwise(preceding_bytes)), initial=0
            )
        )
        for length, start, end in iter_lcp_intervals(suffixes):
            if length >= min_length and change_counts[end - 1] > change_counts[start]:
                yield Repeat(left_extent, length, members[start:end])
