"""Plan which chunk lengths to pack together, using only the length histogram (based on Krell et al., 2021).

Runtime and plan size depend on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort

import numpy as np

Pattern = tuple[int, ...]

MAX_FIT_STEPS = 1000
FIT_TOLERANCE = 0.02


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that exactly fill a sequence, one per column, zero-padded."""
    capacity = len(histogram) - 1
    is_usable = np.concatenate([[True], histogram[1:] > 0])
    lengths = np.flatnonzero(is_usable)
    patterns = [np.empty((3, 0), dtype=np.int64)]
    for longest in lengths[3 * lengths >= capacity][::-1]:
        remaining = capacity - longest
        middle = lengths[
            (2 * lengths >= remaining) & (lengths <= min(longest, remaining))
        ]
        middle = middle[is_usable[remaining - middle]]
        patterns.append(
            np.stack([np.full_like(middle, longest), middle, remaining - middle])
        )
    return np.concatenate(patterns, axis=1)


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, max_steps: int = MAX_FIT_STEPS
) -> np.ndarray:
    """Fit pattern counts to the length histogram by non-negative least squares.

    Runs accelerated projected gradient descent until the usage of every length changes by less than
    ``FIT_TOLERANCE`` chunks in a step. Stopping at ``max_steps`` drops no chunks, because any that the fit
    misses are packed with the residuals.
    """

    def compute_usage(counts: np.ndarray) -> np.ndarray:
        return sum(np.bincount(row, counts, len(histogram)) for row in patterns)

    def sum_per_pattern(by_length: np.ndarray) -> np.ndarray:
        by_length[0] = 0
        return sum(by_length.take(row) for row in patterns)

    # The diagonal matrix of row sums dominates the normal matrix, so their reciprocals are safe step sizes.
    step_sizes = 1 / sum_per_pattern(compute_usage(np.ones(patterns.shape[1])))
    counts = lookahead = np.zeros(patterns.shape[1])
    usage = np.zeros(len(histogram))
    for step in range(max_steps):
        prev_counts, counts = counts, np.maximum(
            lookahead - step_sizes * sum_per_pattern(usage - histogram), 0
        )
        lookahead = counts + step / (step + 3) * (counts - prev_counts)
        prev_usage = usage
        usage = compute_usage(lookahead)
        if np.abs(usage - prev_usage).max() < FIT_TOLERANCE:
            break
    return counts


def round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[list[tuple[Pattern, int]], np.ndarray]:
    """Round pattern counts to integers, capped by the available chunks, and return the plan and residual histogram.

    Rounding errors carry over to the next pattern, so small fractional counts accumulate instead of being lost.
    """
    rounded = np.diff(np.floor(np.cumsum(counts) + 0.5), prepend=0).astype(np.int64)
    plan, residual = [], histogram.tolist()
    for column, target_count in zip(
        patterns.T[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(filter(None, column))
        if count := min(
            target_count,
            *(residual[length] // pattern.count(length) for length in pattern),
        ):
            plan.append((pattern, count))
            for length in pattern:
                residual[length] -= count
    return plan, np.array(residual)


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern as a batch."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, (), n_remaining)
            )
            chunks_per_bin = min(free_space // length, n_remaining)
            n_filled = min(count, n_remaining // chunks_per_bin)
            insort(
                bins,
                (
                    free_space - chunks_per_bin * length,
                    pattern + (length,) * chunks_per_bin,
                    n_filled,
                ),
            )
            if pattern and n_filled < count:
                insort(bins, (free_space, pattern, count - n_filled))
            n_remaining -= chunks_per_bin * n_filled
    return [(pattern, count) for _, pattern, count in bins]


def plan_packing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, count) pairs that use exactly ``histogram[length]`` chunks of each length up to the capacity."""
    patterns = enumerate_exact_patterns(histogram)
    plan, residual = round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(residual)
