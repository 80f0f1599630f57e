"""Locality-sensitive hashing (LSH) for edit distance, based on CGK embeddings.

A CGK random walk (Chakraborty, Goldenberg and Koucký, 2016) emits the current symbol at each step, then advances
its pointer by a random bit that depends on the step and the symbol. Walks over similar sequences resynchronise
after an edit, so a small edit distance maps to a small Hamming distance. Each hash key samples a few positions
of the embedding, and multiple walks and samples are used to improve recall (Zhang and Zhang, 2017).
"""

from dataclasses import dataclass

import numpy as np

SAMPLES_PER_WALK = 8
SAMPLED_POSITIONS = 3
MIN_WALKS = 8
MAX_WALKS = 1024

_CALIBRATION_TRIALS = 500


@dataclass(frozen=True)
class WalkHashes:
    """An LSH family: random ``coins`` per step and walk, and the ``steps`` and ``weights`` of each walk's samples."""

    coins: np.ndarray
    steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, width: int, num_walks: int) -> "WalkHashes":
        """Generate a random family for windows of ``width`` symbols, with positions stratified across each walk."""
        rng = np.random.default_rng([width, num_walks])
        shape = (SAMPLED_POSITIONS, SAMPLES_PER_WALK, num_walks)
        relative_positions = (
            np.arange(SAMPLED_POSITIONS)[:, None, None] + rng.random(shape)
        ) / SAMPLED_POSITIONS
        coins = rng.integers(1 << 64, size=(2 * width, num_walks), dtype=np.uint64) | 1
        weights = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
        return cls(
            coins.astype(np.uint32),
            (relative_positions * 2 * width).astype(np.intp),
            weights,
        )

    def keys(self, windows: np.ndarray, padding: int) -> np.ndarray:
        """Return one row of hash keys per window. Walks emit ``padding`` once past the end of the window."""
        num_windows, width = windows.shape
        symbols = np.full((num_windows, 2 * width), padding, dtype=np.uint32)
        symbols[:, :width] = windows
        walks = np.arange(self.coins.shape[1])
        pointers = np.tile(np.arange(num_windows) * 2 * width, (len(walks), 1))
        embeddings = np.empty(
            (len(self.coins), len(walks), num_windows), dtype=np.uint32
        )
        for emitted, coins in zip(embeddings, self.coins[:, :, None]):
            symbols.take(pointers, out=emitted, mode="clip")
            pointers += emitted * coins >> 31
        keys = sum(
            embeddings[steps, walks] * weights[:, :, None]
            for steps, weights in zip(self.steps, self.weights)
        )
        return keys.reshape(SAMPLES_PER_WALK * len(walks), num_windows).T


def _apply_random_edits(
    symbols: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a randomly edited copy of ``symbols``, truncated or padded with random symbols to the same length."""
    edited = list(symbols)
    new_symbols = rng.integers(1 << 32, size=2 * num_edits).tolist()
    for edit_type in rng.integers(3, size=num_edits).tolist():
        position = rng.integers(len(edited))
        edited[position : position + (edit_type > 0)] = [new_symbols.pop()] * (
            edit_type < 2
        )
    return (edited + new_symbols)[: len(symbols)]


def calibrate(width: int, num_edits: int, recall: float) -> WalkHashes:
    """Return an LSH family with enough walks to reach ``recall`` on windows with ``num_edits`` random edits."""
    rng = np.random.default_rng(width)
    num_walks = MIN_WALKS
    originals = rng.integers(1 << 32, size=(_CALIBRATION_TRIALS, width))
    edited = np.array(
        [_apply_random_edits(row, num_edits, rng) for row in originals.tolist()]
    )
    while num_walks <= MAX_WALKS:
        family = WalkHashes.draw(width, num_walks)
        if (family.keys(originals, 0) == family.keys(edited, 1)).any(
            axis=1
        ).mean() >= recall:
            return family
        num_walks += num_walks // 2
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall} at {num_edits} edits in {width} symbols"
    )
