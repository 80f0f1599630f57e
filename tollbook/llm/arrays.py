"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return stable sort indices for well-distributed uint64 hashes, several times faster than ``argsort``."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    # The indices replaced the low bits, so sort again in the rare case that those bits affect the order.
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def iter_chunk_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Iterate over the ``[start, end)`` item indices of chunks that exceed ``size`` by less than one item."""
    return pairwise(find_run_offsets(offsets[:-1] // size).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``data`` at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of ``column``. Individual values are never split."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            get_bytes_and_offsets(batch[column])[1], size
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int]]]]:
    """Rebatch so that no group spans two batches, and yield each batch with its group bounds.

    The input must be sorted into groups by ``key``, and each group must be of bounded size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        *group_starts, _ = find_run_offsets(combined[key].to_numpy()).tolist()
        pending = [combined.slice(group_starts[-1])]
        if group_starts[-1]:
            yield combined.slice(0, group_starts[-1]), list(pairwise(group_starts))
    for last_group in pending:
        yield last_group, [(0, len(last_group))]
