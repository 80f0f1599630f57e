"""A prefilter that counts how many of an item's tokens occur elsewhere, shuffling only a few bytes per token.

Most shingles or fingerprint blocks in a corpus are unique, and one row for each would dominate any join on
them. Instead, the tokens of a bundle of items are packed by hash range for the shuffle, and duplicate flags are
returned in the same order, so tokens need no item id. Tokens are truncated before the shuffle, so counts can be
overestimated but never underestimated: filtering out items with low counts causes no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tollbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_offsets,
    argsort_hashes,
)

TOKENS_PER_PARTITION = 2_000_000
# Counts both items and tokens, so that items without tokens also count towards the limit.
BUNDLE_SIZE = 400_000

_HOT_TOKEN_MIN_COUNT = 4
_HOT_TOKEN_SLOTS = 1 << 19
_PACKED_SCHEMA = "part long, content binary, bundle long, items binary, parts binary"

# One row per item, the tokens concatenated in item order, and the token count per item.
TokenisedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]
TokeniseFn = Callable[[Iterator[pa.RecordBatch]], Iterator[TokenisedBatch]]


def _get_partition_ids(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(
        np.min_scalar_type(n_ranges)
    )


def _pack_by_partition(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(parts, kind="stable")
    bounds = find_run_offsets(parts[order])
    packed = {
        name: to_binary_array(values.take(order), bounds)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"part": parts[order[bounds[:-1]]].astype(np.int64), **packed}
    )


def partition_by_hash(
    hashes: np.ndarray, n_ranges: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty hash range (``part``), with each column's values for that range packed as bytes."""
    return _pack_by_partition(_get_partition_ids(hashes, n_ranges), **columns)


def unpack_column(packed: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a column produced by :func:`partition_by_hash` into a flat array in row order."""
    return get_bytes_and_offsets(packed.combine_chunks())[0].view(dtype)


def _is_repeated(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(sorted_values) + 1, dtype=bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1] | equals_previous[1:]


def _find_hot_token_positions(tokens: np.ndarray) -> np.ndarray:
    """Return all positions of tokens that occur at least ``_HOT_TOKEN_MIN_COUNT`` times, grouped by token.

    A few less frequent duplicate tokens may also be included.
    """
    # Sorting truncated values without their positions is several times faster, and leaves few tokens to compare in full.
    truncated = tokens.astype(np.uint32)
    lag = _HOT_TOKEN_MIN_COUNT - 1
    sorted_values = np.sort(truncated)
    may_be_hot = np.zeros(_HOT_TOKEN_SLOTS, dtype=bool)
    may_be_hot[
        sorted_values[lag:][sorted_values[lag:] == sorted_values[:-lag]]
        & (_HOT_TOKEN_SLOTS - 1)
    ] = True
    positions = np.flatnonzero(may_be_hot.take(truncated & (_HOT_TOKEN_SLOTS - 1)))
    positions = positions[argsort_hashes(tokens[positions])]
    return positions[_is_repeated(tokens[positions])]


def _bundle_batches(batches: Iterator[TokenisedBatch]) -> Iterator[TokenisedBatch]:
    for first_batch in batches:
        buffer = [first_batch]
        size = len(first_batch[0]) + len(first_batch[1])
        while size < BUNDLE_SIZE and (next_batch := next(batches, None)):
            buffer.append(next_batch)
            size += len(next_batch[0]) + len(next_batch[1])
        items, tokens, counts = zip(*buffer)
        yield pa.concat_batches(items), np.concatenate(tokens), np.concatenate(counts)


def _serialise_items(items: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, items.schema) as writer:
        writer.write_batch(items)
    return sink.getvalue().to_pybytes()


def _pack_bundles(
    batches: Iterator[pa.RecordBatch], tokenise: TokeniseFn, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Pack each bundle into one row of tokens per hash range, plus a metadata row.

    The metadata row has a negative ``part`` and stores the bundle's items and each token's partition id.
    """
    first_bundle_id = TaskContext.get().partitionId() << 32
    for bundle_id, (items, tokens, counts) in enumerate(
        _bundle_batches(tokenise(batches)), first_bundle_id
    ):
        # Hot tokens are known duplicates, so assign them an out-of-range partition id to avoid skew.
        # One copy still goes to the original range so that other bundles can match it.
        hot_positions = _find_hot_token_positions(tokens)
        tokens = np.concatenate(
            [
                tokens,
                tokens[hot_positions[find_run_offsets(tokens[hot_positions])[:-1]]],
            ]
        )
        parts = _get_partition_ids(tokens, n_ranges)
        parts[hot_positions] = n_ranges
        packed = _pack_by_partition(parts, content=tokens.astype(np.uint32))
        packed = packed[:-1] if len(hot_positions) else packed
        yield pa.record_batch(
            {
                "part": np.append(packed["part"], ~bundle_id),
                "content": pa.concat_arrays([packed["content"], pa.array([b""])]),
                "bundle": pa.repeat(bundle_id, len(packed) + 1),
                "items": [None] * len(packed)
                + [_serialise_items(items.append_column("_count", pa.array(counts)))],
                "parts": [None] * len(packed) + [parts.tobytes()],
            }
        )


def _flag_duplicate_tokens(packed: pa.Table) -> pa.Table:
    """Replace each token with a one-byte flag that is 1 if the token occurs more than once."""
    data, offsets = get_bytes_and_offsets(packed["content"].combine_chunks())
    indexed_tokens = data.view(np.int32).astype(np.int64) << 32 | np.arange(
        len(data) // 4
    )
    indexed_tokens.sort()
    flags = np.zeros(len(indexed_tokens), dtype=np.uint8)
    flags[indexed_tokens.compress(_is_repeated(indexed_tokens >> 32)) & 0xFFFFFFFF] = 1
    return packed.set_column(
        packed.column_names.index("content"),
        "content",
        to_binary_array(flags, offsets // 4),
    )


def _count_duplicate_flags(packed: pa.Table, n_ranges: int) -> pa.Table:
    packed = packed.sort_by("part")
    items = pa.ipc.open_stream(packed["items"][0].as_py()).read_all()
    parts = np.frombuffer(packed["parts"][0].as_py(), np.min_scalar_type(n_ranges))
    flags = np.ones(len(parts), dtype=np.uint8)
    sent_positions = np.argsort(parts, kind="stable")[
        : np.count_nonzero(parts < n_ranges)
    ]
    flags[sent_positions] = unpack_column(packed["content"], np.uint8)
    shared_counts = np.diff(
        lengths_to_offsets(flags)[lengths_to_offsets(items["_count"].to_numpy())]
    )
    return items.drop_columns("_count").append_column("shared", pa.array(shared_counts))


def count_shared_tokens(
    df: DataFrame, tokenise: TokeniseFn, n_tokens: int, item_schema: str = "item long"
) -> DataFrame:
    """Return each item with a ``shared`` count of its tokens that occur more than once.

    The first column of ``df`` is the row id. ``tokenise`` converts batches of ``df`` into items matching
    ``item_schema`` and their tokens (well-mixed unsigned 64-bit hashes). ``n_tokens`` is the estimated total
    token count, which sets the number of hash ranges and so bounds the size of each.
    """
    n_ranges = max(
        -(-n_tokens // TOKENS_PER_PARTITION),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    # Flags are matched to tokens by position, so a retried task must receive its rows in the same order.
    return (
        df.sortWithinPartitions(*df.columns)
        .mapInArrow(
            partial(_pack_bundles, tokenise=tokenise, n_ranges=n_ranges), _PACKED_SCHEMA
        )
        .groupBy("part")
        .applyInArrow(_flag_duplicate_tokens, _PACKED_SCHEMA)
        .groupBy("bundle")
        .applyInArrow(
            lambda packed: _count_duplicate_flags(packed, n_ranges),
            f"{item_schema}, shared long",
        )
    )
