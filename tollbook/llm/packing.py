"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tollbook.llm.corpus import select_texts
from tollbook.llm.packing_plan import Pattern, plan_packing
from tollbook.llm.tokenizing import (
    END_ID,
    TEXT_BATCH_BYTES,
    broadcast_tokenizer,
    worker_encoder,
)
from tollbook.operators.ranking import number_rows
from tollbook.workspace import stage

MAX_SEQUENCE_LENGTH = 2048


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer.value, end_id)
    for batch in split_batches_by_bytes(batches, size=TEXT_BATCH_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_idx = offsets_to_parent_indices(chunk_offsets)
        chunk_idx = np.arange(chunk_offsets[-1])
        boundaries = np.concatenate(
            [
                [0],
                offsets[doc_idx + 1]
                - (chunk_offsets[doc_idx + 1] - 1 - chunk_idx) * capacity,
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": (chunk_idx - chunk_offsets[doc_idx]).astype(np.int32),
                "start": boundaries[:-1] - offsets[doc_idx],
                "length": np.diff(boundaries),
                "ids": to_binary_array(token_ids.astype("<u4"), boundaries),
            }
        )


def chunk_documents(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split documents that exceed ``capacity`` into chunks.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document, ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's first chunk can be shorter than
    ``capacity``. A null or empty text yields one chunk containing only ``end_id``. Duplicate input rows
    produce duplicate chunks.
    """
    chunk_fn = partial(
        _chunk_batches,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer),
        end_id=end_id,
        capacity=capacity,
    )
    return select_texts(docs).mapInArrow(
        chunk_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_slot_table(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """Return the preceding chunk count, first sequence ID and offset of every pattern slot, by ascending length."""
    first_sequences = accumulate((repeats for _, repeats in plan), initial=0)
    slots = sorted(
        (length, repeats, first_sequence, offset)
        for (pattern, repeats), first_sequence in zip(plan, first_sequences)
        for length, offset in zip(pattern, accumulate(pattern, initial=0))
    )
    _, repeats, first_sequence, offset = (
        np.array(slots, dtype=np.int64).reshape(-1, 4).T
    )
    return np.stack([lengths_to_offsets(repeats)[:-1], first_sequence, offset])


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Sequences are contiguous from offset 0.

    Pattern counts are fitted to the length histogram by non-negative least squares, and the residual after
    rounding is packed with best-fit decreasing. Chunks are numbered by ``length``, with ``doc_id`` and ``piece``
    as tie-breakers, and fill the plan's slots in that order. The numbering is range-partitioned, so a very
    common length is spread over many tasks. Other columns, such as the token IDs, are shuffled only once.
    """
    passthrough_columns = [
        name for name in chunks.columns if name not in ("sequence_id", "offset")
    ]
    keyed = chunks.select(
        F.struct(*passthrough_columns).alias("row"),
        F.monotonically_increasing_id().alias("key"),
    )
    staged = stage(keyed, compression="zstd")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in staged.groupBy("row.length").count().collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        histogram[length] = count
    # Each length has at most about capacity / 4 patterns, regardless of corpus size.
    slots = chunks.sparkSession.sparkContext.broadcast(
        _build_slot_table(plan_packing(histogram))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(positions: pa.Array) -> pa.Array:
        n_preceding, first_sequence, offset = slots.value
        chunk_idx = positions.to_numpy() - 1
        slot_idx = np.searchsorted(n_preceding, chunk_idx, side="right") - 1
        sequence_ids = first_sequence[slot_idx] + chunk_idx - n_preceding[slot_idx]
        return pa.StructArray.from_arrays(
            [sequence_ids, offset[slot_idx]], names=["sequence_id", "offset"]
        )

    sort_keys = staged.select("row.length", "row.doc_id", "row.piece", "key")
    assignments = number_rows(sort_keys, sort_keys.columns).select(
        "key", assign_slots("position").alias("place")
    )
    return staged.join(assignments.hint("shuffle_hash"), "key").select(
        "row.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, token ``ids``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )
