"""Read and write a tokenised corpus as compact binary shards.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent take a single
byte in the :mod:`tollbook.llm.varbyte` encoding. A corpus folder contains:

``ranks``
    Parquet: the ``token_id`` and ``occurrences`` for each ``rank``.
``shards/*.tok``
    The magic bytes ``TOKSVB01``; the document count; each document's id and token count (all
    little-endian 64-bit); all control bytes; all data bytes. Documents are padded to a whole control byte.
``manifest``
    Parquet: each ``shard`` with its ``first_doc_id``, its ``documents`` and ``tokens`` counts, and its
    ``start`` token offset in the corpus. The manifest is written last and only the shards it lists are read,
    so orphan files from failed or retried tasks are ignored.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.files import resolve_arrow_path, qualified
from tollbook.llm import varbyte
from tollbook.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    get_bytes_and_offsets,
)
from tollbook.llm.corpus import select_texts
from tollbook.llm.tokenizing import (
    END_ID,
    TEXT_BATCH_BYTES,
    broadcast_tokenizer,
    worker_encoder,
)
from tollbook.operators.ranking import running_total
from tollbook.workspace import stage

SHARD_BYTES = 16 << 20

_MAGIC_BYTES = b"TOKSVB01"
_DECODED_GROUPS = 1 << 16
_RANKS_SCHEMA = "rank long, token_id long, occurrences long"
_SHARD_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, documents long, tokens long"
)


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids. The first row of each batch also stores the batch's token frequencies."""
    encoder = worker_encoder(tokenizer.value, end_id)
    for batch in split_batches_by_bytes(batches, size=TEXT_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        count_offsets = np.minimum(np.arange(len(offsets)), 1) * len(distinct_ids)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
                "token_id": to_list_array(distinct_ids, count_offsets),
                "occurrences": to_list_array(counts[distinct_ids], count_offsets),
            }
        )


def _group_offsets(n_tokens: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(-(-n_tokens // varbyte.GROUP_SIZE))


def _encode(
    batches: Iterator[pa.RecordBatch], ranked_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    rank_by_id = np.zeros(ranked_ids.max(initial=0) + 1, dtype=np.uint32)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
    for batch in split_batches_by_bytes(batches, "ids"):
        n_tokens, (id_bytes, _) = batch["n_tokens"].to_numpy(), get_bytes_and_offsets(
            batch["ids"]
        )
        ranks = rank_by_id.take(id_bytes.view(f"<u{len(id_bytes) // n_tokens.sum()}"))
        control, data = varbyte.encode(
            np.insert(
                ranks, np.repeat(n_tokens.cumsum(), -n_tokens % varbyte.GROUP_SIZE), 0
            )
        )
        group_offsets = _group_offsets(n_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": batch["n_tokens"],
                "control": to_binary_array(control, group_offsets),
                "data": to_binary_array(
                    data, varbyte.data_offsets(control)[group_offsets]
                ),
            }
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(folder)
    filesystem.create_dir(path)
    for batch in split_batches_by_bytes(batches, "data", shard_bytes):
        filename = f"{uuid.uuid4().hex}.tok"
        index = np.column_stack([batch["doc_id"], batch["n_tokens"]]).astype("<i8")
        with filesystem.open_output_stream(f"{path}/{filename}") as shard:
            shard.write(
                _MAGIC_BYTES + len(index).to_bytes(8, "little") + index.tobytes()
            )
            shard.write(get_bytes_and_offsets(batch["control"])[0])
            shard.write(get_bytes_and_offsets(batch["data"])[0])
        yield pa.record_batch(
            {
                "shard": [filename],
                "first_doc_id": [index[0, 0]],
                "last_doc_id": [index[-1, 0]],
                "documents": [len(index)],
                "tokens": [index[:, 1].sum()],
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenise every text, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``, duplicate rows are preserved, and empty input produces an
    empty manifest. Frequency ties are broken by token id. Texts are tokenised once, and only their encoded ids
    are shuffled. The ranking is collected to the driver; its size is bounded by the vocabulary size.
    """
    spark = docs.sparkSession
    tokenized = stage(
        select_texts(docs).mapInArrow(
            partial(
                _tokenize,
                tokenizer=broadcast_tokenizer(spark, tokenizer),
                end_id=end_id,
            ),
            "doc_id long, n_tokens long, ids binary, token_id array<long>, occurrences array<long>",
        ),
        compression="zstd",
    )
    token_counts = (
        tokenized.select(F.inline(F.arrays_zip("token_id", "occurrences")))
        .groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
        .sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    )
    ranks = token_counts.add_column(0, "rank", pa.array(np.arange(len(token_counts))))
    spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/ranks"
    )

    shards = stage(
        tokenized.select("doc_id", "n_tokens", "ids")
        .mapInArrow(
            partial(_encode, ranked_ids=token_counts["token_id"].to_numpy()),
            "doc_id long, n_tokens long, control binary, data binary",
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(
                _write_shards,
                folder=qualified(spark, f"{folder}/shards"),
                shard_bytes=shard_bytes,
            ),
            _SHARD_SCHEMA,
        )
    )
    shards_with_sort_key = shards.withColumn(
        "place", F.struct("first_doc_id", "last_doc_id", "shard")
    )
    manifest = running_total(shards_with_sort_key, [], "place", "tokens", "end")
    manifest.selectExpr(*shards.columns, "end - tokens AS start").write.parquet(
        f"{folder}/manifest"
    )


def _decode_shard(
    content: bytes, start: int, ranked_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if not content.startswith(_MAGIC_BYTES):
        raise ValueError("not a shard of token ids")
    n_docs = int.from_bytes(content[8:16], "little")
    doc_ids, n_tokens = (
        np.frombuffer(content, "<i8", 2 * n_docs, 16).reshape(n_docs, 2).T
    )
    group_offsets = _group_offsets(n_tokens)
    token_offsets = start + lengths_to_offsets(n_tokens)
    control, data = np.split(
        np.frombuffer(content, np.uint8, offset=16 + 16 * n_docs), [group_offsets[-1]]
    )
    data_offsets = varbyte.data_offsets(control)[group_offsets]
    if data_offsets[-1] != len(data):
        raise ValueError("a shard of token ids is damaged")
    for first, end in iter_chunk_bounds(group_offsets, _DECODED_GROUPS):
        ranks = varbyte.decode(
            control[group_offsets[first] : group_offsets[end]],
            data[data_offsets[first] : data_offsets[end]],
        )
        lengths = n_tokens[first:end]
        padding_indices = concat_ranges(
            (group_offsets[first:end] - group_offsets[first]) * varbyte.GROUP_SIZE
            + lengths,
            -lengths % varbyte.GROUP_SIZE,
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:end],
                "start": token_offsets[first:end],
                "n_tokens": lengths,
                "ids": to_binary_array(
                    ranked_ids.take(np.delete(ranks, padding_indices)),
                    lengths_to_offsets(lengths),
                ),
            }
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, ranked_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{entry['shard']}") as shard:
            yield from _decode_shard(shard.read(), entry["start"], ranked_ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    manifest = spark.read.schema("shard string, start long").parquet(
        f"{folder}/manifest"
    )
    read_shards = partial(
        _read_shards,
        folder=qualified(spark, f"{folder}/shards"),
        ranked_ids=ranks["token_id"].to_numpy().astype("<u4"),
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
