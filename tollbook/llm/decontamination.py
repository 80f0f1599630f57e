"""Detect benchmark contamination in a corpus, allowing for a few word substitutions, insertions or deletions.

Documents and benchmark items are compared as lowercase words without punctuation. Items are bucketed by length
and indexed by the LSH keys from :mod:`tollbook.llm.cgk`. Each sliding window of a document is looked up in the
index, unless it shares too few word trigrams with the items to match. Candidates are verified by exact edit distance.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
)
from tollbook.llm.cgk import calibrate
from tollbook.llm.corpus import select_texts, exclude_documents
from tollbook.llm.edit_distance import find_best_match
from tollbook.llm.words import HashedWords, hash_normalised_words, ngram_hashes
from tollbook.operators.ranking import running_total
from tollbook.schema import LONG, build_schema
from tollbook.workspace import stage

MAX_EDIT_RATIO = 0.15
MIN_WORDS = 5
RECALL = 0.99
BLOCK_BYTES = 1 << 20
MAX_WINDOW = 64

_NGRAM_SIZE = 3
_WINDOW_BATCH_SIZE = 512


class _ApproximateHashSet:
    """A fast membership filter for hashes that may return false positives."""

    def __init__(self, hashes: np.ndarray):
        num_bits = min(len(hashes).bit_length() + 6, 23)
        self._shift = np.uint64(64 - num_bits)
        self._slots = np.zeros(1 << num_bits, dtype=bool)
        self._slots[hashes >> self._shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots.take((hashes >> self._shift).view(np.int64))


class _LengthBucket:
    """An LSH index of similar-length items, each fully covered by windows no wider than the shortest item."""

    def __init__(
        self, words: HashedWords, items: np.ndarray, edits: np.ndarray, recall: float
    ):
        starts = words.offsets[items]
        lengths = np.diff(words.offsets)[items]
        edits = edits[items]
        self.width = min(int(lengths.min()), MAX_WINDOW)
        # An edit changes at most three trigrams, which gives a minimum trigram count within the span of a match.
        self._least_grams = (lengths - _NGRAM_SIZE + 1 - _NGRAM_SIZE * edits).min()
        self._stretch = (lengths + edits).max()
        self._grams = _ApproximateHashSet(
            ngram_hashes(words.hashes, _NGRAM_SIZE)[
                concat_ranges(starts, np.maximum(lengths - _NGRAM_SIZE + 1, 0))
            ]
        )

        # By the pigeonhole principle, one of an item's disjoint windows has at most the average number of edits.
        self._family = calibrate(
            self.width, int((edits // (lengths // self.width)).max()), recall
        )
        window_counts = -(-lengths // self.width)
        parent_indices = np.repeat(np.arange(len(items)), window_counts)
        self._items = items[parent_indices]
        self._skipped = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts) * self.width,
            lengths[parent_indices] - self.width,
        )
        keys = np.concatenate(
            [
                keys
                for _, keys in self._keys(
                    words.hashes, starts[parent_indices] + self._skipped, 0
                )
            ]
        )
        order = np.argsort(keys, axis=None)
        self._table = keys.ravel()[order]
        self._windows = (order // keys.shape[1]).astype(np.int32)
        self._known = _ApproximateHashSet(self._table)

    def _keys(
        self, hashes: np.ndarray, starts: np.ndarray, padding: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            yield batch_starts, self._family.keys(
                hashes.take(batch_starts[:, None] + np.arange(self.width), mode="clip"),
                padding,
            )

    def _possible_starts(self, ngrams: np.ndarray) -> np.ndarray:
        if self._least_grams <= 0:
            return np.arange(len(ngrams))
        hits = np.flatnonzero(self._grams.passes(ngrams))
        span_ends = hits[self._least_grams - 1 :]
        is_dense = span_ends - hits[: len(span_ends)] < self._stretch
        lows = np.maximum(span_ends[is_dense] - self._stretch + 1, 0)
        highs = np.minimum(
            hits[: len(span_ends)][is_dense] + self._stretch - self.width + 1,
            len(ngrams),
        )
        lows[1:] = np.maximum(lows[1:], highs[:-1])
        return concat_ranges(lows, highs - lows)

    def candidates(self, words: HashedWords, ngrams: np.ndarray) -> Iterator[list[int]]:
        """Yield the document index, item index and approximate start in ``words`` for each LSH candidate match."""
        for starts, keys in self._keys(words.hashes, self._possible_starts(ngrams), 1):
            rows, columns = np.nonzero(self._known.passes(keys))
            lows, highs = (
                np.searchsorted(self._table, keys[rows, columns], side)
                for side in ("left", "right")
            )
            counts = highs - lows
            for begin, end in iter_chunk_bounds(lengths_to_offsets(counts), 1 << 20):
                encoded_windows = self._windows[
                    concat_ranges(lows[begin:end], counts[begin:end])
                ].astype(np.int64) * len(starts)
                window, row = np.divmod(
                    np.unique(
                        encoded_windows + np.repeat(rows[begin:end], counts[begin:end])
                    ),
                    len(starts),
                )
                doc_indices = (
                    np.searchsorted(words.offsets, starts[row], side="right") - 1
                )
                yield from np.column_stack(
                    [
                        doc_indices,
                        self._items[window],
                        starts[row] - self._skipped[window],
                    ]
                ).tolist()


class BenchmarkIndex:
    """A fuzzy search index over one size-limited block of benchmark items."""

    def __init__(
        self, items: pa.Array, max_edit_ratio: float, min_words: int, recall: float
    ):
        self._words = hash_normalised_words(items)
        lengths = np.diff(self._words.offsets)
        self._edits = (lengths * max_edit_ratio + 1e-9).astype(np.int64)
        eligible = np.flatnonzero(lengths >= max(min_words, 1))
        bucket_ids = (3 * np.log2(lengths[eligible])).astype(int)
        self._classes = [
            _LengthBucket(self._words, eligible[bucket_ids == b], self._edits, recall)
            for b in np.unique(bucket_ids)
        ]

    def _closest(
        self, item_idx: int, doc_hashes: np.ndarray, starts: Sequence[int]
    ) -> tuple[int, int]:
        pattern = self._words.hashes[
            self._words.offsets[item_idx] : self._words.offsets[item_idx + 1]
        ].tolist()
        margin = min(len(pattern), MAX_WINDOW) + self._edits[item_idx]
        regions = []
        for start in sorted(starts):
            if not regions or start - margin > regions[-1][1]:
                regions.append([max(start - margin, 0), 0])
            regions[-1][1] = max(start + len(pattern) + margin, 0)
        matches = (
            (find_best_match(pattern, doc_hashes[low:high].tolist()), low)
            for low, high in regions
        )
        return min((edits, low + end) for (edits, end), low in matches)

    def search(self, batch: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield the document index, item index, minimum edit distance and end word offset for each matching pair."""
        words = hash_normalised_words(batch)
        starts_by_pair = defaultdict(set)
        ngrams = ngram_hashes(words.hashes, _NGRAM_SIZE)
        for bucket in self._classes:
            for doc_idx, item_idx, start in bucket.candidates(words, ngrams):
                starts_by_pair[doc_idx, item_idx].add(start - words.offsets[doc_idx])
        for (doc_idx, item_idx), starts in starts_by_pair.items():
            edits, end = self._closest(
                item_idx,
                words.hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]],
                starts,
            )
            if edits <= self._edits[item_idx]:
                yield doc_idx, item_idx, edits, end


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: BenchmarkIndex, item_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, size=2 << 20):
        doc_indices, item_indices, edits, ends = (
            np.array(list(index.search(batch["text"])), dtype=np.int64).reshape(-1, 4).T
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "item_id": item_ids.take(item_indices),
                "edits": edits,
                "end_word": ends,
            }
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    min_words: int = MIN_WORDS,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair, with the word ``edits`` and ``end_word`` of its best match.

    A span matches an item if their word-level edit distance is at most ``max_edit_ratio`` times the item's
    length. Exact copies are always found, and copies at the edit limit are found with probability ``recall``.
    There are no false positives, and ties go to the earliest match. Null items are ignored, as are items
    shorter than ``min_words``, which would match by chance. Null and empty texts never match, and duplicate
    document rows produce duplicate results.

    The corpus is not shuffled. Items are sent to the tasks in blocks that exceed ``block_bytes`` by less than
    one item, and each block requires one scan of the corpus.
    """
    if not 0 <= max_edit_ratio <= 0.3:
        raise ValueError(
            f"the share of edits must be from 0 to 0.3, not {max_edit_ratio}"
        )
    items = (
        benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    )
    items_with_size = items.select(
        "*",
        F.xxhash64("item_id", "text").alias("order"),
        F.octet_length("text").alias("size"),
    )
    block_expr = F.expr(f"(end - size) div {block_bytes}")
    items_with_block = stage(
        running_total(items_with_size, [], "order", "size", "end").withColumn(
            "block", block_expr
        )
    )
    schema = build_schema(
        doc_id=LONG, item_id=items.schema["item_id"].dataType, edits=LONG, end_word=LONG
    )
    match_dfs = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    for (block_id,) in items_with_block.select("block").distinct().collect():
        block = items_with_block.filter(F.col("block") == block_id).toArrow()
        index = BenchmarkIndex(
            block["text"].combine_chunks(), max_edit_ratio, min_words, recall
        )
        search = partial(
            _search_batches, index=index, item_ids=block["item_id"].combine_chunks()
        )
        match_dfs.append(stage(select_texts(docs).mapInArrow(search, schema)))
    return reduce(DataFrame.unionByName, match_dfs)


def add_long_line_items(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each line long enough to identify its item (``min_words`` or more) as a row with the same ``item_id``."""
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.filter(
        F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= min_words
    )
    return benchmark.select("item_id", "text").unionByName(long_lines)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_edit_ratio: float = MAX_EDIT_RATIO
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, preserving the input schema."""
    return exclude_documents(docs, find_contamination(docs, benchmark, max_edit_ratio))
