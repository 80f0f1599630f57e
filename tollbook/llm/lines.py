"""Remove exact and near-duplicate lines, such as menus, footers and notices, across a corpus.

Lines are normalised to lowercase words, with punctuation removed and every digit replaced by 0. Two lines match
if they pass an exact word-level edit similarity check. One edit changes at most three of a line's word trigrams,
so similar lines must share one of their rarest n-grams. Only those pairs are compared (prefix filtering), with no
false negatives. N-grams and words are counted with multiplicity; otherwise all lines that repeat a few words
would be compared with each other.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tollbook.functions.binding import let
from tollbook.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_offsets,
    argsort_hashes,
)
from tollbook.llm.corpus import (
    drop_null_ids,
    select_texts,
    join_annotations,
    left_join_annotations,
)
from tollbook.llm.edit_distance import (
    is_within_distance,
    bigram_lower_bound,
    single_gap_upper_bound,
)
from tollbook.llm.expressions import count_common_bits
from tollbook.llm.linking import filter_paired_nodes, cluster_nodes, with_both
from tollbook.llm.sharing import (
    TokenisedBatch,
    count_shared_tokens,
    partition_by_hash,
    unpack_column,
)
from tollbook.llm.words import HashedWords, hash_normalised_words, ngram_hashes
from tollbook.operators.joins import join_lookup
from tollbook.workspace import release_shuffle_files, stage

MIN_SIMILARITY = 0.8
GRAMS_PER_CHUNK = 500_000

_NGRAM_SIZE = 3
# Each word sets one bit in its line's bitset, so a bit missing from another line implies a missing word.
_WORD_SET_LONGS = 16
_WORD_SET_COLUMNS = [f"set_{i}" for i in range(_WORD_SET_LONGS)]
_FEATURE_COLUMNS = ["n_bits", "each", "less", *_WORD_SET_COLUMNS]
# Comparing sketches takes quadratic time, so longer lines go straight to the exact check.
_SKETCH_WORDS = 2048
# Only used to size the prefilter's hash ranges, which avoids tokenising the texts just to count their words.
_BYTES_PER_NGRAM = 5
_LINE_SCHEMA = "doc_id long, line int, n_lines int, digest binary, n_words int"
# Per n-gram: the number of lines containing it, and the sum of the hashes of their (line, frequency) pairs.
_NGRAM_STATS_DTYPE = np.dtype(
    [("gram", np.uint64), ("size", np.int64), ("holders", np.uint64)]
)


def _lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, HashedWords]]:
    """Yield line metadata and hashed words for each batch, skipping lines without words."""
    for batch in split_batches_by_bytes(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        words, line_offsets = (
            hash_normalised_words(lines.flatten(), fold_digits=True),
            lines.offsets.to_numpy(),
        )
        non_empty = np.flatnonzero(np.diff(words.offsets))
        doc_idx, hash_buffer, lengths = (
            offsets_to_parent_indices(line_offsets)[non_empty],
            memoryview(words.hashes),
            np.diff(words.offsets)[non_empty],
        )
        digests = [
            xxhash.xxh3_128_digest(hash_buffer[start:end])
            for start, end in pairwise(words.offsets.tolist())
            if start < end
        ]
        metadata = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "line": (non_empty - line_offsets[doc_idx]).astype(np.int32),
                "n_lines": np.bincount(doc_idx)[doc_idx].astype(np.int32),
                "digest": pa.array(digests, pa.binary()),
                "n_words": lengths.astype(np.int32),
            }
        )
        yield metadata, HashedWords(words.hashes, lengths_to_offsets(lengths))


def _grams(words: HashedWords, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of ``gram`` words, padded at line boundaries, and the n-gram count per line."""
    padded = np.insert(words.hashes, np.repeat(words.offsets[:-1], gram - 1), 0)
    return ngram_hashes(padded, gram), np.diff(words.offsets) + gram - 1


def _unpack_words(words: pa.Array) -> HashedWords:
    data, offsets = get_bytes_and_offsets(words)
    return HashedWords(data.view(np.uint64), offsets // 8)


def _extract_line_ngrams(
    batches: Iterator[pa.RecordBatch], gram: int
) -> Iterator[TokenisedBatch]:
    return (
        (metadata, *_grams(words, gram))
        for metadata, words in _lines(batches)
        if len(metadata)
    )


def _count_line_ngrams(
    lines: pa.Table, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's distinct n-grams, sorted by hash, with the line's row index and their frequency in it."""
    ngrams, counts = _grams(_unpack_words(lines["words"].combine_chunks()), gram)
    order = argsort_hashes(ngrams)
    ngrams = ngrams[order]
    rows = offsets_to_parent_indices(lengths_to_offsets(counts))[order]
    run_offsets = find_run_offsets(ngrams, rows)
    return ngrams[run_offsets[:-1]], rows[run_offsets[:-1]], np.diff(run_offsets)


def _aggregate_chunk_ngrams(lines: pa.Table, gram: int, n_ranges: int) -> pa.Table:
    ngrams, rows, frequencies = _count_line_ngrams(lines, gram)
    posting_hashes = mix64(
        mix64(lines["node"].to_numpy().view(np.uint64))[rows]
        + frequencies.view(np.uint64)
    )
    run_offsets = find_run_offsets(ngrams)
    stats = np.empty(len(run_offsets) - 1, _NGRAM_STATS_DTYPE)
    stats["gram"], stats["size"] = ngrams[run_offsets[:-1]], np.diff(run_offsets)
    stats["holders"] = np.add.reduceat(posting_hashes, run_offsets[:-1])
    packed = pa.table(partition_by_hash(stats["gram"], n_ranges, tallies=stats))
    return packed.append_column("chunk", pa.repeat(lines["chunk"][0], len(packed)))


def _merge_ngram_stats(packed: pa.Table) -> pa.Table:
    """Merge partial stats and return, per chunk, the global totals of its n-grams that occur in multiple lines."""
    data, offsets = get_bytes_and_offsets(packed["tallies"].combine_chunks())
    stats = data.view(_NGRAM_STATS_DTYPE).copy()
    order = argsort_hashes(stats["gram"])
    run_offsets = find_run_offsets(stats["gram"][order])
    for name in ("size", "holders"):
        stats[name][order] = np.repeat(
            np.add.reduceat(stats[name][order], run_offsets[:-1]), np.diff(run_offsets)
        )
    shared = np.flatnonzero(stats["size"] > 1)
    totals = to_binary_array(
        stats.take(shared),
        np.searchsorted(shared, offsets // _NGRAM_STATS_DTYPE.itemsize),
    )
    return pa.table(
        {"part": packed["part"], "tallies": totals, "chunk": packed["chunk"]}
    )


def _select_rarest_buckets(lines: pa.Table, packed: pa.Table, gram: int) -> pa.Table:
    ngrams, rows, frequencies = _count_line_ngrams(lines, gram)
    totals = unpack_column(packed.sort_by("part")["tallies"], _NGRAM_STATS_DTYPE)
    signature_order = argsort_hashes(totals["holders"])
    run_offsets = find_run_offsets(totals["holders"][signature_order])
    weights = np.zeros(len(totals), dtype=np.int64)
    weights[signature_order[run_offsets[:-1]]] = np.diff(run_offsets)
    buckets = totals.take(np.flatnonzero(weights))
    weights = weights[weights > 0]

    starts, ends = (
        np.searchsorted(ngrams, buckets["gram"], side) for side in ("left", "right")
    )
    size_order = np.argsort(buckets["size"], kind="stable")
    ngram_idx = concat_ranges(starts[size_order], (ends - starts)[size_order])
    bucket_idx = np.repeat(size_order, (ends - starts)[size_order])
    line_order = np.sort(rows[ngram_idx] << 32 | np.arange(len(ngram_idx))) & 0xFFFFFFFF
    ngram_idx = ngram_idx[line_order]
    bucket_idx = bucket_idx[line_order]
    line_idx = rows[ngram_idx]
    bucket_keys = buckets["gram"][bucket_idx].view(np.int64)
    cum_weights = lengths_to_offsets(weights[bucket_idx] * frequencies[ngram_idx])
    n_remaining = (
        cum_weights[np.cumsum(np.bincount(line_idx))][line_idx] - cum_weights[:-1]
    )
    n_preceding = (
        np.bincount(rows, frequencies).astype(np.int64)[line_idx] - n_remaining
    )
    prefix_idx = np.flatnonzero(n_preceding <= lines["spare"].to_numpy()[line_idx])
    return pa.table(
        {
            "bucket": bucket_keys[prefix_idx],
            "node": lines["node"].take(line_idx[prefix_idx]),
            "before": n_preceding[prefix_idx],
            "previous": pa.array(
                bucket_keys[prefix_idx - 1],
                mask=(prefix_idx == 0)
                | (line_idx[prefix_idx - 1] != line_idx[prefix_idx]),
            ),
        }
    )


def _build_postings(lines: DataFrame, gram: int) -> DataFrame:
    """Build the prefix-filter inverted index over the shared n-grams of each ``node``.

    N-grams are ordered rarest first and indexed while the number preceding them (``before``) is at most ``spare``.
    N-grams that occur in the same lines with the same frequencies would yield the same pairs, so they are merged
    into one ``bucket``. ``previous`` is the line's preceding bucket. Each chunk of lines sends one packed partial
    aggregate per n-gram, however frequent, to that n-gram's hash range and receives the global totals back.
    """
    n_ngrams = lines.agg(F.sum(F.col("n_words") + gram - 1)).first()[0] or 0
    n_chunks = max(
        -(-n_ngrams // GRAMS_PER_CHUNK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_chunk() -> GroupedData:
        chunk = F.pmod(F.xxhash64("node"), F.lit(n_chunks)).alias("chunk")
        return lines.select(
            chunk, *(F.col(name).alias(name) for name in ("node", "spare", "words"))
        ).groupBy("chunk")

    schema = "part long, tallies binary, chunk long"
    partial_stats = group_by_chunk().applyInArrow(
        lambda chunk_lines: _aggregate_chunk_ngrams(chunk_lines, gram, n_chunks), schema
    )
    totals = partial_stats.groupBy("part").applyInArrow(_merge_ngram_stats, schema)
    return (
        group_by_chunk()
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(
            lambda chunk_lines, packed: _select_rarest_buckets(
                chunk_lines, packed, gram
            ),
            "bucket long, node long, before long, previous long",
        )
    )


def _compute_bit_weights(
    words: HashedWords, edit_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``each`` and ``less`` per line, such that any m set bits represent at least ``each * m - less`` words.

    The bound is tight where the bits with the fewest words cover ``edit_share`` of the line's words, which is
    the threshold for accepting or rejecting a pair.
    """
    width = 64 * _WORD_SET_LONGS
    lengths = np.diff(words.offsets)
    bits, counts = np.unique(
        offsets_to_parent_indices(words.offsets) * width
        + words.hashes.view(np.int64) % width,
        return_counts=True,
    )
    line_idx = bits // width
    counts = np.sort(line_idx << 32 | counts) & 0xFFFFFFFF
    threshold_idx = words.offsets[:-1] + np.minimum(
        (lengths * edit_share).astype(np.int64), lengths - 1
    )
    slopes = counts[np.searchsorted(np.cumsum(counts), threshold_idx, side="right")]
    return slopes, np.bincount(
        line_idx, np.maximum(slopes[line_idx] - counts, 0)
    ).astype(np.int64)


def _compute_line_features(
    batches: Iterator[pa.RecordBatch], edit_share: float
) -> Iterator[pa.RecordBatch]:
    """Replace each line's ``text`` with its hashed ``words``, ``sketch``, word bitset, bit count and bit weights.

    A sketch has one character per word. Equal words map to the same character, so the edit distance between
    sketches is a lower bound on the distance between lines.
    """
    for batch in split_batches_by_bytes(batches):
        hashes, offsets = words = hash_normalised_words(batch["text"], fold_digits=True)
        bits = np.zeros((len(batch), 64 * _WORD_SET_LONGS), dtype=bool)
        bits[
            offsets_to_parent_indices(offsets), hashes.view(np.int64) % bits.shape[1]
        ] = True
        word_set = np.packbits(bits, axis=1).view(np.uint64)
        n_bits = np.bitwise_count(word_set).sum(axis=1, dtype=np.int64)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "words": to_binary_array(hashes, offsets),
                "sketch": to_binary_array(hashes.astype(np.uint8) >> 1, offsets).cast(
                    pa.string()
                ),
                **dict(
                    zip(
                        _FEATURE_COLUMNS,
                        [
                            n_bits,
                            *_compute_bit_weights(words, edit_share),
                            *word_set.view(np.int64).T,
                        ],
                    )
                ),
            }
        )


def _join_line_features(
    corpus: DataFrame, lines: DataFrame, edit_share: float
) -> DataFrame:
    """Return one row per ``node``, with :func:`_compute_line_features` applied to its ``first`` occurrence."""

    def attach_text(all_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("text", F.get(all_lines, ref["line"]))
        )

    node_columns = ["node", "n_words", "spare", "copies"]
    line_refs = stage(
        lines.groupBy("first.doc_id").agg(
            F.collect_set(F.struct(*node_columns, "first.line")).alias("wanted")
        )
    )
    # Python releases query plans with a delay, so the prefilter's shuffle files could not be freed right after it ran.
    release_shuffle_files(corpus.sparkSession)
    line_texts = join_annotations(corpus, line_refs).select(
        "doc_id", F.inline(let(F.split("text", "\n"), attach_text))
    )
    # The join already co-locates duplicate rows, so grouping by their ID needs no extra shuffle.
    deduplicated = (
        line_texts.dropna()
        .groupBy("doc_id", *node_columns)
        .agg(F.min("text").alias("text"))
    )
    return deduplicated.drop("doc_id").mapInArrow(
        partial(_compute_line_features, edit_share=edit_share),
        "node long, n_words int, spare long, copies long, words binary, sketch string, "
        + ", ".join(f"{name} long" for name in _FEATURE_COLUMNS),
    )


def _max_missing_ngrams(edit_share: float, gram: int) -> Column:
    """Return the maximum number of a line's n-grams that can be missing from a similar line of any length."""
    return F.floor(F.col("n_words") * edit_share * gram)


def _find_candidate_lines(corpus: DataFrame, edit_share: float, gram: int) -> DataFrame:
    """Return all occurrences of lines that may have an exact or near duplicate.

    The corpus is tokenised once and prefiltered without shuffling its texts. Exact duplicates count as sharing
    a line's n-grams, so they always pass. Some lines that pass end up with no postings.
    """
    n_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lines = count_shared_tokens(
        corpus,
        partial(_extract_line_ngrams, gram=gram),
        n_bytes // _BYTES_PER_NGRAM,
        _LINE_SCHEMA,
    )
    return lines.filter(
        F.col("shared")
        >= F.col("n_words") + gram - 1 - _max_missing_ngrams(edit_share, gram)
    ).drop("shared")


def _cluster_similar_lines(
    corpus: DataFrame, distinct_lines: DataFrame, edit_share: float, gram: int
) -> DataFrame:
    fuzzy_candidates = distinct_lines.filter((F.col("n_words") + 1) * edit_share >= 1)
    lines = stage(
        _join_line_features(
            corpus,
            fuzzy_candidates.withColumn("spare", _max_missing_ngrams(edit_share, gram)),
            edit_share,
        )
    )

    def min_common_bits(line: Column, n_matched: Column) -> Column:
        """Return the minimum number of bits a line's bitset must share for ``n_matched`` of its words to match."""
        return (
            line["n_bits"] - (line["n_words"] + line["less"] - n_matched) / line["each"]
        )

    def is_candidate_pair(left: Column, right: Column) -> Column:
        max_length = F.greatest(left["n_words"], right["n_words"])
        max_edits = F.floor(max_length * edit_share)
        already_paired = F.coalesce(left["previous"] == right["previous"], F.lit(False))
        # At the first bucket two lines share, all preceding n-grams of either line are missing from the other.
        n_mismatched = max_length - F.least(
            *(line["n_words"] - line["before"] for line in (left, right))
        )
        has_similar_length = (
            F.least(left["n_words"], right["n_words"]) >= max_length - max_edits
        )
        # Count the common bits only once; repeating the sum makes the join's generated code too large for the JVM to compile.
        required_bits = F.greatest(
            min_common_bits(left, max_length - max_edits),
            min_common_bits(right, max_length - max_edits),
        )
        has_enough_overlap = (
            count_common_bits(left, right, _WORD_SET_COLUMNS) >= required_bits
        )
        return (
            ~already_paired
            & has_similar_length
            & (n_mismatched <= gram * max_edits)
            & has_enough_overlap
        )

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def is_within_threshold(first: np.ndarray, second: np.ndarray) -> bool:
            max_edits = int(max(len(first), len(second)) * edit_share)
            if (
                len(first) > _SKETCH_WORDS
                and bigram_lower_bound(first, second) > max_edits
            ):
                return False
            return single_gap_upper_bound(
                first, second
            ) <= max_edits or is_within_distance(
                first.tolist(), second.tolist(), max_edits
            )

        pairs = (
            [np.frombuffer(words.as_py(), np.uint64) for words in pair]
            for pair in zip(left, right)
        )
        return pa.array([is_within_threshold(*pair) for pair in pairs], pa.bool_())

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        max_length = F.greatest("left.n_words", "right.n_words")
        sketch_distance = F.call_function(
            "levenshtein",
            "left.sketch",
            "right.sketch",
            (max_length * edit_share).cast("int"),
        )
        enriched_pairs = with_both(
            pairs,
            filter_paired_nodes(
                pairs, lines.select("node", "n_words", "words", "sketch")
            ),
        )
        candidates = enriched_pairs.filter(
            (max_length > _SKETCH_WORDS) | (sketch_distance >= 0)
        )
        return candidates.filter(is_similar("left.words", "right.words"))

    # Rank the most duplicated lines first, since they are likely the originals.
    ranked_postings = _build_postings(lines, gram).join(
        lines.select("node", (-F.col("copies")).alias("rank")), "node"
    )
    release_shuffle_files(corpus.sparkSession)
    return cluster_nodes(
        ranked_postings,
        is_candidate_pair,
        verify_pairs,
        lines.select("node", "n_words", *_FEATURE_COLUMNS),
    )


def find_duplicate_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the lines to remove: ``doc_id``, zero-based ``line``, the ``kept`` occurrence and the text's ``n_lines``.

    The first occurrence by ``doc_id`` and ``line`` in each connected component is retained, including for
    duplicates within one document. Lines without words are neither counted nor removed. Edit similarity is one
    minus the word-level edit distance divided by the longer line's word count. The components are identical to
    those of an all-pairs comparison.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {min_similarity}"
        )
    # The epsilon stops floating-point rounding from rejecting a similarity exactly at the threshold.
    edit_share = 1 - min_similarity + 1e-12
    # Use shorter n-grams when the allowed edits could change every trigram.
    gram = max(min(_NGRAM_SIZE, int(1 / edit_share)), 1)
    corpus = select_texts(docs)
    position = F.struct("doc_id", "line")
    occurrences = stage(_find_candidate_lines(corpus, edit_share, gram))
    distinct_lines = stage(
        occurrences.groupBy("digest", "n_words")
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _cluster_similar_lines(corpus, distinct_lines, edit_share, gram)
    repeated_lines = stage(
        distinct_lines.join(components, "node", "left")
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("digest", "first", F.coalesce("component", "node").alias("component"))
    )
    canonical_lookup = join_lookup(
        repeated_lines,
        repeated_lines.groupBy("component").agg(F.min("first").alias("kept")),
        ["component"],
    )
    duplicates = join_lookup(occurrences, canonical_lookup, ["digest"]).filter(
        position != F.col("kept")
    )
    return duplicates.select("doc_id", "line", "kept", "n_lines")


def _apply_line_dedup(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each input ``row`` with its ``doc_id``, ``removed_lines``, deduplicated ``text`` and ``emptied`` flag."""
    removals = stage(
        find_duplicate_lines(docs, min_similarity)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("line")).alias("removed"),
            F.max("n_lines").alias("n_lines"),
        )
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        )

    has_removals = F.col("removed").isNotNull()
    return left_join_annotations(
        drop_null_ids(docs).select("doc_id", F.struct("*").alias("row")), removals
    ).select(
        "doc_id",
        F.coalesce("removed", F.array()).alias("removed_lines"),
        F.when(has_removals, let(F.split("row.text", "\n"), rebuild_text))
        .otherwise(F.col("row.text"))
        .alias("text"),
        (has_removals & (F.size("removed") == F.col("n_lines"))).alias("emptied"),
        "row",
    )


def dedup_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Return each row's ``doc_id``, ``removed_lines``, deduplicated ``text`` and ``emptied`` flag.

    See :func:`find_duplicate_lines` for which lines are removed. Null and empty texts are unchanged. Duplicate
    input rows are treated as one document, and each gets the same output row.
    """
    return _apply_line_dedup(docs.select("doc_id", "text"), min_similarity).drop("row")


def drop_duplicate_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, keeping the input columns and dropping documents that lose all words."""
    cleaned = _apply_line_dedup(docs, min_similarity).filter(~F.col("emptied"))
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
