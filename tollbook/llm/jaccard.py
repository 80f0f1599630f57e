"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Under any global token ordering, two sets that meet the similarity threshold share a token in their prefixes.
Candidate pairs come from an inverted index of the prefixes in ascending frequency order. Their full sets are
compared only if their prefixes also overlap under every other ordering.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import (
    split_batches_by_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tollbook.llm.corpus import select_texts, exclude_documents
from tollbook.llm.expressions import hamming_distance
from tollbook.llm.linking import filter_paired_nodes, cluster_nodes, with_both
from tollbook.llm.sharing import TokenisedBatch, count_shared_tokens
from tollbook.llm.words import ngram_hashes, hash_plain_words
from tollbook.operators.joins import join_lookup, broadcast_if_small
from tollbook.workspace import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
NUM_ORDERINGS = 3

# A token's sort key packs its frequency bucket into the high bits and a hash into this many low bits.
_HASH_BITS = 56
# Each token flips one bit of a set's parity bitmap, so Hamming distance is a lower bound on the symmetric difference.
_PARITY_LONGS = 8


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in split_batches_by_bytes(batches):
        words, sets = hash_plain_words(batch["text"]), []
        shingles = ngram_hashes(words.hashes, shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < shingle_words:
                sets.append(ngram_hashes(words.hashes[start:end], shingle_words)[:1])
            else:
                doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
                sets.append(
                    np.concatenate(
                        [
                            doc_shingles[:1],
                            doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                        ]
                    )
                )
        yield batch["doc_id"].to_numpy(), sets


def _hash_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for ids, sets in _iter_shingle_sets(batches, shingle_words):
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        yield pa.record_batch(
            {"doc_id": ids, "n_shingles": list(map(len, sets)), "digest": digests}
        )


def _flatten_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[TokenisedBatch]:
    for ids, sets in _iter_shingle_sets(batches, shingle_words):
        yield pa.record_batch({"item": ids}), np.concatenate(sets), np.array(
            list(map(len, sets))
        )


def _build_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for ids, sets in _iter_shingle_sets(batches, shingle_words):
        tokens = np.concatenate(sets).view(np.int64)
        offsets = lengths_to_offsets(list(map(len, sets)))
        num_bits = 64 * _PARITY_LONGS
        parity_bits = (
            np.bincount(
                offsets_to_parent_indices(offsets) * num_bits + tokens % num_bits,
                minlength=len(ids) * num_bits,
            )
            & 1
        )
        parity = to_list_array(
            np.packbits(parity_bits).view(np.int64),
            np.arange(len(offsets)) * _PARITY_LONGS,
        )
        yield pa.record_batch(
            {"node": ids, "tokens": to_list_array(tokens, offsets), "parity": parity}
        )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, using exact arithmetic on their overlap and summed sizes."""
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _place(frequency_bucket: Column, token_hash: Column) -> Column:
    return F.shiftleft(frequency_bucket, _HASH_BITS) + F.shiftrightunsigned(
        token_hash, 64 - _HASH_BITS
    )


def _build_prefixes(
    sets: DataFrame, threshold: Fraction, num_orderings: int
) -> DataFrame:
    """Return each ``node`` with its token count ``n`` and its ``prefixes``, one per ordering.

    The first ordering is by ascending frequency. Each subsequent one uses coarser frequency buckets and a
    different hash to break ties, so the last orderings are effectively random.
    """
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").count().filter(F.col("count") > 1)
    sort_key = _place(
        F.floor(3 * F.log2(F.coalesce("count", F.lit(1)))), F.col("token")
    )
    keys_by_node = (
        join_lookup(tokens, frequencies, ["token"], "left")
        .groupBy("node")
        .agg(F.collect_set(sort_key).alias("places"))
    )

    def build_prefix(ordering: int) -> Column:
        def rehash(key: Column) -> Column:
            return _place(
                F.shiftright(key, min(_HASH_BITS + 3 * ordering, 63)),
                F.xxhash64(key, F.lit(ordering)),
            )

        max_unmatched = (
            F.size("places").cast("long")
            * (threshold.denominator - threshold.numerator)
            / threshold.denominator
        )
        return F.slice(
            F.sort_array(F.transform("places", rehash) if ordering else "places"),
            1,
            max_unmatched.cast("int") + 1,
        )

    return keys_by_node.select(
        "node",
        F.size("places").cast("long").alias("n"),
        F.array(*map(build_prefix, range(num_orderings))).alias("prefixes"),
    )


def _build_postings(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index for the first ordering. The ``rest`` of a pair's first shared token bounds its overlap.

    Sets whose rarest tokens are still frequent rank first, as they are likely the originals of their near-duplicates.
    """
    first_prefix = F.col("prefixes")[0]
    rarity = F.aggregate(
        first_prefix, F.lit(0.0), lambda acc, key: acc - F.shiftright(key, _HASH_BITS)
    )
    postings = (
        prefixes.withColumn("rank", rarity / F.size(first_prefix))
        .select(
            "node", "n", "rank", F.posexplode(first_prefix).alias("before", "bucket")
        )
        .filter(F.shiftright("bucket", _HASH_BITS) > 0)
        .selectExpr("bucket", "node", "n", "n - before AS rest", "rank")
    )
    bucket_stats = (
        postings.groupBy("bucket")
        .agg(F.min("n").alias("least"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    can_meet_threshold = _meets_threshold(
        F.col("rest"), F.col("n") + F.col("least"), threshold
    )
    return (
        join_lookup(postings, bucket_stats, ["bucket"])
        .filter(can_meet_threshold)
        .select(postings.columns)
    )


def _cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, num_orderings: int
) -> DataFrame:
    prefixes = stage(_build_prefixes(sets, threshold, num_orderings))

    def is_candidate_pair(left: Column, right: Column) -> Column:
        total_size = left["n"] + right["n"]
        parity_distance = hamming_distance(
            left["parity"], right["parity"], _PARITY_LONGS
        )
        return _meets_threshold(
            F.least(
                left["rest"],
                right["rest"],
                F.shiftright(total_size - parity_distance, 1),
            ),
            total_size,
            threshold,
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        overlap_conditions = [
            F.arrays_overlap(F.col("left.prefixes")[k], F.col("right.prefixes")[k])
            for k in range(num_orderings)
        ]
        prefix_matches = with_both(pairs, filter_paired_nodes(pairs, prefixes)).filter(
            reduce(and_, overlap_conditions)
        )
        candidates = prefix_matches.selectExpr("a", "b", "left.n + right.n AS n")
        overlap = F.size(F.array_intersect("left.tokens", "right.tokens"))
        return with_both(candidates, filter_paired_nodes(pairs, sets)).filter(
            _meets_threshold(overlap, F.col("n"), threshold)
        )

    return cluster_nodes(
        _build_postings(prefixes, threshold).join(sets.drop("tokens"), "node"),
        is_candidate_pair,
        verify_pairs,
    )


def find_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    num_orderings: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum ID in its connected component).

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the 64-bit hashes
    of its distinct shingles; a text shorter than one shingle counts as a single shingle. Documents are connected
    if their Jaccard similarity is at least ``threshold``. Null texts and texts without words never match, and
    duplicate input rows produce duplicate results.

    Identical sets are deduplicated to one representative before the join. A set whose rarest-first prefix contains
    only tokens unique to it cannot match any other set, so it is pruned before tokens are exploded into rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    corpus = select_texts(docs)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    digests = stage(
        corpus.mapInArrow(
            partial(_hash_shingle_sets, shingle_words=shingle_words),
            "doc_id long, n_shingles long, digest binary",
        )
    )
    non_empty = digests.filter("n_shingles > 0")
    representatives = stage(
        non_empty.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node"))
    )

    num_tokens = digests.agg(F.sum("n_shingles")).first()[0] or 0
    shared_counts = count_shared_tokens(
        corpus, partial(_flatten_shingle_sets, shingle_words=shingle_words), num_tokens
    )
    candidate_ids = stage(
        representatives.join(shared_counts, F.col("node") == F.col("item"))
        .filter(
            F.col("shared") * exact_threshold.denominator
            >= F.col("n_shingles") * exact_threshold.numerator
        )
        .select(F.col("node").alias("doc_id"))
    )
    sets = stage(
        corpus.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        ).mapInArrow(
            partial(_build_shingle_batches, shingle_words=shingle_words),
            "node long, tokens array<long>, parity array<long>",
        )
    )

    components = _cluster_similar_sets(sets, exact_threshold, num_orderings)
    labelled_nodes = join_lookup(
        components,
        components.groupBy("component").agg(F.min("node").alias("least")),
        ["component"],
    )
    component_by_digest = representatives.join(labelled_nodes, "node", "left").select(
        "digest", F.coalesce("least", "node").alias("least")
    )
    return join_lookup(digests, component_by_digest, ["digest"], "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the minimum ID in each :func:`find_jaccard_groups` group, preserving the input schema."""
    return exclude_documents(
        docs,
        find_jaccard_groups(docs, shingle_words, threshold).filter(
            "doc_id != component_id"
        ),
    )
