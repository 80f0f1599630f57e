"""Sequence packing places every token exactly once, with no gaps and a near-optimal number of sequences."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    checksum,
    make_corpus,
    reference_token_ids,
    generate_text,
    make_documents_df,
    unpack_token_ids,
)
from tests.support import get_data_dir, collect_sorted_rows
from tollbook.llm import corpus
from tollbook.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tollbook.llm.packing_plan import (
    enumerate_exact_patterns,
    fit_pattern_counts,
    plan_packing,
    round_pattern_counts,
)
from tollbook.llm.queries import packed_pieces


def reference_chunks(
    text: str | None, capacity: int
) -> list[tuple[int, int, list[int]]]:
    ids = reference_token_ids(text)
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (chunk_index, start, ids[start:end])
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=24))
def test_plan_covers_histogram_exactly(counts):
    planned_counts = Counter()
    for pattern, count in plan_packing(np.array([0, *counts])):
        assert sum(pattern) <= len(counts) and count > 0
        planned_counts.update(pattern * count)
    assert planned_counts == +Counter(dict(enumerate(counts, 1)))


def test_plan_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert enumerate_exact_patterns(histogram).T.tolist() == [[4, 3, 3]]
    assert plan_packing(histogram) == [((4, 3, 3), 600)]


def test_fitted_patterns_cover_most_of_large_corpus():
    lengths = np.random.default_rng(0).lognormal(4.5, 0.9, 10**6).astype(int) % 256 + 1
    histogram = np.bincount(lengths)
    patterns = enumerate_exact_patterns(histogram)
    assert round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )[1].sum() < 0.05 * len(lengths)
    assert (
        sum(count for _, count in plan_packing(histogram)) < 1.002 * lengths.sum() / 256
    )


def test_sequences_contain_every_chunk_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        " a" * 63,
        " a" * 64,
        *[generate_text(seed, seed % 17) for seed in range(80)],
    ]
    packed_df = pack_chunks(
        chunk_documents(make_corpus(spark, texts), capacity=64), capacity=64
    )
    chunks = sorted(packed_df.collect())
    expected = [
        (i, *chunk)
        for i, text in enumerate(texts)
        for chunk in reference_chunks(text, 64)
    ]
    assert [
        (row.doc_id, row.piece, row.start, unpack_token_ids(row.ids)) for row in chunks
    ] == expected
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length]
        == unpack_token_ids(row.ids)
        for row in chunks
    )


def test_duplicate_rows_empty_input_and_oversized_chunks(spark):
    chunks_df = chunk_documents(
        make_documents_df(spark, [{"doc_id": 1, "text": "one two"}] * 2)
    )
    assert collect_sorted_rows(
        pack_chunks(chunks_df), "doc_id", "sequence_id", "offset"
    ) == [(1, 0, 0), (1, 0, 3)]
    assert pack_chunks(chunk_documents(make_corpus(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        pack_chunks(chunks_df, capacity=2)


def test_shared_corpus_packing_is_near_optimal(spark):
    docs = sorted(corpus.documents(spark, get_data_dir("sf0.001")).collect())
    actual = sorted(packed_pieces(spark, get_data_dir("sf0.001")).collect())
    assert [row[:5] for row in actual] == [
        (doc.doc_id, chunk_index, start, len(ids), checksum(ids))
        for doc in docs
        for chunk_index, start, ids in reference_chunks(doc.text, 2048)
    ]
    assert (
        len({row.sequence_id for row in actual})
        <= 1.02 * sum(row.length for row in actual) / 2048 + 1
    )
