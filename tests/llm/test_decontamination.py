"""Test benchmark contamination detection against a reference edit distance implementation."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_words,
    reference_edit_distance,
    generate_text,
    make_documents_df,
)
from tests.support import get_data_dir, collect_sorted_rows
from tollbook.llm import corpus, edit_distance
from tollbook.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
    add_long_line_items,
)
from tollbook.llm.queries import contamination

ITEM_SCHEMA = "item_id long, text string, doc_id long"


@given(
    st.text("abc", max_size=20), st.text("abc", max_size=20), st.sampled_from([3, 2048])
)
def test_bit_vector_distances_match_reference(source, target, block_size):
    expected = reference_edit_distance(source, target)
    with patch.object(edit_distance, "_BLOCK", block_size):
        assert edit_distance.levenshtein_distance(source, target) == expected
        assert edit_distance.is_within_distance(source, target, expected)
        assert not edit_distance.is_within_distance(source, target, expected - 1)
        assert edit_distance.find_best_match(source, target)[
            0
        ] == reference_edit_distance(source, target, anywhere=True)


@pytest.mark.parametrize("length", [7, 20, 60, 200])
def test_search_meets_target_recall_at_max_allowed_edits(length):
    items = [generate_words(seed, length + seed % 3) for seed in range(200)]
    texts = [
        " ".join(
            [
                generate_text(-i, i % 9).upper()[::-1],
                *apply_random_edits(item, int(0.15 * len(item)), i),
                generate_text(999, i % 5),
            ]
        )
        for i, item in enumerate(items)
    ]
    matches = list(
        BenchmarkIndex(pa.array(map(" ".join, items)), 0.15, 5, 0.99).search(
            pa.array(texts)
        )
    )
    assert all(
        text_index == item_index for text_index, item_index, *_ in matches
    ) and len(matches) >= 0.98 * len(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_find_contamination_matches_reference(spark, block_bytes):
    items = [generate_words(seed, 14 + 9 * seed) for seed in range(5)]
    doc_words = [
        generate_words(100 + i, i % 7)
        + apply_random_edits(items[i % 5], i % 11, i)
        + generate_words(200, i % 3)
        for i in range(44)
    ]
    doc_words += [items[0] + items[1] + items[0], items[2][:16], items[2][16:]]
    expected = [
        (i, k, distance)
        for i, words in enumerate(doc_words)
        for k, item in enumerate(items)
        if (distance := reference_edit_distance(item, words, anywhere=True))
        <= 0.15 * len(item)
    ]
    texts = [
        *map(" ".join, doc_words),
        generate_text(300, 100_000) + "\n" + ", ".join(items[3]).upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(k, " ".join(item), 0) for k, item in enumerate(items)] * 2 + [
        (7, None, 0),
        (8, "", 0),
        (None, "a", 0),
    ]
    actual = find_contamination(
        make_corpus(spark, texts),
        spark.createDataFrame(rows, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    actual = sorted(actual.collect())
    assert [row[:3] for row in actual] == [*expected, (len(doc_words), 3, 0)]
    assert [row.end_word for row in actual[-3:]] == [14, 37, 100_041]


def test_handles_duplicate_rows_single_line_matches_and_empty_input(spark):
    benchmark_df = spark.createDataFrame(
        [(None, f"{generate_text(1, 20)}\n{generate_text(2, 20)}\nshort line", 0)],
        ITEM_SCHEMA,
    )
    docs = make_documents_df(
        spark,
        [
            {"doc_id": 1, "text": generate_text(2, 20)},
            {"doc_id": 2, "text": "short line"},
        ]
        * 2,
    )
    assert (
        drop_contaminated(docs, benchmark_df).count()
        == drop_contaminated(docs, benchmark_df.limit(0)).count()
        == 4
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(docs, add_long_line_items(benchmark_df)),
            "doc_id",
            "item_id",
        )
        == [(2, "other")] * 2
    )
    assert find_contamination(make_corpus(spark, []), benchmark_df).isEmpty()


def test_flags_shared_corpus_documents_containing_benchmark_items(spark):
    sf_dir = get_data_dir("sf0.01")
    items = corpus.benchmark(spark, sf_dir).collect()
    docs = corpus.documents(spark, sf_dir).collect()
    expected = {
        doc.doc_id: sorted(item.item_id for item in items if item.text in doc.text)
        for doc in docs
    }
    actual = contamination(spark, sf_dir).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected and any(
        row.contaminated for row in actual
    )
