"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import io
import random
import re
from contextlib import redirect_stdout
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    make_corpus,
    apply_random_edits,
    reference_components,
    generate_words,
    make_documents_df,
)
from tests.support import collect_sorted_rows
from tollbook.llm import lines as lines_module
from tollbook.llm.arrays import argsort_hashes
from tollbook.llm.edit_distance import (
    levenshtein_distance,
    bigram_lower_bound,
    single_gap_upper_bound,
)
from tollbook.llm.lines import dedup_lines, drop_duplicate_lines, find_duplicate_lines
from tollbook.llm.simhash import (
    BITS,
    BLOCKS,
    build_vote_table,
    compute_block_keys,
    simhash,
)
from tollbook.llm.words import hash_normalised_words

VOTE_TABLE = build_vote_table()


def compute_fingerprints(lines: list[list[str]]) -> np.ndarray:
    return simhash(hash_normalised_words(pa.array(map(" ".join, lines))), VOTE_TABLE)


@given(st.sets(st.integers(0, BITS - 1), max_size=BLOCKS - 1))
def test_fingerprints_share_block_key_when_hamming_distance_is_below_block_count(
    flipped_bits,
):
    original = compute_fingerprints([generate_words(0, 30)])
    modified = original ^ np.packbits(
        np.isin(np.arange(BITS), list(flipped_bits))
    ).view(np.int64)
    assert (
        compute_block_keys(original, BLOCKS) == compute_block_keys(modified, BLOCKS)
    ).any()


@given(
    st.lists(
        st.lists(st.sampled_from(generate_words(0, 5)), max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_fingerprint_is_independent_of_other_lines_in_batch(lines):
    assert np.array_equal(
        compute_fingerprints(lines),
        np.concatenate([compute_fingerprints([line]) for line in lines]),
    )


@pytest.mark.parametrize(
    ("length", "edits", "recall"),
    [(10, 1, 0.8), (20, 1, 0.95), (20, 2, 0.8), (60, 1, 0.99), (60, 6, 0.75)],
)
def test_block_keys_meet_target_recall_without_false_positives(length, edits, recall):
    originals = [generate_words(seed, length) for seed in range(300)]
    edited_lines = [
        apply_random_edits(words, edits, seed) for seed, words in enumerate(originals)
    ]
    keys, edited_keys = (
        compute_block_keys(compute_fingerprints(lines), BLOCKS)
        for lines in (originals, edited_lines)
    )
    assert (keys == edited_keys).any(axis=1).mean() > recall and len(
        np.unique(keys)
    ) == keys.size


def test_removes_most_short_footers_differing_only_by_name(spark):
    footer = "This page was last edited by {} and may be out of date"
    deduped_df = dedup_lines(
        make_corpus(spark, [footer.format(name) for name in generate_words(0, 200)])
    )
    assert collect_sorted_rows(
        deduped_df.filter("NOT emptied AND doc_id = 0"), "doc_id"
    ) == [(0,)]
    assert deduped_df.filter("emptied").count() >= 180


def test_groups_match_brute_force(spark):
    base_lines = [generate_words(seed, size) for seed, size in enumerate((12, 40, 300))]
    lines = [
        apply_random_edits(base_lines[seed % 3], seed % 4, seed) for seed in range(150)
    ] + [base_lines[1][::-1], sorted(base_lines[1])]
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if 5 * levenshtein_distance(lines[i], lines[j])
        <= max(len(lines[i]), len(lines[j]))
    ]
    expected = [
        (*divmod(i, 4), divmod(k, 4))
        for i, k in reference_components(range(len(lines)), edges).items()
        if i != k
    ]
    texts = [
        "\n".join(map(" ".join, lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    actual = sorted(
        row[:3] for row in find_duplicate_lines(make_corpus(spark, texts)).collect()
    )
    assert actual == expected and len(actual) > 80 and actual[-1][:2] < divmod(150, 4)


def test_matches_all_pairs_at_similarity_threshold(spark):
    originals = [
        generate_words(seed, size) for seed, size in enumerate((5, 10, 15, 20, 60) * 20)
    ]
    edited_lines = []
    for line_index, words in enumerate(originals):
        edited = [
            "other" * (line_index // 25 % 2) if i % 5 == line_index // 5 % 5 else word
            for i, word in enumerate(words)
        ]
        edited_lines.append(edited)
    duplicates_df = find_duplicate_lines(
        make_corpus(spark, [" ".join(words) for words in originals + edited_lines])
    )
    assert sorted((row.doc_id, row.kept.doc_id) for row in duplicates_df.collect()) == [
        (100 + i, i) for i in range(100)
    ]


@pytest.mark.parametrize("percent", [40, 60, 80])
def test_groups_small_vocabulary_lines_by_edit_similarity_only(spark, percent):
    rng, lines = random.Random(percent), []
    for seed in range(100):
        words = rng.choices(
            generate_words(seed // 3, rng.randint(1, 6)), k=rng.randint(1, 25)
        )
        lines += [
            words,
            apply_random_edits(
                words,
                min(len(words) * (100 - percent) // 100 + seed % 2, len(words) - 1),
                seed,
            ),
        ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if 100 * levenshtein_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    expected = [
        (i, k)
        for i, k in reference_components(range(len(lines)), edges).items()
        if i != k
    ]
    duplicates_df = find_duplicate_lines(
        make_corpus(spark, [" ".join(words) for words in lines]), percent / 100
    )
    assert (
        sorted((row.doc_id, row.kept.doc_id) for row in duplicates_df.collect())
        == expected
    )


def test_groups_lines_with_shared_passage_by_edit_similarity_only(spark):
    passage = generate_words(0, 60)
    lines = [
        generate_words(seed, seed % 16)
        + apply_random_edits(passage, seed % 3, seed)
        + generate_words(seed + 500, seed % 13)
        for seed in range(1, 120)
    ]
    pairs = combinations(enumerate(lines), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if 5 * levenshtein_distance(left, right) <= max(len(left), len(right))
    ]
    expected = [
        (i, k)
        for i, k in reference_components(range(len(lines)), edges).items()
        if i != k
    ]
    duplicates_df = find_duplicate_lines(
        make_corpus(spark, [" ".join(words) for words in lines])
    )
    assert (
        sorted((row.doc_id, row.kept.doc_id) for row in duplicates_df.collect())
        == expected
        and 10 < len(expected) < 110
    )


def test_avoids_all_pairs_comparison_for_repetitive_lines(spark, monkeypatch):
    lines = [
        [word for word in ["the", *generate_words(seed, 7)] for _ in range(25)]
        for seed in range(150)
    ]
    lines += [
        apply_random_edits(words, 40, seed) for seed, words in enumerate(lines[:10])
    ]
    pair_counts = []
    original_with_both = lines_module.with_both

    def with_both_spy(pairs_df, nodes_df):
        pair_counts.append(pairs_df.count())
        return original_with_both(pairs_df, nodes_df)

    monkeypatch.setattr(lines_module, "with_both", with_both_spy)
    duplicates_df = find_duplicate_lines(
        make_corpus(spark, [" ".join(words) for words in lines])
    )
    assert sorted((row.doc_id, row.kept.doc_id) for row in duplicates_df.collect()) == [
        (150 + i, i) for i in range(10)
    ]
    assert sum(pair_counts) < len(lines)


def test_does_not_materialise_lines_without_overlap(spark, monkeypatch):
    lines = [generate_words(seed, 20) for seed in range(500)]
    lines += [lines[3], apply_random_edits(lines[7], 4, 0), ["menu"], ["menu"]]
    staged_dfs = []
    original_stage = lines_module.stage

    def stage_spy(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(lines_module, "stage", stage_spy)
    duplicates_df = find_duplicate_lines(
        make_corpus(spark, [" ".join(words) for words in lines])
    )
    assert sorted((row.doc_id, row.kept.doc_id) for row in duplicates_df.collect()) == [
        (500, 3),
        (501, 7),
        (503, 502),
    ]
    assert max(df.count() for df in staged_dfs) == 6


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)))
def test_argsort_hashes_is_stable_even_when_only_low_bits_differ(values):
    hashes = np.array(values, dtype=np.uint64)
    assert np.array_equal(argsort_hashes(hashes), np.argsort(hashes, kind="stable"))


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 3)
def test_single_gap_upper_bound_is_at_least_edit_distance(prefix, middle, suffix):
    assert single_gap_upper_bound(
        np.array(prefix), np.array(suffix)
    ) >= levenshtein_distance(prefix, suffix)
    assert single_gap_upper_bound(
        np.array(prefix + suffix), np.array(prefix + middle + suffix)
    ) == len(middle)


@given(*[st.lists(st.integers(0, 9), max_size=12)] * 2)
def test_bigram_lower_bound_is_at_most_edit_distance(source, target):
    source_array = np.array(source, dtype=np.uint64)
    target_array = np.array(target, dtype=np.uint64)
    assert bigram_lower_bound(source_array, target_array) <= levenshtein_distance(
        source, target
    )
    assert bigram_lower_bound(source_array, target_array + 10) == len(source) // 2


def test_index_shuffles_far_fewer_rows_than_ngrams(spark, monkeypatch):
    monkeypatch.setattr(lines_module, "GRAMS_PER_CHUNK", 5000, raising=False)
    word_hashes = np.random.default_rng(0).integers(
        1, 2**63, (41, 1000), dtype=np.uint64
    )
    word_hashes[20:40, :900] = word_hashes[:20, :900]
    rows = [
        (node, 1000, 600, hashes.tobytes()) for node, hashes in enumerate(word_hashes)
    ]
    lines_df = spark.createDataFrame(
        rows, "node long, n_words int, spare long, words binary"
    )
    postings_df = lines_module._build_postings(lines_df, 3)
    actual = sorted(postings_df.collect(), key=lambda row: row.node)
    assert [row[1:] for row in actual] == [(node, 102, None) for node in range(40)]
    assert [row.bucket for row in actual[:20]] == [row.bucket for row in actual[20:]]
    assert len({row.bucket for row in actual}) == 20
    with redirect_stdout(io.StringIO()) as plan:
        postings_df.explain("formatted")
    assert (
        max(map(float, re.findall(r"rowCount=([\d.E+]+)", plan.getvalue())))
        < word_hashes.size / 100
    )


def test_keeps_first_occurrence_and_preserves_lines_without_words(spark):
    long_line = generate_words(0, 40_000)
    cases = [
        (
            "Page 1 of 12\n\nown words\n---\nOWN  words!",
            "Page 1 of 12\n\nown words\n---",
            False,
        ),
        ("«PAGE 7 — OF 34»\r\n\n---\nÉcole\n", "\n---\nÉcole\n", False),
        ("école\n", "", True),
        (" ".join(long_line), " ".join(long_line), False),
        ("more\n" + " ".join(apply_random_edits(long_line, 30, 1)), "more", False),
        ("", "", False),
        (None, None, False),
    ]
    actual = sorted(
        dedup_lines(make_corpus(spark, [text for text, *_ in cases])).collect()
    )
    assert [(row.text, row.emptied) for row in actual] == [
        tuple(expected) for _, *expected in cases
    ]
    assert [row.removed_lines for row in actual] == [[4], [0], [0], [], [1], [], []]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [{"doc_id": 1, "text": "a\nb\na"}] * 2 + [
        {"doc_id": 2, "text": "B"},
        {"doc_id": 3},
    ]
    deduped_df = drop_duplicate_lines(make_documents_df(spark, rows))
    assert deduped_df.columns == make_documents_df(spark, rows).columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "row") == [
        (1, "a\nb", "other")
    ] * 2 + [(3, None, "other")]
    assert dedup_lines(make_corpus(spark, [])).isEmpty()
