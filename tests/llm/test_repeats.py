"""Tests for exact substring deduplication against a brute-force count of all byte windows."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    make_documents_df,
)
from tests.support import get_data_dir, collect_sorted_rows
from tollbook.llm import corpus
from tollbook.llm.queries import repeat_removal
from tollbook.llm.repeats import remove_repeats, find_repeat_groups
from tollbook.llm.suffix_intervals import find_maximal_repeats


def reference_repeat_removal(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        spans, remaining = [], bytearray(data)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        for start, end in reversed(spans):
            del remaining[start:end]
        results.append((spans, bytes(remaining)))
    return results


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)),
        min_size=2,
        max_size=7,
    )
)
def test_finds_each_maximal_repeat_with_all_occurrences(contexts):
    occurrences = defaultdict(set)
    for i, (left, right) in enumerate(contexts):
        for left_len in range(len(left) + 1):
            for right_len in range(len(right) + 1):
                occurrences[left[len(left) - left_len :], right[:right_len]].add(i)
    expected = [
        (len(left), len(left + right) + 1, sorted(members))
        for (left, right), members in occurrences.items()
        if len(members) > 1
        and len(left + right) >= 2
        and all(
            occurrences.get(extended) != members
            for x in "ab"
            for extended in ((x + left, right), (left, right + x))
        )
    ]
    actual = find_maximal_repeats(
        [f"{left}|{right}".encode() for left, right in contexts],
        [len(left) for left, _ in contexts],
        3,
    )
    assert sorted(
        (left_len, length, sorted(members)) for left_len, length, members in actual
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("length", "max_segments"), [(400, 10_000), (25, 10_000), (24, 2)]
)
def test_repeat_removal_matches_reference(spark, length, max_segments):
    rng = random.Random(length)
    source = generate_text(1, length) + "é" * 9 + generate_text(2, length)
    full_window = generate_text(3, 400)[:length]
    too_short = generate_text(4, 400)[: length - 1]

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * length)]

    texts = [
        *EDGE_CASE_TEXTS,
        f"1{full_window}2",
        f"3{full_window}4",
        f"1{too_short}2",
        f"3{too_short}4",
        full_window[:9],
        full_window[9:],
        "z" * length,
        "y" * (length + 1),
        "abc" * 2000,
        generate_text(5, 30_000) + full_window,
        "".join(rng.choices("ab", [9, 1], k=1500)),
        *["#".join(sample_substring() for _ in range(3)) for _ in range(12)],
    ]
    actual = sorted(
        remove_repeats(make_corpus(spark, texts), length, max_segments).collect()
    )
    assert [
        (list(map(tuple, row.spans)), row.kept) for row in actual
    ] == reference_repeat_removal(texts, length)


def test_repeat_groups_list_all_occurrences_at_full_length(spark):
    long_text = generate_text(1, 600)
    short_text = generate_text(2, 90)
    texts = [
        f"1{long_text}1",
        f"22{long_text}2",
        f"{long_text}3{short_text}4{short_text}",
        generate_text(3, 100),
    ]
    groups = defaultdict(list)
    for row in sorted(find_repeat_groups(make_corpus(spark, texts)).collect()):
        groups[row.group_id].append(
            (row.doc_id, row.start, texts[row.doc_id][row.start : row.end])
        )
    assert sorted(groups.values()) == [
        [(0, 1, long_text), (1, 2, long_text), (2, 0, long_text)],
        [
            (2, len(long_text) + 1, short_text),
            (2, len(long_text + short_text) + 2, short_text),
        ],
    ]


def test_duplicate_rows_and_empty_input(spark):
    duplicates_df = make_documents_df(
        spark, [{"doc_id": 7, "text": generate_text(0, 100)}] * 2
    )
    assert (
        collect_sorted_rows(remove_repeats(duplicates_df), "doc_id", "kept")
        == [(7, b"")] * 2
    )
    assert remove_repeats(make_corpus(spark, [])).isEmpty()


def test_different_texts_with_same_doc_id_share_removed_spans(spark):
    passage = generate_text(0, 100)
    unique_text = generate_text(1, 200)
    rows = [{"doc_id": 1, "text": text} for text in (passage, unique_text, "")] + [
        {"doc_id": 2, "text": passage}
    ]
    remaining = sorted(
        row.kept for row in remove_repeats(make_documents_df(spark, rows)).collect()
    )
    assert remaining == [b""] * 3 + [unique_text[len(passage) :].encode()]


def test_shared_corpus_digests_match_reference(spark):
    docs = sorted(corpus.documents(spark, get_data_dir("sf0.001")).collect())
    expected = [
        (
            doc.doc_id,
            size := len(doc.text.encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_repeat_removal([doc.text for doc in docs], 400)
        )
    ]
    assert (
        sorted(map(tuple, repeat_removal(spark, get_data_dir("sf0.001")).collect()))
        == expected
    )
