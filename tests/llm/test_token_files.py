"""Tests for tokenisation, variable-byte encoding and token shard round trips."""

import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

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
from tollbook.llm import corpus, tokenizing, varbyte
from tollbook.llm.queries import token_file_digests
from tollbook.llm.token_files import read_token_files, write_token_files
from tollbook.llm.tokenizing import TextEncoder, worker_encoder


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(read_tokenizer_definition("byte_bpe_50k.json"))


FRAGMENTS = [
    *" \n\t\r.,!?'<aZ09é日😀  　 \x85\x1c\x00",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example(["", "ends in blank lines\n\n", "0", "in spaces  ", "", "next"])
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text) for text in texts
    ]


def test_encoding_is_correct_after_word_cache_reset(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for seed in (1, 2, 1):
        assert encoder.encode(pa.array([generate_text(seed, 600)]))[
            0
        ].tolist() == reference_token_ids(generate_text(seed, 600))


def test_encoding_is_correct_with_cache_slot_collisions(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 2)
    small_cache_encoder = TextEncoder(read_tokenizer_definition("byte_bpe_50k.json"))
    for seed in (1, 2, 1):
        assert small_cache_encoder.encode(pa.array([generate_text(seed, 600)]))[
            0
        ].tolist() == reference_token_ids(generate_text(seed, 600))


def test_added_token_is_matched_inside_word():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))
    text = "an unqzxly qzx word"
    tokenizer.add_tokens(["qzx"])
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_worker_reuses_encoder_only_for_same_settings():
    first, cached, other = (
        worker_encoder(read_tokenizer_definition("byte_bpe_50k.json"), end_id)
        for end_id in (0, 0, 7)
    )
    assert first is cached and other.encode(pa.array([""]))[0].tolist() == [7]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TextEncoder(read_tokenizer_definition("word_bpe_49k.json"))


def test_varbyte_stores_widths_in_control_byte():
    control, data = varbyte.encode(np.array([255, 256, 1 << 16, 1 << 24]))
    assert control.tolist() == [0b11100100] and data.tolist() == [
        255,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
    ]


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_varbyte_round_trip(groups):
    numbers = np.array(groups, dtype=np.uint32).ravel()
    assert varbyte.decode(*varbyte.encode(numbers)).tolist() == numbers.tolist()


def test_shards_round_trip_in_order_using_frequency_ranks(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 80_000),
        *[generate_text(seed, 40) for seed in range(30)],
    ]
    output_dir = str(tmp_path / "two words")
    expected = [reference_token_ids(text) for text in texts]
    write_token_files(make_corpus(spark, texts), output_dir, shard_bytes=1000)
    starts = accumulate(map(len, expected), initial=0)
    actual = [
        (*row[:3], unpack_token_ids(row.ids))
        for row in sorted(read_token_files(spark, output_dir).collect())
    ]
    assert actual == [
        (i, start, len(ids), ids)
        for i, (ids, start) in enumerate(zip(expected, starts))
    ]

    counts = Counter(token for ids in expected for token in ids)
    ranked = [
        tuple(row)[1:]
        for row in sorted(spark.read.parquet(f"{output_dir}/ranks").collect())
    ]
    assert ranked == sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))
    sizes = [shard.stat().st_size for shard in Path(output_dir, "shards").iterdir()]
    assert len(sizes) > 3 and sum(sizes) < 2 * counts.total()


def test_preserves_duplicates_ignores_orphan_shards_and_detects_corruption(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, [{"doc_id": -5, "text": "one two"}] * 2)
    write_token_files(docs_df, str(tmp_path))
    (shard,) = (tmp_path / "shards").iterdir()
    shard.with_name("from_a_lost_task.tok").write_bytes(shard.read_bytes())
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    ) == [(-5, 0), (-5, 3)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_round_trip(spark, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_shared_corpus_digests_match_reference(spark):
    docs = sorted(corpus.documents(spark, get_data_dir("sf0.001")).collect())
    ids = [reference_token_ids(doc.text) for doc in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        [doc.doc_id for doc in docs], starts, map(len, ids), map(checksum, ids)
    )
    assert sorted(
        map(tuple, token_file_digests(spark, get_data_dir("sf0.001")).collect())
    ) == list(expected)
