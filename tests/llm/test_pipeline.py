"""Each corpus pipeline stage applies its own filtering and passes the remaining documents downstream."""

import random

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.llm.samples import (
    make_corpus,
    generate_words,
    reference_token_ids,
    make_documents_df,
    unpack_token_ids,
)
from tests.support import collect_sorted_rows

VOCABULARIES = {
    "xx": generate_words(1, 150, "aeiklmn"),
    "yy": generate_words(2, 150, "ouprstv"),
}


def generate_language_text(lang: str, seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=n_words))


BENCHMARK_ITEM = generate_language_text("yy", 77, 30)


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> str:
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    footer = generate_language_text("xx", 50, 8)
    langs = ["xx", "yy"] * 10
    clean_texts = [
        generate_language_text(lang, seed, 20_000 if seed == 5 else 60)
        for seed, lang in enumerate(langs)
    ]
    texts = [
        f"{clean_texts[0]}\n{footer}",
        clean_texts[1],
        f"{footer.upper()}\n{clean_texts[2]}",
        *clean_texts[3:],
    ]
    rewrapped = "\n".join(
        " ".join(clean_texts[4].split()[start : start + 20]) for start in (0, 20, 40)
    )
    texts += [
        None,
        "",
        "1234",
        clean_texts[3],
        rewrapped,
        f"{generate_language_text('yy', 60)} {BENCHMARK_ITEM}",
    ]
    docs_df = make_corpus(spark, texts, langs + [None] * 6)
    docs_df.write.parquet(f"{folder}/documents.parquet")

    packed_rows = sorted(corpus_pipeline.run(spark, folder, f"{folder}/out").collect())
    for (name, _), extra_doc_ids in zip(
        corpus_pipeline.STAGES, ([23, 24, 25], [24, 25], [25], [])
    ):
        stage_df = spark.read.parquet(f"{folder}/out/{name}")
        assert stage_df.columns == docs_df.columns
        assert sorted(row.doc_id for row in stage_df.collect()) == [
            *range(20),
            *extra_doc_ids,
        ]
    assert stage_df.filter("n_chars <=> length(text)").count() == 20
    expected = [
        token
        for text in [texts[0], *clean_texts[1:]]
        for token in reference_token_ids(text)
    ]
    assert [
        token for row in packed_rows for token in unpack_token_ids(row.ids)
    ] == expected


def test_decontamination_drops_leaks_partially_removed_by_line_dedup(spark, tmp_path):
    # The benchmark items and contaminated documents are synthetic.
    folder = str(tmp_path)
    shared_line = generate_language_text("xx", 0, 30)
    items = [
        f"{generate_language_text('xx', size, size)}\n{shared_line}\n{generate_language_text('yy', size + 1, size)}"
        for size in (11, 4)
    ]
    items.append(f"{generate_language_text('yy', 20, 9)}\n{shared_line}")
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    contaminated_texts = [
        f"{generate_language_text('xx', 30 + i)} {item}\n{generate_language_text('xx', 40 + i)}"
        for i, item in enumerate(items)
    ]
    docs_df = make_corpus(
        spark,
        [
            shared_line,
            *contaminated_texts,
            f"{generate_language_text('xx', 50)}\n{shared_line}",
        ],
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")

    deduped_df = corpus_pipeline.dedup_lines(spark, docs_df, folder)
    assert [
        shared_line in text
        for _, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ] == [True] + [False] * 4
    # The first document still contains a long benchmark line. The last lost it to dedup and never contained a full item.
    assert collect_sorted_rows(
        corpus_pipeline.decontaminate(spark, deduped_df, folder), "doc_id"
    ) == [(4,)]


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicate_rows_and_empty_input(spark, folder, name, apply):
    rows = [{"doc_id": 1, "text": generate_language_text("xx", 1)}] * 2 + [
        {"doc_id": 2},
        {"doc_id": 3, "text": ""},
        {"text": "no id"},
    ]
    expected = [(1,), (1,)] if name == "language_id" else [(1,), (1,), (2,), (3,)]
    assert (
        collect_sorted_rows(
            apply(spark, make_documents_df(spark, rows), folder), "doc_id"
        )
        == expected
    )
    assert apply(spark, make_documents_df(spark, []), folder).isEmpty()
