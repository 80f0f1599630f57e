"""Test language identification on held-out documents and edge cases."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_corpus, generate_words, make_documents_df
from tests.support import get_data_dir, collect_sorted_rows
from tollbook.llm import corpus
from tollbook.llm.language import (
    fit_dictionaries,
    identify_languages,
    filter_by_language_confidence,
)
from tollbook.llm.queries import language_predictions

VOCABULARIES = {
    "xx": generate_words(1, 200, "aeiklmn"),
    "yy": generate_words(2, 200, "ouprstå"),
}


def generate_language_text(lang: str, seed: int, num_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    langs = ["yy"] * 12 + ["xx"] * 10
    texts = [generate_language_text(lang, seed) for seed, lang in enumerate(langs)]
    return fit_dictionaries(
        make_corpus(
            spark,
            [*texts, None, "123", generate_language_text("xx", 0)],
            [*langs, "zz", "zz", None],
        )
    )


def test_fit_uses_only_labelled_texts_with_letters_and_limits_sample_size(
    spark, dictionaries
):
    assert list(dictionaries) == ["yy", "xx"]
    docs = make_corpus(
        spark, [generate_language_text("xx", seed) for seed in range(300)], ["xx"] * 300
    )
    assert len(fit_dictionaries(docs, sample_docs=5, excerpt_chars=50)["xx"]) <= 5 * 51
    with pytest.raises(ValueError, match="more labels"):
        fit_dictionaries(docs.withColumn("lang", F.col("doc_id").cast("string")))


def test_accepts_confident_predictions_and_rejects_low_margins(spark, dictionaries):
    long_text = (
        generate_language_text("yy", 1, 500)
        + " "
        + generate_language_text("xx", 2, 100_000)
    )
    texts = [
        generate_language_text("xx", 99).upper(),
        long_text,
        "qqq",
        None,
        "",
        "12 + 3 ½",
    ]
    docs = make_corpus(spark, texts)
    predictions = sorted(identify_languages(docs, dictionaries).collect())
    assert [row.lang_pred for row in predictions] == [
        "xx",
        "xx",
        "yy",
        "und",
        "und",
        "und",
    ]
    assert [row.accepted for row in predictions] == [True] * 2 + [False] * 4
    assert [row.margin for row in predictions[2:]] == [0] * 4 and all(
        0.2 < row.margin < 1 for row in predictions[:2]
    )
    filtered_df = filter_by_language_confidence(docs, dictionaries)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,), (1,)]
    assert filter_by_language_confidence(docs, dictionaries, min_margin=0.9).isEmpty()


def test_handles_duplicate_rows_empty_input_and_missing_dictionaries(
    spark, dictionaries
):
    duplicate_docs = make_documents_df(
        spark, [{"doc_id": 1, "text": generate_language_text("yy", 50)}] * 2
    )
    assert (
        collect_sorted_rows(
            identify_languages(duplicate_docs, dictionaries), "lang_pred"
        )
        == [("yy",)] * 2
    )
    assert fit_dictionaries(make_corpus(spark, [])) == {}
    assert (
        collect_sorted_rows(identify_languages(duplicate_docs, {}))
        == [(1, "und", 0, False)] * 2
    )
    assert identify_languages(make_corpus(spark, []), dictionaries).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = corpus.documents(spark, get_data_dir("sf0.01"))
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_df = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "leak").otherwise(F.col("lang")),
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = language_predictions(spark, str(tmp_path)).collect()
    assert len(predictions) == len(true_labels) and {
        row.doc_id for row in predictions if row.held_out
    } == set(held_out_ids)
    assert all(row.lang_pred != "leak" and 0 <= row.score <= 1 for row in predictions)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ) >= 0.97 * len(held_out_ids)
